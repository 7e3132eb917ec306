from random import Random

import pyarrow as pa
import pytest

from tallyhouse.llm import bpe
from tallyhouse.llm.lexicon import Lexicon
from tallyhouse.llm.pretokens import split_words
from tallyhouse.llm.vocabulary import Vocabulary, get_tokenizer_path
from tests.llm.corpora import documents, physical_plan, table
from tests.support import values

TEXT_FRAGMENTS = [
    *"  '''stdmaZ19.!\n\t\r\x00\x1c\x85\xa0\u2003\u200b\ufeffé²中ก\u0301😀\U0001e4d0",
    *("re", "ve", "ll", " the", "ing", "<|endoftext|>", "<|", "aaa"),
]


def generate_random_texts(count):
    rng = Random(9)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(count)
    ]


def test_split_words_matches_library_pre_tokenizer(library_tokenizer):
    rng = Random(10)
    code_points = [
        *rng.sample(range(0x80, 0xD800), 3000),
        *rng.sample(range(0xE000, 0x32000), 3000),
    ]
    texts = generate_random_texts(20_000) + [
        f"a{c}1{c}!{c} {c}" for c in map(chr, code_points)
    ]
    offsets, words = split_words(pa.array(texts))
    words = [word.decode() for word in words.to_pylist()]
    for i, text in enumerate(texts):
        spans = [
            span for _, span in library_tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]
        assert words[offsets[i] : offsets[i + 1]] == [
            text[start:end] for start, end in spans
        ]


@pytest.mark.parametrize("lexicon_words", [0, 40, 65_536])
def test_token_ids_match_library_and_round_trip(
    spark, library_tokenizer, lexicon_words
):
    rng = Random(11)
    single_words = [
        "".join(rng.choices("aeiothnsé", k=size)) for size in [*range(1, 90), 50_000]
    ]
    texts = [
        *generate_random_texts(3000),
        *single_words,
        " " * 9000,
        "=" * 999,
        "many words " * 50_000,
        None,
    ]
    docs_df = documents(spark, list(enumerate(texts)), "ids", "word")
    codec = bpe.compile_codec(docs_df, get_tokenizer_path(), lexicon_words)
    result_df = bpe.decode(bpe.encode(docs_df, codec), codec)
    expected = [
        (
            doc_id,
            library_tokenizer.encode(text or "", add_special_tokens=False).ids,
            text or "",
        )
        for doc_id, text in enumerate(texts)
    ]
    assert values(result_df, "doc_id", "ids", "decoded") == expected
    assert (
        values(bpe.round_trip(docs_df, codec), "doc_id", "ids", "decoded") == expected
    )
    assert "Exchange" not in physical_plan(result_df)


def test_handles_empty_input_nulls_and_invalid_token_ids(spark, library_tokenizer):
    codec = bpe.compile_codec(documents(spark, []), get_tokenizer_path())
    assert bpe.encode(documents(spark, []), codec).count() == 0
    encoded_df = bpe.encode(
        documents(spark, [(None, "a"), (None, "a"), (1, "")]), codec
    )
    assert values(encoded_df, "doc_id", "ids", "key") == [
        (1, [], "theirs"),
        *[(None, [64], "theirs")] * 2,
    ]
    truncated_emoji_ids = library_tokenizer.encode("😀").ids[:1] + [64]
    rows = [(0, None), (1, [64, None, -5, 10**6, 65]), (2, truncated_emoji_ids)]
    decoded_df = bpe.decode(table(spark, rows, "n long, ids array<int>"), codec)
    assert values(decoded_df, "n", "decoded") == [
        (0, ""),
        (1, "ab"),
        (2, library_tokenizer.decode(truncated_emoji_ids)),
    ]


def test_lexicon_shares_suffixes_and_round_trips_through_file(tmp_path):
    stems = {b"walk": (1,), b"talk": (2, 3)}
    suffixes = {b"": (), b"ing": (8,), b"ed": (9,)}
    entries = {
        stem + suffix: stems[stem] + suffixes[suffix]
        for stem in stems
        for suffix in suffixes
    }
    (tmp_path / "lexicon").write_bytes(Lexicon.compile(entries).to_bytes())
    lexicon = Lexicon.mapped(str(tmp_path / "lexicon"))
    assert len(lexicon.final_outputs) == len(
        ["", "w", "wa", "wal", "walk", "e", "i", "in", "end"]
    )
    matched_indices, ids = lexicon.look_up(
        pa.array([*entries, b"wal", b"walks", b"talkinge", b""])
    )
    assert matched_indices.tolist() == list(range(6))
    assert ids.to_pylist() == list(map(list, entries.values()))


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(get_tokenizer_path("word_bpe_49k.json"))
