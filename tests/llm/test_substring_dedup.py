from random import Random

import pytest

from tallyhouse.llm.substring_dedup import DifferenceCover, remove_repeated_passages
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    assign_random_ids,
    random_words,
)
from tests.support import values


def brute_force_substring_dedup(rows, window):
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        words = (text or "").encode().split()
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed_positions = {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for n in range(window)
        }
        seen.update(ngrams)
        kept_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        results.append((doc_id, len(words), len(removed_positions), kept_words))
    return results


def run_spark_substring_dedup(spark, rows, *dedup_args):
    deduped_df = remove_repeated_passages(documents(spark, rows), *dedup_args)
    results = values(deduped_df, "doc_id", "n_words", "n_removed", "kept_text")
    return [(*fields, text.encode().split()) for *fields, text in results]


def test_removes_only_passages_of_at_least_fifty_words_at_any_offset(
    spark, small_batches
):
    random, texts = Random(1), []
    for base_offset in range(21):
        for length in 49, 50, 51, 95:
            passage = random_words(random, length)
            for offset in base_offset, *random.sample(range(21), 4):
                texts.append(
                    random_words(random, offset)
                    + passage
                    + random_words(random, offset % 3)
                )
    long_doc = random_words(random, 60_000)
    texts += [
        long_doc,
        apply_random_edits(random, long_doc, 300),
        long_doc,
        ["again"] * 400,
        ["again"] * 60,
    ]
    rows = assign_random_ids(random, [*map(" ".join, texts), None, "", " \n"])
    assert run_spark_substring_dedup(spark, rows) == brute_force_substring_dedup(
        rows, 50
    )


@pytest.mark.parametrize(
    ("window", "cover"),
    [
        (7, DifferenceCover(7, (0, 1, 3))),
        (12, DifferenceCover(3, (0, 1))),
        (14, DifferenceCover(7, (1, 2, 4))),
    ],
)
def test_finds_all_matches_when_shared_anchors_have_different_continuations(
    spark, spread_out, window, cover
):
    random = Random(window)
    texts = [
        " ".join(random_words(random, random.randrange(70), 2 + (window < 8)))
        for _ in range(150)
    ]
    rows = assign_random_ids(random, texts)
    assert run_spark_substring_dedup(
        spark, rows, window, cover
    ) == brute_force_substring_dedup(rows, window)


def test_preserves_whitespace_and_handles_edge_case_rows(spark):
    rows = [
        (1, "a b c d a b c d"),
        (2, "é\ta  b\nc d\n\nz\u00a0z "),
        (2, "é\ta  b\nc d\n\nz\u00a0z "),
        (3, "A b c d"),
        (3, None),
        (None, "A b c d"),
    ]
    deduped_df = remove_repeated_passages(
        documents(spark, rows), 4, DifferenceCover(3, (0, 1))
    )
    assert values(deduped_df) == [
        (1, 8, 0, [], "a b c d a b c d"),
        (2, 6, 4, [(1, 5)], "é\tz\u00a0z "),
        (3, 4, 0, [], "A b c d"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_rejects_incomplete_difference_cover():
    with pytest.raises(ValueError, match="no difference cover"):
        DifferenceCover(7, (0, 1, 2))
