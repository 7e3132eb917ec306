"""Synthetic labelled strings for training the secret scanner when no real samples are available.

Typical identifiers vary by language, so they are built from the corpus's own words as well as from
common source code vocabulary. The random strings are hashes in the encodings commonly used for
keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.expressions import let
from tallyhouse.llm.frames import whole_text

# Words commonly used in source code and configuration identifiers.
CODE_WORDS = """
abstract account adapter add application array async back base block buffer build by cache
callback channel check class client column config connection content context controller copy count
create current data database default define delete description directory display document element
enable encoding entry error event exception execute export factory field file filter find first
format frame from function get global graph group handler has header helper http id image import
index info initialize input instance interface invalid is item job json key layout length library
line link list load local lock log main manager map max message method min model module name network
next node null number object of offset on option output package parameter parser path position
process project property provider public query queue range read record remove request resource
response result row schema search service session set size source start state static status stream
string style symbol system table task test text thread timeout to type update url user util valid
value version view warning width window with worker wrapper write zone
""".split()

_PLAIN_WORD_PATTERN = r"(?<=\s)[A-Za-z][a-z]++(?=[\s.,;:!?])"
_EXCERPT_CHARS = 96
_IDENTIFIER_WORDS = 4
_KEY_CHARS = 32


def generate_labelled_strings(
    docs: DataFrame, sample_docs: int = 20_000, code_names: int = 10_000
) -> DataFrame:
    """Generate a class-balanced training set of ``value`` and ``is_random`` rows.

    About ``sample_docs`` documents are sampled by id hash, each supplying a few neighbouring words
    for one identifier. Another ``code_names`` identifiers are built from ``CODE_WORDS``, so an
    empty corpus, or one without Latin letters, still yields a usable model.
    """
    sampled = docs.filter(
        F.pmod(F.xxhash64("doc_id"), F.lit(docs.count() or 1)) < sample_docs
    )
    texts = sampled.select(
        F.xxhash64("doc_id").alias("dice"), whole_text().alias("text")
    )
    start = (
        _seeded_randint(
            "place", F.greatest(F.length("text") - _EXCERPT_CHARS, F.lit(1))
        )
        + 1
    )
    excerpt = F.substring("text", start, _EXCERPT_CHARS)
    corpus_words = F.slice(
        F.regexp_extract_all(excerpt, F.lit(_PLAIN_WORD_PATTERN), 0),
        1,
        _IDENTIFIER_WORDS,
    )

    vocabulary = F.split(F.lit(" ".join(CODE_WORDS)), " ")
    code_words = F.array(
        *(_seeded_choice(f"word {i}", vocabulary) for i in range(_IDENTIFIER_WORDS))
    )
    word_lists = texts.select("dice", corpus_words.alias("words")).union(
        docs.sparkSession.range(code_names).toDF("dice").select("dice", code_words)
    )
    value_by_label = F.create_map(
        F.lit(False), _identifier(), F.lit(True), _random_string()
    )
    return word_lists.filter(F.size("words") > 0).select(
        F.explode(value_by_label).alias("is_random", "value")
    )


def _seeded_randint(salt: str, upper_bound: Column | int) -> Column:
    return F.pmod(F.xxhash64("dice", F.lit(salt)), F.lit(upper_bound)).cast("int")


def _seeded_choice(salt: str, choices: Column) -> Column:
    return choices[_seeded_randint(salt, F.size(choices))]


def _identifier() -> Column:
    """Join ``words`` in a common naming convention, sometimes abbreviated or with a number."""
    numbers = [
        _seeded_randint("version", 10),
        _seeded_randint("year", 60) + 1980,
        _seeded_randint("serial", 10**9),
    ]
    number = F.when(
        _seeded_randint("numbered", 3) == 0, _seeded_choice("number", F.array(*numbers))
    )
    number_position = _seeded_randint("number's place", F.size("words")) + 2
    spaced = F.array_join(
        F.array_insert("words", number_position, number.cast("string")), " "
    )
    abbreviated = F.regexp_replace(spaced, r"\B[aeiou]", "")
    spaced = F.when(_seeded_randint("abbreviated", 5) == 0, abbreviated).otherwise(
        spaced
    )
    return let(spaced, _apply_case_style)


def _apply_case_style(spaced: Column) -> Column:
    lower = F.lower(spaced)
    upper = F.upper(spaced)
    title = F.initcap(spaced)
    camel = F.concat(F.left(lower, F.lit(1)), F.substr(title, F.lit(2)))
    styles = [(lower, separator) for separator in ("", "_", "-", "/")]
    styles += [(upper, "_"), (upper, ""), (title, ""), (title, "-"), (camel, "")]
    variants = [
        F.replace(words, F.lit(" "), F.lit(separator)) for words, separator in styles
    ]
    return _seeded_choice("style", F.array(*variants))


def _random_string() -> Column:
    hex_digest = F.sha2(F.col("dice").cast("string"), 384)
    base64 = F.base64(F.unhex(hex_digest))
    encodings = [
        hex_digest,
        F.upper(hex_digest),
        base64,
        F.translate(base64, "+/", "-_"),
        *(
            F.regexp_replace(base64, f"[^{charset}]", "")
            for charset in ("A-Za-z0-9", "A-Z0-9", "a-z0-9")
        ),
    ]
    return F.left(_seeded_choice("encoding", F.array(*encodings)), F.lit(_KEY_CHARS))
