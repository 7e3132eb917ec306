"""Cluster rare spelling variants with a frequent word at edit distance 1.

Candidate pairs come from pivotal bigram filtering (see :mod:`tallyhouse.llm.pivots`): each word's
two pivots are joined to the other words' prefix bigrams, and every candidate is then verified.

Positional filtering keeps the join's posting lists short. An edit to the right of the left pivot
leaves the word's ``head``, up to and including that pivot, unchanged. Any other edit leaves the
``tail``, from the right pivot onwards, unchanged. A posting list therefore holds words that have the
same bigram at the same offset from one end, are identical up to it, and target the same ``length``.
The edit must fall in the ``rest``.

There are few distinct bigrams, so some posting lists still grow with the vocabulary. Those are
split: the edit leaves one half of ``rest`` unchanged, and that half is added to the join key. No
pairs are lost, and the number of comparisons stays linear in the number of index entries.
"""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import pivots
from tallyhouse.llm.frames import ascii_lower, map_batches, whole_text
from tallyhouse.operators.keyed import join_aggregate, add_optimizer_barrier, union_all
from tallyhouse.runtime import materialize_as_table, get_shuffle_partitions

LATIN_LETTER = r"[A-Za-zÀ-ÿ]"

_LIST = ["length", "head", "tail"]

# Spark's levenshtein is quadratic in string length, so longer ``rest`` values skip that prefilter.
_QUICKLY_TESTED = 64


def extract_word_occurrences(
    docs: DataFrame, min_length: int = 7, letter: str = LATIN_LETTER
) -> DataFrame:
    """Return a (``doc_id``, ``word``) row per run of at least ``min_length`` letters, lowercasing A-Z.

    Texts are read in full, and a null text yields no words. Duplicate rows and rows with null ids
    are processed like any other.
    """
    matches = F.regexp_extract_all(
        whole_text(), F.lit(f"(?<!{letter}){letter}{{{min_length},}}+"), 0
    )
    occurrences = docs.select("doc_id", F.explode(matches).alias("word"))
    return occurrences.withColumn("word", ascii_lower(F.col("word")))


def cluster_spelling_variants(
    occurrences: DataFrame, min_length: int = 7, min_count: int = 2, dominance: int = 10
) -> DataFrame:
    """Map each distinct ``word`` to its canonical spelling, returning one row per word.

    Only words with at least ``min_length`` code points and ``min_count`` occurrences are included.
    ``n`` is the word's frequency and ``n_near`` its number of neighbours at edit distance 1.
    ``form`` is the most frequent neighbour, with ties broken by code-point order, provided it is at
    least ``dominance`` times as frequent as the word. Otherwise ``form`` and its frequency ``form_n``
    are null. ``root`` is the word reached by following ``form`` transitively. Null words and other
    columns are ignored.
    """
    if min_length < pivots.MIN_WORD_LENGTH or dominance < 2:
        raise ValueError(
            f"min_length must be at least {pivots.MIN_WORD_LENGTH}, and dominance 2"
        )
    long_words = occurrences.filter(F.length("word") >= min_length)
    word_counts = long_words.groupBy("word").agg(F.count("*").alias("n"))
    words = materialize_as_table(word_counts.filter(F.col("n") >= min_count))

    symmetric_pairs_expr = (
        "inline(array(struct(word, other), struct(other AS word, word AS other)))"
    )
    neighbours = (
        find_one_edit_pairs(words)
        .selectExpr(symmetric_pairs_expr)
        .join(words.toDF("other", "n"), "other")
    )
    neighbour_stats = neighbours.groupBy("word").agg(
        F.count("*").alias("n_near"),
        F.min_by("other", F.struct(-F.col("n"), "other")).alias("form"),
        F.max("n").alias("form_n"),
    )
    is_dominant = F.col("form_n") >= dominance * F.col("n")
    forms = words.join(neighbour_stats, "word", "left").withColumns(
        {name: F.when(is_dominant, F.col(name)) for name in ("form", "form_n")}
    )
    forms = materialize_as_table(forms.fillna(0, ["n_near"]))
    return forms.join(_resolve_roots(forms), "word", "left").select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def find_one_edit_pairs(words: DataFrame, split_threshold: int = 32) -> DataFrame:
    """Return the pairs ``word`` < ``other`` that differ by one inserted, deleted or replaced code point.

    ``words`` is read twice, so it should be materialized. Words too short for two pivots are
    excluded. A posting list is split when both join sides have more than ``split_threshold``
    entries, which does not affect the result.
    """
    entries = _build_index_entries(_compute_signatures(words))
    final_entries = []
    while not (
        oversized := materialize_as_table(
            _find_oversized_posting_lists(entries, split_threshold)
        )
    ).isEmpty():
        final_entries.append(entries.join(oversized, _LIST, "left_anti"))
        entries = materialize_as_table(
            _split_entries(entries.join(oversized, _LIST, "left_semi"))
        )
    candidates = _candidates(union_all([*final_entries, entries]))
    return add_optimizer_barrier(candidates.distinct()).filter(
        _is_one_edit_apart(F.col("word"), F.col("other"))
    )


def _compute_signatures(words: DataFrame) -> DataFrame:
    words = words.select("word").filter(F.length("word") >= pivots.MIN_WORD_LENGTH)
    counts = map_batches(words, pivots.slot_counts, "slot long, count long")
    frequencies = np.zeros(pivots.NUM_SLOTS, np.int64)
    for slot, count in counts.groupBy("slot").sum("count").collect():
        frequencies[slot] = count
    schema = "word string, last int, prefix array<int>, left_pivot int, right_pivot int"
    repartitioned = words.repartition(
        get_shuffle_partitions(words.sparkSession), "word"
    )
    signature_fn = partial(pivots.signatures, frequencies)
    return materialize_as_table(map_batches(repartitioned, signature_fn, schema))


def _build_index_entries(signed: DataFrame) -> DataFrame:
    """Index each pivot under three target lengths, and each prefix bigram from both ends of the word."""
    word_length = F.length("word")

    def make_entry(
        is_pivot: bool, length: Column, head: Column | int, tail: Column | int
    ) -> Column:
        fields = {"is_pivot": is_pivot, "length": length, "head": head, "tail": tail}
        return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))

    affix_lengths = (F.col("left_pivot") + 2, 0), (
        0,
        word_length - F.col("right_pivot"),
    )
    entry_array = F.concat(
        F.array(
            *(
                make_entry(True, word_length + delta, *affix)
                for affix in affix_lengths
                for delta in (-1, 0, 1)
            )
        ),
        F.transform("prefix", lambda pos: make_entry(False, word_length, pos + 2, 0)),
        F.transform(
            "prefix", lambda pos: make_entry(False, word_length, 0, word_length - pos)
        ),
    )
    head, tail = F.col("head"), F.col("tail")
    return signed.select("word", "last", F.inline(entry_array)).select(
        "length",
        F.left("word", head).alias("head"),
        F.right("word", tail).alias("tail"),
        F.substring("word", head + 1, word_length - head - tail).alias("rest"),
        "last",
        "is_pivot",
    )


def _remaining_prefix_length() -> Column:
    """Return the length of ``rest`` for the prefix-side entries of a posting list."""
    return F.col("length") - F.length("head") - F.length("tail")


def _find_oversized_posting_lists(
    entries: DataFrame, split_threshold: int
) -> DataFrame:
    """Return the keys of posting lists with more than ``split_threshold`` entries on both sides.

    Lists with only one character outside the key are skipped, as the alphabet bounds their size.
    """
    smaller_side = F.least(F.count_if("is_pivot"), F.count_if(~F.col("is_pivot")))
    sizes = (
        entries.filter(_remaining_prefix_length() > 1)
        .groupBy(*_LIST)
        .agg(smaller_side.alias("size"))
    )
    return sizes.filter(F.col("size") > split_threshold).select(*_LIST)


def _split_entries(entries: DataFrame) -> DataFrame:
    first_half = F.shiftright(_remaining_prefix_length(), 1)
    to_head = F.when(F.col("front"), first_half).otherwise(0)
    to_tail = F.when(F.col("front"), 0).otherwise(
        _remaining_prefix_length() - first_half
    )
    updated_columns = {
        "head": F.concat("head", F.left("rest", to_head)),
        "tail": F.concat(F.right("rest", to_tail), "tail"),
        "rest": F.substring("rest", to_head + 1, F.length("rest") - to_head - to_tail),
    }
    exploded = entries.withColumn("front", F.explode(F.lit([True, False])))
    return exploded.withColumns(updated_columns).drop("front")


def _candidates(entries: DataFrame) -> DataFrame:
    prefixes = entries.filter("NOT is_pivot").selectExpr(
        *_LIST, "rest AS theirs", "last AS limit"
    )
    passes_prefilter = (F.length("rest") > _QUICKLY_TESTED) | (
        F.levenshtein("rest", "theirs", 1) == 1
    )
    joined = entries.filter("is_pivot").join(prefixes.hint("merge"), _LIST)
    filtered = joined.filter(
        F.expr("last <= limit AND rest != theirs") & passes_prefilter
    )
    pair = [F.concat("head", rest, "tail") for rest in ("rest", "theirs")]
    return filtered.select(
        F.least(*pair).alias("word"), F.greatest(*pair).alias("other")
    )


def _is_one_edit_apart(word: Column, other: Column) -> Column:
    """Check that two words match after their first mismatch.

    Assumes the words are distinct and their lengths differ by at most one.
    """
    char_matches = F.zip_with(
        F.split(word, ""), F.split(other, ""), lambda a, b: a.eqNullSafe(b)
    )
    suffix_length = F.greatest(F.length(word), F.length(other)) - F.array_position(
        char_matches, False
    )
    return F.exists(
        F.array(suffix_length.cast("int")),
        lambda n: F.right(word, n) == F.right(other, n),
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve each ``form`` chain to its root by pointer doubling.

    Counts at least double at each step of a chain, so this takes at most six iterations.
    """
    pointers = forms.filter(F.isnotnull("form")).selectExpr("word", "form AS root")
    while True:
        next_hops = materialize_as_table(
            join_aggregate(pointers, pointers.toDF("root", "further"), "root")
        )
        if next_hops.filter(F.isnotnull("further")).isEmpty():
            return pointers
        pointers = next_hops.select("word", F.coalesce("further", "root").alias("root"))
