"""Tests for spelling variant clustering. All misspellings are synthetic."""

from itertools import combinations, product
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import spelling
from tallyhouse.llm.pivots import find_min_weight_pair
from tallyhouse.llm.spelling import (
    cluster_spelling_variants,
    find_one_edit_pairs,
    extract_word_occurrences,
)
from tests.llm.corpora import documents, table
from tests.support import generate_typos, values


def is_one_edit_apart(word, other):
    prefix_length = len(commonprefix([word, other]))
    suffix = word[prefix_length:]
    other_suffix = other[prefix_length:]
    return (
        suffix[1:] == other_suffix[1:]
        or suffix[1:] == other_suffix
        or suffix == other_suffix[1:]
    )


def vocabulary(spark, words):
    return table(spark, [(word,) for word in words], "word string")


def test_pivots_are_min_weight_non_overlapping_pair():
    random = Random(3)
    positions = np.array([sorted(random.sample(range(7), 4)) for _ in range(300)])
    weights = np.array([[random.randint(1, 9) for _ in row] for row in positions])
    for row, row_weights, left, right in zip(
        positions, weights, *find_min_weight_pair(positions, weights)
    ):
        weight_by_position = dict(zip(row, row_weights))
        min_weight = min(
            weight_by_position[a] + weight_by_position[b]
            for a, b in combinations(row, 2)
            if b - a > 1
        )
        assert (
            right - left > 1
            and weight_by_position[left] + weight_by_position[right] == min_weight
        )


@pytest.mark.parametrize("crowd", [1, 1000])
def test_one_edit_pairs_match_brute_force(spark, spread_out, crowd):
    seeds = [
        "aaaaaaaa",
        "abababab",
        "abcabcab",
        "éléphant",
        "😀a😀b😀",
        "abcd",
        "baaaaaab",
    ]
    words = [word for word in generate_typos(seeds, "abé😀", 3000) if len(word) >= 4]
    expected = [pair for pair in combinations(words, 2) if is_one_edit_apart(*pair)]
    assert len(expected) > 3000
    assert (
        values(find_one_edit_pairs(vocabulary(spark, [*words, None, "abc"]), crowd))
        == expected
    )


def test_comparison_count_stays_linear_when_all_words_share_bigrams(spark, monkeypatch):
    words = ["".join(letters) for letters in product("ab", repeat=14)]
    captured_dfs = []
    original_candidates = spelling._candidates
    monkeypatch.setattr(
        spelling,
        "_candidates",
        lambda df: captured_dfs.append(df) or original_candidates(df),
    )
    assert find_one_edit_pairs(vocabulary(spark, words)).count() == 7 * len(words)
    pair_count = (F.count_if("is_pivot") * F.count_if(~F.col("is_pivot"))).alias(
        "pairs"
    )
    num_comparisons = (
        captured_dfs[0]
        .groupBy("length", "head", "tail")
        .agg(pair_count)
        .agg(F.sum("pairs"))
        .first()[0]
    )
    assert num_comparisons < 300 * len(words)


def test_variant_chains_resolve_to_root_form(spark):
    counts = {"necessary": 2000, "neccessary": 200, "neccesary": 20, "neccesery": 2}
    counts |= {
        "necessarÉ": 201,
        "balloons": 2,
        "galloons": 20,
        "balloon": 20,
        "balloonz": 1,
    }
    text = ", ".join(
        word[0].upper() + word[1:] for word, n in counts.items() for _ in range(n)
    )
    assert values(
        cluster_spelling_variants(
            extract_word_occurrences(documents(spark, [(1, text)]))
        )
    ) == [
        ("balloon", None, "balloon", 20, 1, None),
        ("balloons", "balloon", "balloon", 2, 2, 20),
        ("galloons", None, "galloons", 20, 1, None),
        ("neccesary", "neccessary", "necessary", 20, 2, 200),
        ("neccesery", "neccesary", "necessary", 2, 1, 20),
        ("neccessary", "necessary", "necessary", 200, 2, 2000),
        ("necessary", None, "necessary", 2000, 2, None),
        ("necessarÉ", None, "necessarÉ", 201, 1, None),
    ]


def test_handles_edge_case_rows(spark):
    long_word = "".join(Random(4).choices("abcdefgh", k=300_000))
    duplicate_rows = [
        (
            None,
            f"{long_word} short {long_word[:150_000]}{long_word[150_001:]} x{long_word}x",
        )
    ] * 2
    docs_df = documents(spark, [(1, None), (2, ""), *duplicate_rows], "word", "n")
    clustered_df = cluster_spelling_variants(extract_word_occurrences(docs_df))
    assert values(clustered_df.select(F.length("word"), "n", "n_near", "form")) == [
        (299_999, 2, 1, None),
        (300_000, 2, 1, None),
        (300_002, 2, 0, None),
    ]
    assert (
        cluster_spelling_variants(
            extract_word_occurrences(documents(spark, []))
        ).count()
        == 0
    )
