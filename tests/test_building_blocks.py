"""Tests for distributed row numbering, merges and connected components against plain Python."""

import operator
from collections import Counter
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import keyed, ordering
from tallyhouse.operators.components import find_connected_components
from tallyhouse.runtime import create_literal_df
from tests.support import values

pytestmark = pytest.mark.usefixtures("spread_out")

RANDOM = Random(1)
SKEWED_ROWS = [
    {
        "id": row_id,
        "team": RANDOM.choice("aaaaaabc"),
        "score": RANDOM.choice([None, -1, 2, 2, 3]),
    }
    for row_id in range(500)
]


@pytest.fixture
def skewed(spark):
    return create_literal_df(spark, SKEWED_ROWS, "id bigint, team string, score int")


def by_score(row: dict) -> tuple:
    return row["score"] is None, -(row["score"] or 0), row["id"]


def test_row_numbers_are_consecutive_across_partitions(skewed):
    numbered_df = ordering.with_row_number(skewed, [F.desc("score"), "id"])
    expected = [
        (n, row["id"]) for n, row in enumerate(sorted(SKEWED_ROWS, key=by_score), 1)
    ]
    assert values(numbered_df, "position", "id") == expected


def test_skewed_group_is_numbered_across_multiple_partitions(skewed):
    numbered_df = ordering.with_row_number(
        skewed, [F.desc("score"), "id"], within=["team"]
    )
    team_counts, expected = Counter(), []
    for row in sorted(SKEWED_ROWS, key=by_score):
        team_counts[row["team"]] += 1
        expected.append((row["id"], team_counts[row["team"]]))
    assert values(numbered_df, "id", "position") == sorted(expected)

    hot_key_df = ordering.with_row_number(skewed, ["team", "id"]).filter("team = 'a'")
    assert hot_key_df.select(F.spark_partition_id()).distinct().count() > 3


def test_running_totals_accumulate_across_partitions(skewed):
    totals_df = ordering.with_running_total(
        skewed, ["id"], F.zeroifnull("score"), "total"
    )
    expected = accumulate(row["score"] or 0 for row in SKEWED_ROWS)
    assert values(totals_df, "id", "total") == list(enumerate(expected))


def test_row_numbering_handles_empty_input(skewed):
    assert (
        ordering.with_row_number(skewed.limit(0), ["id"], within=["team"]).count() == 0
    )


def test_new_ids_start_at_one_when_existing_ids_are_negative(spark, skewed):
    existing_df = create_literal_df(spark, [{"member_id": -99}], "member_id bigint")
    first_id = ordering.get_next_id(existing_df, "member_id")
    new_df = ordering.with_new_ids(
        skewed.filter("id < 3"), ["id"], "member_id", first_id
    )
    assert values(new_df, "member_id") == [1, 2, 3]


def versions(spark, *rows: tuple):
    records = [dict(zip(["key", "version", "value"], row, strict=True)) for row in rows]
    return create_literal_df(spark, records, "key int, version int, value string")


def test_latest_per_key_preserves_null_values(spark):
    df = versions(spark, (1, 1, "old"), (1, 2, None), (2, 1, "only"))
    latest_df = keyed.latest_per_key(df, ["key"], ["version"])
    assert values(latest_df) == [(1, 2, None, 2), (2, 1, "only", 1)]


def test_replace_keys_matches_null_keys(spark):
    target = versions(spark, (None, 1, "a"), (1, 1, "b"))
    source = versions(spark, (None, 2, "c"))
    assert values(keyed.replace_keys(target, source, ["key"]), "value") == ["b", "c"]


def test_merge_by_version_is_independent_of_batch_order(spark):
    first_df = versions(spark, (1, 1, "a"), (2, 9, "b"), (3, None, "c"))
    second_df = versions(spark, (1, 5, "d"), (2, 2, "e"), (3, 1, "f"), (4, 1, "g"))
    for target, source in [(first_df, second_df), (second_df, first_df)]:
        newer_df = keyed.filter_changed_rows(
            source, target, ["key"], ["version"], operator.gt
        )
        merged_df = keyed.replace_keys(target, newer_df, ["key"])
        assert values(merged_df, "value") == ["b", "d", "f", "g"]


def test_connected_components_of_long_chain_and_star_graphs(spark):
    chain = [{"a": node, "b": node + 1} for node in range(1000, 21_000)]
    star = [{"a": 100, "b": node} for node in range(100, 130)]
    roots_df = find_connected_components(
        create_literal_df(spark, chain + star + star, "a bigint, b bigint")
    )
    components_df = roots_df.groupBy("root").agg(F.max("node"), F.count("*") + 1)
    assert values(components_df) == [(100, 129, 30), (1000, 21_000, 20_001)]
