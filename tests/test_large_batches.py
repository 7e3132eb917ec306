"""Tests for correction batches too large to broadcast and the change sets they produce."""

import re
from pathlib import Path

import pytest

from tallyhouse.jobs import corrections
from tallyhouse.operators import records
from tallyhouse.operators.keyed import latest_per_key
from tallyhouse.plans import staging, upkeep, upkeep_sql
from tallyhouse.sources import changes
from tallyhouse.sources.warehouse import Warehouse
from tests.support import assert_matches_sql, employee_fact, create_df, values


def test_large_batches_match_sql_without_materializing_latest_records(
    spark, monkeypatch, awkward
):
    monkeypatch.setattr(
        corrections, "latest_records", lambda _: pytest.fail("winners are stored")
    )
    monkeypatch.setattr(corrections, "SMALL_BATCH", -1)
    published_df = upkeep.propagate_corrections(spark, awkward.root)
    assert_matches_sql(
        published_df, Path(awkward.root), upkeep_sql.PROPAGATE_CORRECTIONS_SQL
    )


def test_deduplication_uses_hash_aggregation(capsys, awkward):
    records.deduplicate_employee_records(
        staging.classify_staged_records(awkward), carried=["run_id"]
    ).explain()
    assert (
        re.findall(r"(\w+Aggregate)\(.*max_by", capsys.readouterr().out)
        == ["HashAggregate"] * 2
    )


def test_latest_per_key_keeps_rows_intact_with_nulls_and_ties(spark):
    df = spark.sql(
        """VALUES (1, 1, 5, 5), (1, 2, NULL, 6), (2, NULL, 7, 7), (3, NULL, 8, 8), (3, -4, 9, NULL),
        (4, 1, 1, 2), (4, 1, 2, 1) AS given(key, version, one, other)"""
    )
    *untied_rows, tied_row = values(latest_per_key(df, ["key"], ["version"]))
    assert untied_rows == [(1, 2, None, 6, 2), (2, None, 7, 7, 1), (3, -4, 9, None, 2)]
    assert tied_row in [(4, 1, 1, 2, 2), (4, 1, 2, 1, 2)]


def test_only_months_with_multiple_change_sets_are_deduplicated(
    spark, tmp_path, monkeypatch
):
    table = Warehouse(spark, str(tmp_path)).table("employee_facts")
    deduplicated_months = []
    for actual, months in enumerate([[202601, 202602], [202601, 202602], [202602]]):
        facts = [employee_fact(month, 1, 1, actual=actual) for month in months]
        table.write_changes(create_df(spark, "employee_facts", facts))

    def spy_latest_per_key(df, *args):
        deduplicated_months.extend(values(df, "month_key"))
        return latest_per_key(df, *args)

    monkeypatch.setattr(changes, "latest_per_key", spy_latest_per_key)
    assert values(table.read(), "month_key", "actual") == [(202601, 1), (202602, 2)]
    assert deduplicated_months == [202602, 202602]
