"""Tests for upserts and deletes by key: change sets, compaction and bucketing."""

import re
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.jobs import corrections
from tallyhouse.model import EMPLOYEE_FACT_KEY
from tallyhouse.runtime import materialize_as_table
from tallyhouse.sources import warehouse as warehouses
from tallyhouse.sources.changes import list_change_sets
from tallyhouse.sources.snapshot import Snapshot
from tallyhouse.sources.warehouse import Warehouse
from tests.support import list_data_files, employee_fact, create_df, values


def generate_facts_df(spark, count, actual="xxhash64(id) % 1000000"):
    return spark.range(count).selectExpr(
        *(
            "202601 + id % 2 AS month_key",
            "id div 10 AS employee_id",
            "id % 10 AS kpi_id",
        ),
        *(
            "1 AS department_id",
            "10 AS target",
            f"{actual} AS actual",
            "NULL AS run_id",
        ),
        *("'DONE' AS completion_status", "NULL AS completed_date"),
    )


@pytest.mark.parametrize("buckets", [None, 3])
def test_table_matches_reference_dict_after_changes_and_compaction(
    spark, tmp_path, monkeypatch, buckets
):
    monkeypatch.setattr(warehouses, "MOST_CHANGE_SETS", 3)
    table = Warehouse(spark, str(tmp_path)).table("employee_facts")
    rng = Random(7)
    keys = [
        (month, employee_id)
        for month in (202601, 202602, 202603)
        for employee_id in range(5)
    ]

    def to_facts_df(actuals):
        facts = [
            employee_fact(*key, 1, actual=actual) for key, actual in actuals.items()
        ]
        return create_df(spark, "employee_facts", facts)

    def matches_expected(df):
        rows = values(df, "month_key", "employee_id", "actual")
        return rows == sorted(
            (*key, actual) for key, actual in expected.items() if actual
        )

    table.create(to_facts_df(expected := dict.fromkeys(keys[:8], 1)), buckets)
    for _ in range(5):
        batch = {key: rng.choice([0, 2, 3]) for key in rng.sample(keys, 9)}
        assert (
            table.write_changes(to_facts_df(batch), removed=F.col("actual") == 0).rows
            == 9
        )
        expected |= batch
        assert matches_expected(table.read_partitions(table.partitions()))
        assert all(
            len(sets) < 3 for sets in list_change_sets(spark, table.path).values()
        )
    assert list_change_sets(spark, table.path) and matches_expected(
        Snapshot(spark, str(tmp_path))[table.name]
    )

    monkeypatch.undo()
    table.write_changes(
        to_facts_df(deleted := dict.fromkeys(keys[4:10], 0)), removed=True
    )
    table.append(to_facts_df(reinserted := {keys[4]: 9}))
    expected |= deleted | reinserted
    assert matches_expected(table.read())
    table.compact()
    assert matches_expected(
        table.read_partitions(table.partitions())
    ) and not list_change_sets(spark, table.path)
    assert matches_expected(spark.read.parquet(table.path))


def test_write_size_is_proportional_to_batch_and_replay_writes_nothing(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    table = warehouse.table("employee_facts")
    table.create(generate_facts_df(spark, 500_000))
    batch_df = materialize_as_table(
        table.conform(generate_facts_df(spark, 1000, actual="id + 0.5"))
    )
    listings = [list_data_files(warehouse, table.name)]
    for _ in range(2):
        table.write_changes(
            corrections.changed_facts(warehouse, batch_df, [202601, 202602])
        )
        listings.append(list_data_files(warehouse, table.name))
    size_before, size_after = (
        sum(file.stat().st_size for file in files) for files in listings[:2]
    )
    assert listings[0] < listings[1] == listings[2] and size_after < 1.01 * size_before
    totals_df = table.read().agg(F.count("*"), F.count_if(F.col("actual") % 1 == 0.5))
    assert values(totals_df) == [(500_000, 1000)]


def count_downstream_shuffles(plan: str, scan_pattern: str) -> list[int]:
    """Count the Exchange nodes downstream of each plan line that matches ``scan_pattern``."""
    ancestors, counts = [], []
    for line in plan.splitlines():
        depth = len(re.match(r"[ :+-]*", line)[0])
        ancestors = [*(node for node in ancestors if node[0] < depth), (depth, line)]
        if re.search(scan_pattern, line):
            counts.append(sum("Exchange" in text for _, text in ancestors))
    return counts


@pytest.mark.parametrize("buckets", [None, 8])
def test_merge_and_validation_avoid_shuffling_facts_only_when_bucketed(
    spark, tmp_path, capsys, spread_out, buckets
):
    warehouse = Warehouse(spark, str(tmp_path))
    months = [202601, 202602]
    table = warehouse.table("employee_facts")
    table.create(generate_facts_df(spark, 2000), buckets)
    batch_df = materialize_as_table(
        table.conform(generate_facts_df(spark, 100, actual="0.5"))
    )
    for expected_diff_count in 100, 90:
        for diff_fn in corrections.changed_facts, corrections.unfaithful_facts:
            diff_df = diff_fn(warehouse, batch_df, months)
            diff_df.explain()
            plan = re.sub(
                r".*change_no.*PartitionFilters.*", "", capsys.readouterr().out
            )
            counts = count_downstream_shuffles(
                plan, r"PartitionFilters: \[[^\]]*month_key"
            )
            assert counts and any(counts) == (buckets is None)
            assert diff_df.count() == expected_diff_count
        table.write_changes(batch_df.filter("month_key = 202601 AND employee_id < 2"))
    if buckets:
        base_file = min(
            list_data_files(warehouse, table.name), key=lambda path: len(path.parts)
        )
        keys = (
            spark.read.parquet(str(base_file)).select(*EMPLOYEE_FACT_KEY[::2]).collect()
        )
        assert keys == sorted(keys)
