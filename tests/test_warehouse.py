"""Tests that warehouse writes modify only the intended rows and partitions."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tallyhouse.jobs.rollups import rebuild_rollup, refresh_derived
from tallyhouse.runtime import SHARED_FOLDER_SETTING, get_shared_folder
from tallyhouse.sources.snapshot import Snapshot
from tallyhouse.sources.warehouse import Warehouse
from tests.support import (
    SAMPLE_COMPANY_TABLES,
    department_fact,
    employee_fact,
    create_df,
    create_snapshot,
    values,
    create_warehouse,
)

FACTS = [
    employee_fact(202601, 1, 1, actual=10, target=10),
    employee_fact(202601, 2, 2, "NOT_STARTED"),
    employee_fact(202602, 1, 1, "IN_PROGRESS", actual=9, target=10),
]


@pytest.fixture
def warehouse(spark, tmp_path):
    department_facts = [
        department_fact(202601, 1, 2, 50),
        department_fact(202603, 1, 2, 95),
    ]
    return create_warehouse(
        spark, tmp_path, employee_facts=FACTS, department_facts=department_facts
    )


def files_of(warehouse: Warehouse, table: str, month: int) -> set[Path]:
    return set(Path(warehouse.table(table).path, f"month_key={month}").iterdir())


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    january_files = files_of(warehouse, "employee_facts", 202601)
    changes = [
        employee_fact(202602, 1, 1, actual=7),
        employee_fact(202602, 3, 1, actual=8),
    ]
    warehouse.table("employee_facts").upsert(
        create_df(spark, "employee_facts", changes)
    )
    assert values(warehouse["employee_facts"], "actual") == [7, 8, 10, None]
    assert files_of(warehouse, "employee_facts", 202601) == january_files


def test_failed_write_leaves_table_unchanged(warehouse):
    original_rows = values(warehouse["employee_facts"])
    failing_expr = F.when(
        F.col("month_key") == 202602, F.raise_error("lost task")
    ).otherwise(0)
    with pytest.raises(Exception, match="lost task"):
        failing_df = warehouse["employee_facts"].withColumn("actual", failing_expr)
        warehouse.table("employee_facts").replace_partitions(failing_df)
    assert values(warehouse["employee_facts"]) == original_rows


def test_replace_partition_keeps_existing_rows_until_write_succeeds(spark, warehouse):
    facts_table = warehouse.table("employee_facts")
    replacement_df = create_df(spark, "employee_facts", FACTS)
    failing_expr = F.when(F.spark_partition_id() >= 0, F.raise_error("lost task"))
    with pytest.raises(Exception, match="lost task"):
        facts_table.replace_partition(
            202601, replacement_df.repartition(2).withColumn("actual", failing_expr)
        )
    assert values(facts_table.read(), "month_key") == [202601, 202601, 202602]
    facts_table.replace_partition(202601, replacement_df.limit(0))
    assert values(facts_table.read(), "month_key") == [202602]


def test_delete_handles_partially_and_fully_matched_partitions(spark, warehouse):
    facts_table = warehouse.table("employee_facts")
    delete_keys_df = spark.range(1, 2).toDF("kpi_id")
    assert facts_table.delete(delete_keys_df) == 2
    assert values(facts_table.read(), "month_key", "kpi_id") == [(202601, 2)]
    assert facts_table.delete(delete_keys_df) == 0


def test_refresh_reads_earlier_months_but_writes_only_from_start_month(warehouse):
    refresh_derived(warehouse, 202602)
    derived_rows = values(
        warehouse["department_facts"], "month_key", "previous_value", "status_flag"
    )
    assert derived_rows == [(202601, None, None), (202603, 50, "YELLOW")]


def test_single_month_rollup_with_company_totals_is_idempotent(warehouse):
    for _ in range(2):
        rebuild_rollup(warehouse, [202602], include_company=True)
        rollup_df = warehouse["department_facts"].filter("department_id != 2")
        assert values(
            rollup_df, "month_key", "department_id", "kpi_id", "actual", "status_flag"
        ) == [
            (202602, -99, 1, 9, "YELLOW"),
            (202602, -99, 3, 0, "RED"),
            (202602, 1, 1, 9, "YELLOW"),
            (202602, 1, 3, 0, "RED"),
        ]


def test_dropping_stale_rollups_preserves_feed_facts_and_other_months(spark, warehouse):
    feed_facts_df = create_df(
        spark, "department_facts", [department_fact(202601, 2, 2, 7, run_id=1)]
    )
    warehouse.table("department_facts").append(feed_facts_df)
    rebuild_rollup(warehouse, [202601], drop_vanished=True)
    assert values(
        warehouse["department_facts"].filter("department_id = 2"), "actual"
    ) == [7, 95]


def test_warehouse_is_readable_as_snapshot(spark, tmp_path, warehouse):
    export_snapshot = Snapshot(spark, str(tmp_path / "export"))
    warehouse_snapshot = Snapshot(spark, warehouse.root)
    for name in ("employee_facts", "departments"):
        assert values(warehouse_snapshot[name]) == values(export_snapshot[name])


def test_sandbox_uses_shared_folder_and_rejects_writes_to_linked_tables(
    spark, tmp_path
):
    sandbox = Warehouse.sandbox(create_snapshot(spark, tmp_path, SAMPLE_COMPANY_TABLES))
    assert get_shared_folder(spark) == spark.conf.get(SHARED_FOLDER_SETTING)
    assert sandbox.root.startswith(get_shared_folder(spark))
    with pytest.raises(PermissionError):
        sandbox.table("employees").append(sandbox["employees"])


def test_missing_fact_table_is_empty_but_missing_dimension_table_raises(
    spark, tmp_path
):
    empty_warehouse = Warehouse(spark, str(tmp_path))
    assert empty_warehouse["employee_facts"].isEmpty()
    with pytest.raises(FileNotFoundError):
        empty_warehouse.table("employees").read()
