"""Tests for incremental department rollups against a full refresh, and for batch retries."""

from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.jobs import corrections, rollups
from tallyhouse.plans import upkeep, upkeep_sql
from tallyhouse.sources.warehouse import Warehouse
from tests import support
from tests.support import department_fact, create_df, staged_record, values
from tests.test_streams import inject_failure_after_write


def compute_expected_rollup(actuals):
    """Return the expected (department ID, month, actual, previous value) rows."""
    rows, previous_actuals = [], {}
    for (department_id, month), actual in sorted(actuals.items()):
        rows.append((department_id, month, actual, previous_actuals.get(department_id)))
        previous_actuals[department_id] = actual
    return rows


def stored(warehouse):
    columns = "department_id", "month_key", "actual", "previous_value"
    return values(warehouse["department_facts"].filter("kpi_id = 1"), *columns)


def to_department_facts(actuals):
    return [
        department_fact(month, 1, dept, actual)
        for (dept, month), actual in actuals.items()
    ]


@pytest.fixture
def warehouse(spark, tmp_path):
    dept_facts = to_department_facts({(1, 202501): 7, (1, 202609): 100, (2, 202501): 8})
    facts = [support.employee_fact(202608, 1, 1, target=10, actual=10)]
    return support.create_warehouse(
        spark, tmp_path, department_facts=dept_facts, employee_facts=facts
    )


def batch(spark, *records):
    rows = [staged_record(stg_id, 1, 202608, *record) for stg_id, *record in records]
    return create_df(spark, "employee_feed", rows)


def test_older_partitions_are_not_read_even_after_compaction(spark, warehouse):
    corrections.apply_corrections(warehouse, batch(spark, (1, 1, "12")), 1)
    assert corrections.compact(warehouse)["department_facts"] == [202608, 202609]
    table = warehouse.table("department_facts")
    backup = {
        file: file.read_bytes()
        for file in Path(table.path, "month_key=202501").glob("part-*")
    }
    for file in backup:
        file.write_text("deliberately corrupted, so that reading it would fail")
    written = corrections.apply_corrections(
        warehouse, batch(spark, (2, 1, "12"), (3, 3, "9")), 2
    )
    assert written == {"reject_log": 0, "employee_facts": 1, "department_facts": 2}
    for file, content in backup.items():
        file.write_bytes(content)
    assert backup and stored(warehouse)[-1] == (2, 202608, 9, 8)

    warehouse.table("kpi_definitions").upsert(
        warehouse["kpi_definitions"].withColumn("direction", F.lit("L"))
    )
    assert not rollups.is_derived_current(warehouse)


def test_retried_batch_publishes_changes_exactly_once(spark, warehouse, monkeypatch):
    batch_df = batch(spark, (1, 1, "4"), (2, 9, "1"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_failure_after_write(patch, "department_facts")
        corrections.apply_corrections(warehouse, batch_df, 5)
    assert set(corrections.apply_corrections(warehouse, batch_df, 5).values()) == {0}
    columns = (
        "batch_no",
        "month_key",
        "kpi_id",
        "change",
        "actual",
        "previous_value",
        "old_actual",
    )
    assert values(warehouse["figure_changes"], *columns) == [
        (5, 202608, 1, "INSERTED", 4, 7, None),
        (5, 202608, 3, "INSERTED", 0, None, None),
        (5, 202609, 1, "DERIVED", 100, 4, 100),
    ]
    assert values(warehouse["reject_log"], "stg_id") == [2]
    with pytest.raises(ValueError, match="cannot follow"):
        corrections.apply_corrections(warehouse, batch_df, 4)


def test_failed_load_recovery_matches_reference_sql(spark, awkward):
    states_df = upkeep.recover_failed_load(spark, awkward.root)
    counts_df = states_df.drop("run_id")
    support.assert_matches_sql(
        counts_df, Path(awkward.root), upkeep_sql.LOAD_STATES_SQL
    )
    assert (
        len(set(values(states_df, "run_id")))
        == len(set(values(states_df, "run_no")))
        > 1
    )


def test_full_rollup_drops_month_with_no_source_facts(awkward):
    warehouse = Warehouse.sandbox(awkward, "employee_facts", empty=["department_facts"])
    rollups.rebuild_rollup(warehouse)
    *remaining_months, deleted_month = warehouse.table("department_facts").partitions()
    expected = values(
        warehouse.table("department_facts").read_partitions(remaining_months)
    )
    warehouse.table("employee_facts").clear_partition(deleted_month)

    rollups.rebuild_rollup(warehouse, drop_vanished=True)
    assert values(warehouse["department_facts"]) == expected
    assert rollups.is_derived_current(warehouse)
