"""Idempotency tests for maintenance jobs: a second run on edge-case tables must change nothing."""

import pytest

from tallyhouse.jobs import backfill, targets
from tests.support import (
    employee_fact,
    create_df,
    kpi,
    staged_record,
    values,
    create_warehouse,
)


def fill_grid(warehouse):
    targets.fill_target_grid(warehouse, 2026)


def upsert_targets(warehouse):
    targets.upsert_targets(warehouse, warehouse["department_facts"])


def test_late_staged_run_does_not_overwrite_months_from_higher_run_ids(spark, tmp_path):
    warehouse = create_warehouse(
        spark, tmp_path, employee_feed=[staged_record(1, 20, 202601, 1, "20")]
    )
    backfill.transform_staged_runs(warehouse)
    late_records = [
        staged_record(2, 10, 202601, 2, "10"),
        staged_record(3, 10, 202602, 2, "10"),
    ]
    warehouse.table("employee_feed").append(
        create_df(spark, "employee_feed", late_records)
    )
    backfill.transform_staged_runs(warehouse)
    assert values(warehouse["employee_facts"], "month_key", "run_id") == [
        (202601, 20),
        (202602, 10),
    ]


def test_reject_log_is_retained_when_staged_records_are_overwritten(spark, tmp_path):
    warehouse = create_warehouse(spark, tmp_path, employee_feed=[])
    for stg_id in 1, 2:
        batch_df = create_df(
            spark, "employee_feed", [staged_record(stg_id, None, 202601, 99, "1")]
        )
        warehouse.table("employee_feed").replace_partitions(batch_df)
        backfill.log_rejects(warehouse)
    assert values(warehouse["employee_feed"], "stg_id") == [2]
    assert values(warehouse["reject_log"], "stg_id") == [1, 2]
