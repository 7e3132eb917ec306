"""Backfill jobs for records already in the ``employee_feed`` staging table."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.periods import wall_clock
from tallyhouse.jobs.runs import utc_now
from tallyhouse.model import (
    EMPLOYEE_FACT_KEY,
    EMPLOYEE_FACT_VALUES,
    SUCCESS,
    TableProvider,
)
from tallyhouse.operators import records
from tallyhouse.operators.calendar import get_calendar_range
from tallyhouse.operators.documents import EMPLOYEE_FEED
from tallyhouse.operators.keyed import upsert_with_change_type
from tallyhouse.runtime import materialize, materialize_as_table, run_concurrently
from tallyhouse.sources.warehouse import Warehouse

TRANSFORM_JOB = "transform_staged_runs"


def classify_records(tables: TableProvider, staged_df: DataFrame) -> DataFrame:
    """Resolve and validate employee records against the dimensions and calendar in ``tables``."""
    return records.classify_employee_records(
        staged_df,
        tables["employees"],
        tables["kpi_definitions"],
        get_calendar_range(tables),
    )


def classify_and_materialize(warehouse: Warehouse, staged_df: DataFrame) -> DataFrame:
    """Run :func:`classify_records` and materialize only the columns that facts and rejects need."""
    return materialize_as_table(
        records.prune_employee_columns(classify_records(warehouse, staged_df))
    )


def _insert_missing_rejects(warehouse: Warehouse, classified_df: DataFrame) -> None:
    warehouse.table("reject_log").insert_missing(
        classified_df.filter("reject_reason IS NOT NULL")
    )


def _insert_missing_runs(
    warehouse: Warehouse, job_name: str, runs_df: DataFrame
) -> None:
    now = wall_clock(utc_now())
    log_columns = {
        "job_name": F.lit(job_name),
        "attempt": F.lit(1),
        "status": F.lit(SUCCESS),
    }
    log_entries_df = runs_df.withColumns(
        {**log_columns, "started_at": now, "finished_at": now}
    )
    warehouse.table("run_log").insert_missing(log_entries_df)


def log_rejects(warehouse: Warehouse) -> None:
    """Append invalid staged records to the reject log, skipping those already logged."""
    _insert_missing_rejects(
        warehouse,
        records.prune_employee_columns(
            classify_records(warehouse, warehouse["employee_feed"])
        ),
    )


def reconcile_staged_runs(warehouse: Warehouse) -> DataFrame:
    """Return row counts by outcome for each staged run.

    Runs missing from the run log, such as imported ones, are logged as employee loads.
    """
    runs_df = materialize(
        records.count_run_outcomes(
            classify_records(warehouse, warehouse["employee_feed"])
        )
    )
    unlogged_df = runs_df.join(warehouse["run_log"], "run_id", "left_anti")
    _insert_missing_runs(warehouse, EMPLOYEE_FEED.job_name, unlogged_df)
    return runs_df


def transform_staged_runs(warehouse: Warehouse) -> None:
    """Apply pending staged runs, overwriting the month partitions that each run covers.

    A late-arriving run does not overwrite months already loaded by a run with a higher ID.
    Runs are marked as applied last, so an interruption only causes them to be reapplied.
    """
    applied_df = warehouse["applied_runs"]
    staged_df = warehouse["employee_feed"].filter("run_id IS NOT NULL")
    classified_df = classify_and_materialize(
        warehouse, staged_df.join(applied_df, "run_id", "left_anti")
    )
    runs_df = materialize(records.compute_run_coverage(classified_df))
    coverage_df = applied_df.unionByName(runs_df.select(applied_df.columns))
    latest_df = records.get_latest_run_records(classified_df, coverage_df)
    run_concurrently(
        warehouse.spark,
        lambda: _insert_missing_rejects(warehouse, classified_df),
        lambda: warehouse.table("employee_facts").replace_partitions(latest_df),
    )
    _insert_missing_runs(warehouse, TRANSFORM_JOB, runs_df)
    warehouse.table("applied_runs").append(runs_df)


def merge_corrections(warehouse: Warehouse) -> None:
    """Upsert the latest staged record per key into the employee facts, without deleting rows.

    Only affected month partitions are rewritten; ``last_change`` holds each row's change type.
    """
    classified_df = classify_and_materialize(warehouse, warehouse["employee_feed"])
    run_concurrently(
        warehouse.spark,
        lambda: _insert_missing_rejects(warehouse, classified_df),
        lambda: _merge_classified_records(warehouse, classified_df),
    )


def recover_kpis(warehouse: Warehouse, kpi_ids: Collection[int]) -> list[int]:
    """Upsert only the given KPIs, as in :func:`merge_corrections`; return the affected months."""
    accepted_df = records.accepted(
        classify_records(warehouse, warehouse["employee_feed"])
    )
    filtered_df = accepted_df.filter(F.col("kpi_id").isin(list(kpi_ids)))
    return _merge_classified_records(
        warehouse, materialize_as_table(records.prune_employee_columns(filtered_df))
    )


def _merge_classified_records(
    warehouse: Warehouse, classified_df: DataFrame
) -> list[int]:
    fact_table = warehouse.table("employee_facts")
    months = fact_table.partitions_of(records.accepted(classified_df))
    latest_df = fact_table.conform(
        records.deduplicate_employee_records(classified_df, carried=["run_id"])
    )
    merged_df = upsert_with_change_type(
        fact_table.read_partitions(months),
        latest_df,
        EMPLOYEE_FACT_KEY,
        EMPLOYEE_FACT_VALUES,
    )
    fact_table.replace_partitions(merged_df.withColumn("last_change", F.col("change")))
    return months
