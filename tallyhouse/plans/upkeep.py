"""Warehouse maintenance plans: validated imports, corrections and failure recovery."""

import logging
from collections.abc import Mapping, Sequence
from contextlib import suppress
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.periods import wall_clock
from tallyhouse.jobs import backfill, corrections, importing, loading
from tallyhouse.jobs.quality import get_load_states
from tallyhouse.model import TABLE_SPECS
from tallyhouse.operators.documents import EMPLOYEE_FEED
from tallyhouse.operators.keyed import union_all
from tallyhouse.plans.defaults import FIRST_POLL, REPLAY_OPTIONS
from tallyhouse.plans.loads import (
    InjectedFailure,
    rehearsal,
    create_sandbox_with_department_facts,
)
from tallyhouse.runtime import (
    new_shared_path,
    materialize_as_table,
    run_concurrently,
    get_shuffle_partitions,
)
from tallyhouse.sources.snapshot import Snapshot
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Start timestamps of the second and third correction batches.
BATCH_STARTS = (FIRST_POLL, datetime(2026, 9, 12))


def import_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import eight tables into an empty warehouse; list each row with any rule it violated."""
    tables = Snapshot(spark, data_dir)
    warehouse = Warehouse(spark, new_shared_path(spark, "warehouse"))
    source_dfs = {name: tables[name] for name in importing.GATED_TABLES}
    report = importing.import_rows(warehouse, source_dfs)
    log.info("imported: %s", report)

    def get_row_outcomes(name: str) -> DataFrame:
        key_columns = TABLE_SPECS[name].key
        quarantined_df = importing.quarantined(warehouse, name)
        all_rows_df = warehouse[name].unionByName(
            quarantined_df, allowMissingColumns=True
        )
        month_expr, kpi_expr = (
            column if len(key_columns) > 1 else "NULL"
            for column in ("month_key", "kpi_id")
        )
        return all_rows_df.selectExpr(
            f"'{name}' AS table_name",
            f"{key_columns[0]} AS row_id",
            f"int({month_expr}) AS month_key",
            f"bigint({kpi_expr}) AS kpi_id",
            "rule_name",
        )

    return union_all(list(map(get_row_outcomes, source_dfs)))


def readmit_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import an export whose employees table arrives late, then reprocess the quarantined rows.

    Returns, per non-empty table, the quarantined row counts before and after reprocessing and the
    stored row count.
    """
    tables = Snapshot(spark, data_dir)
    warehouse = Warehouse(spark, new_shared_path(spark, "warehouse"))
    initial_batch = {name: tables[name] for name in importing.GATED_TABLES}
    late_batch = {"employees": initial_batch.pop("employees")}
    for batch in initial_batch, late_batch:
        importing.import_rows(warehouse, batch)
    dfs_by_metric = {"waiting_before": importing.get_pending_quarantine_rows(warehouse)}
    report = importing.readmit(warehouse)
    log.info("readmitted: %s", report)
    dfs_by_metric["waiting_after"] = importing.get_pending_quarantine_rows(warehouse)
    dfs_by_metric["stored_rows"] = union_all(
        [
            warehouse[name].select(F.lit(name).alias("table_name"))
            for name in importing.GATED_TABLES
        ]
    )
    return _count_rows_by("table_name", dfs_by_metric)


def propagate_corrections(
    spark: SparkSession, data_dir: str, batch_starts: Sequence[datetime] = BATCH_STARTS
) -> DataFrame:
    """Apply staged records in batches by load time, compact, and return the published changes."""
    tables = Snapshot(spark, data_dir)
    warehouse = create_sandbox_with_department_facts(tables, "employee_facts")
    after_start_flags = [
        (F.col("loaded_at") >= wall_clock(start)).cast("int") for start in batch_starts
    ]
    for batch_no in range(1, len(after_start_flags) + 2):
        batch_df = tables["employee_feed"].filter(
            sum(after_start_flags, F.lit(1)) == batch_no
        )
        write_stats = corrections.apply_corrections(warehouse, batch_df, batch_no)
        log.info("batch %d wrote %s", batch_no, write_stats)
    corrections.compact(warehouse)
    return warehouse["figure_changes"]


def reconcile_bucketed_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket the employee facts and upsert the staged records without shuffling the fact table.

    Returns, per month, the fact count after the upsert, the number of keys written, and the number
    of actuals that differ from staging before and after the upsert.
    """
    tables = Snapshot(spark, data_dir)
    warehouse = Warehouse.sandbox(tables)
    fact_table = warehouse.table("employee_facts")
    _, latest = run_concurrently(
        spark,
        lambda: fact_table.create(
            tables["employee_facts"], buckets=get_shuffle_partitions(spark)
        ),
        lambda: corrections.latest_records(
            backfill.classify_records(tables, tables["employee_feed"])
        ),
    )
    # Upserts leave existing files intact, so these two DataFrames still read the pre-upsert state.
    dfs_by_metric = {
        "written_rows": corrections.changed_facts(warehouse, *latest),
        "altered_before": corrections.unfaithful_facts(warehouse, *latest),
    }
    fact_table.write_changes(dfs_by_metric["written_rows"])
    dfs_by_metric = {"fact_rows": fact_table.read()} | dfs_by_metric
    dfs_by_metric["altered_after"] = corrections.unfaithful_facts(warehouse, *latest)
    return _count_rows_by("month_key", dfs_by_metric)


def _count_rows_by(column: str, dfs_by_metric: Mapping[str, DataFrame]) -> DataFrame:
    labelled_dfs = [
        df.select(column, F.lit(name).alias("kind"))
        for name, df in dfs_by_metric.items()
    ]
    count_exprs = [
        F.count_if(F.col("kind") == name).alias(name) for name in dfs_by_metric
    ]
    return union_all(labelled_dfs).groupBy(column).agg(*count_exprs)


def recover_failed_load(
    spark: SparkSession,
    data_dir: str,
    failing_month: int = 202607,
    other_month: int = 202609,
) -> DataFrame:
    """Simulate recovery: fail one month's load before its rollup, load another, retry the first.

    Returns the state of all runs so far after each step. Months without files are skipped.
    """
    warehouse, inbox = rehearsal(spark, data_dir)
    state_dfs, run_no = [], F.lit(None).cast("int")
    for step, month in enumerate([failing_month, other_month, failing_month], 1):
        failure_hook = _inject_failure if step == 1 else None
        options = replace(
            REPLAY_OPTIONS, month=month, roll_up=[month], before_roll_up=failure_hook
        )
        if not (files_df := inbox.files(EMPLOYEE_FEED.name, month)).isEmpty():
            with suppress(InjectedFailure):
                loading.load_employee_files(warehouse, files_df, options)
        state_df = materialize_as_table(
            get_load_states(warehouse).drop("error_message")
        )
        latest_run_id = state_df.agg(F.max("run_id")).first()[0]
        run_no = F.coalesce(
            run_no, F.when(F.col("run_id") == F.lit(latest_run_id), step)
        )
        state_dfs.append(
            state_df.select(F.lit(step).alias("after_run"), run_no.alias("run_no"), "*")
        )
    return union_all(state_dfs)


def _inject_failure() -> None:
    raise InjectedFailure("stopped before the roll-up")
