"""Staging plans that turn feed files into typed, resolved and validated records."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import parse_date, parse_number
from tallyhouse.jobs import backfill, loading
from tallyhouse.model import EMPLOYEE_FACT_VALUES, TableProvider
from tallyhouse.operators import documents, months, records, resolving
from tallyhouse.operators.calendar import get_calendar_range
from tallyhouse.operators.resolving import get_departments_with_aliases
from tallyhouse.plans.defaults import (
    FIRST_POLL,
    PER_DEPARTMENT_FACT,
    PER_EMPLOYEE_FACT,
    REPLAY_OPTIONS,
)
from tallyhouse.sources.archive import ArchiveInbox
from tallyhouse.sources.snapshot import Snapshot
from tallyhouse.sources.warehouse import Warehouse


def classify_staged_records(tables: TableProvider) -> DataFrame:
    """Resolve and validate the staged employee records."""
    return backfill.classify_records(tables, tables["employee_feed"])


def classify_department_files(tables: Snapshot) -> DataFrame:
    """Parse, resolve and validate the records in the archived department files."""
    feed = documents.DEPARTMENT_FEED
    staged_df = documents.read_distinct_file_records(
        ArchiveInbox(tables).files(feed.name), feed
    )
    return records.classify_department_records(
        staged_df,
        get_departments_with_aliases(tables),
        tables["kpi_definitions"],
        get_calendar_range(tables),
    )


def feed_file_ledger(
    spark: SparkSession, data_dir: str, first_poll: datetime = FIRST_POLL
) -> DataFrame:
    """Poll the inbox twice and report whether each file's content was new when first seen."""
    tables = Snapshot(spark, data_dir)
    warehouse = Warehouse.sandbox(tables)
    archive = ArchiveInbox(tables)

    def poll_inbox(poll_no: int, **time_range: datetime) -> DataFrame:
        files_df = loading.register_files(
            warehouse, archive.modified(**time_range).restored(), REPLAY_OPTIONS
        ).files
        return files_df.withColumn("poll", F.lit(poll_no))

    ledger_df = poll_inbox(1, before=first_poll).unionByName(
        poll_inbox(2, since=first_poll)
    )
    return ledger_df.select(
        "file_path", "poll", "file_hash", "size_bytes", "record_count", "outcome"
    )


def stage_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the employee files into the staging table, keeping values as raw strings."""
    tables = Snapshot(spark, data_dir)
    feed = documents.EMPLOYEE_FEED
    warehouse = Warehouse.sandbox(tables, empty=[feed.staging_table])
    loading.stage_feed(warehouse, ArchiveInbox(tables), feed, REPLAY_OPTIONS)
    staged_df = warehouse[feed.staging_table]
    return staged_df.selectExpr(
        "source_name AS file_path", "line_no", "month_text", *feed.members
    )


def clean_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the month, target and actual of each staged record."""
    with_month_df = records.parse_months(Snapshot(spark, data_dir)["employee_feed"])
    parsed_df = records.parse_columns(
        with_month_df, target=parse_number, actual=parse_number
    )
    return parsed_df.select(
        "stg_id", "month_key", "in_calendar", "target", "actual", "actual_failed"
    )


def clean_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the completion date of each staged record."""
    staged_df = Snapshot(spark, data_dir)["employee_feed"]
    parsed_df = records.parse_columns(staged_df, completed_date=parse_date)
    return parsed_df.selectExpr(
        "stg_id", "completed_date", "completed_date_failed AS failed"
    )


def resolve_feed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the employee, department and KPI IDs for each staged record."""
    tables = Snapshot(spark, data_dir)
    return resolving.resolve_feed_keys(
        tables["employee_feed"],
        tables["employees"],
        get_departments_with_aliases(tables),
        tables["kpi_definitions"],
    ).select("stg_id", "employee_id", "department_id", "kpi_id")


def resolve_department_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each staged record's free-text department, falling back to the unknown member."""
    tables = Snapshot(spark, data_dir)
    departments_df = get_departments_with_aliases(tables)
    resolved_df = resolving.resolve_department_lenient(
        tables["employee_feed"], departments_df
    )
    return resolved_df.select("stg_id", "department_id", "matched_by")


def unresolved_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unmatched staged codes, ranked by descending frequency."""
    tables = Snapshot(spark, data_dir)
    return resolving.find_unresolved_aliases(
        tables["employee_feed"],
        tables["employees"],
        get_departments_with_aliases(tables),
        tables["kpi_definitions"],
    )


def infer_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported or inferred completion status of each staged record with a known KPI."""
    tables = Snapshot(spark, data_dir)
    kpi_index = resolving.build_kpi_index(tables["kpi_definitions"], "EMPLOYEE")
    matched_df = resolving.match(
        tables["employee_feed"], "kpi_code_text", kpi_index, "inner"
    )
    return records.with_measures_and_status(matched_df).select(
        "stg_id", "completion_status", "inferred"
    )


def reject_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid staged records to the reject log with their reject reason and raw values."""
    warehouse = Warehouse.sandbox(Snapshot(spark, data_dir))
    backfill.log_rejects(warehouse)
    return warehouse["reject_log"].select(
        "stg_id", "run_id", "reject_reason", "raw_payload"
    )


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rejected records by reason, overall and for the latest run with rejects."""
    rejected_df = records.rejected(classify_staged_records(Snapshot(spark, data_dir)))
    return records.summarize_rejects(rejected_df)


def latest_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staging to the latest valid record per month, employee and KPI."""
    latest_df = records.deduplicate_employee_records(
        classify_staged_records(Snapshot(spark, data_dir))
    )
    return latest_df.select(
        *PER_EMPLOYEE_FACT, *EMPLOYEE_FACT_VALUES, "stg_id", "versions"
    )


def run_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the staged row counts of each run and record the runs in the run log."""
    return backfill.reconcile_staged_runs(
        Warehouse.sandbox(Snapshot(spark, data_dir))
    ).select(
        "run_id",
        "source_count",
        "rows_read",
        "rows_rejected",
        "rows_written",
        "duplicates",
        "months_replaced",
    )


def approx_valid_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct employee count per staged month and flag months with low coverage."""
    tables = Snapshot(spark, data_dir)
    return months.estimate_staged_months(
        tables["employee_feed"], get_calendar_range(tables)
    )


def classify_department_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, resolve and validate the records in the department files."""
    return classify_department_files(Snapshot(spark, data_dir)).select(
        "file_path",
        "line_no",
        *PER_DEPARTMENT_FACT,
        *records.DEPARTMENT_NUMERIC_COLUMNS,
        "reject_reason"
    )
