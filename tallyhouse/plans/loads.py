"""Plans that run the fact load, correction and deletion jobs in a sandbox warehouse."""

import logging
from collections.abc import Collection, Mapping
from contextlib import suppress
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.jobs import (
    backfill,
    closing,
    loading,
    registries,
    retention,
    rollups,
    runs,
)
from tallyhouse.model import (
    COMPLETION_KPI,
    DEPARTMENT_FACT_KEY,
    DEPARTMENT_FACT_VALUES,
    DERIVED_VALUES,
    EMPLOYEE_FACT_VALUES,
    SUCCESS,
)
from tallyhouse.operators.documents import DEPARTMENT_FEED, EMPLOYEE_FEED, FeedSpec
from tallyhouse.operators.keyed import upsert_with_change_type, union_all
from tallyhouse.operators.ordering import get_top_n
from tallyhouse.operators.quality import count_table_rows
from tallyhouse.plans.defaults import (
    FIRST_POLL,
    MONTH,
    NOW,
    PER_EMPLOYEE_FACT,
    REPLAY_OPTIONS,
)
from tallyhouse.plans.rollups import read_department_facts
from tallyhouse.runtime import create_literal_df, materialize, run_concurrently
from tallyhouse.sources.archive import ArchiveInbox
from tallyhouse.sources.inbox import Inbox
from tallyhouse.sources.snapshot import Snapshot
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

EMPLOYEE_FACT_COLUMNS = [*PER_EMPLOYEE_FACT, *EMPLOYEE_FACT_VALUES]
DEPARTMENT_TABLES = ("department_facts", "kpi_targets")

# KPIs onboarded by default, mapped to their source metric codes in the feed.
NEW_KPIS = {"FINDINGS_SCORE": "M_FINDINGS", "DESK_AUDITS": "M_DESK"}


def create_sandbox_with_department_facts(
    tables: Snapshot, *copied: str, empty: Collection[str] = ()
) -> Warehouse:
    """Create a sandbox that includes department facts, with derived values as in production."""
    warehouse = Warehouse.sandbox(tables, empty=["department_facts", *empty])
    run_concurrently(
        tables.spark,
        lambda: warehouse.import_tables(tables, set(copied) - {"department_facts"}),
        lambda: rollups.store_department_facts(warehouse, tables["department_facts"]),
    )
    return warehouse


def rehearsal(
    spark: SparkSession,
    data_dir: str,
    feed: FeedSpec = EMPLOYEE_FEED,
    copied: tuple[str, ...] = retention.FACT_TABLES,
) -> tuple[Warehouse, Inbox]:
    """Create a sandbox warehouse and an inbox containing the feed's archived files.

    The sandbox is built by :func:`create_sandbox_with_department_facts`. The staging table starts
    empty unless it is listed in ``copied``.
    """
    tables = Snapshot(spark, data_dir)
    warehouse, inbox = run_concurrently(
        spark,
        lambda: create_sandbox_with_department_facts(
            tables, *copied, empty={feed.staging_table} - set(copied)
        ),
        lambda: ArchiveInbox(tables).restored(feed.name),
    )
    return warehouse, inbox


def load_employee_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load and return the employee facts, flagging the newly loaded rows."""
    warehouse, inbox = rehearsal(spark, data_dir)
    loading.load_employee_feed(warehouse, inbox, REPLAY_OPTIONS)
    return warehouse["employee_facts"].selectExpr(
        *EMPLOYEE_FACT_COLUMNS, "file_path IS NOT NULL AS loaded"
    )


def load_feed_month(
    spark: SparkSession, data_dir: str, month: int = MONTH
) -> DataFrame:
    """Load one month's files and return the department facts from that month onward."""
    warehouse, inbox = rehearsal(spark, data_dir)
    closing.load_month(warehouse, inbox, month, REPLAY_OPTIONS)
    return read_department_facts(warehouse).filter(F.col("month_key") >= month)


class InjectedFailure(RuntimeError):
    """Raised to abort a load deliberately and verify that it can be restarted."""


def restart_feed_load(
    spark: SparkSession, data_dir: str, first_poll: datetime = FIRST_POLL
) -> DataFrame:
    """Simulate failure recovery: poll three times, failing the second after staging and retrying it.

    Returns the run log entries of the three successful runs, with the fact row count after each.
    """
    warehouse, inbox = rehearsal(spark, data_dir)
    fact_counts = []

    def poll(
        source_inbox: Inbox, options: loading.LoadOptions = REPLAY_OPTIONS
    ) -> None:
        loading.load_employee_feed(warehouse, source_inbox, options)
        fact_counts.append(warehouse["employee_facts"].count())

    def fail_after_staging(step: str) -> None:
        if step == "stage":
            raise InjectedFailure("stopped after staging")

    poll(inbox.modified(before=first_poll))
    with suppress(InjectedFailure):
        poll(inbox, replace(REPLAY_OPTIONS, on_step=fail_after_staging))
    while len(fact_counts) < 3:
        poll(inbox)

    successful_runs = get_top_n(
        runs.attempts(warehouse).filter(F.col("status") == SUCCESS), ["run_id"], 3
    )
    run_no = F.col("position").cast("int")
    return successful_runs.select(
        run_no.alias("run_no"),
        "files_loaded",
        "files_skipped",
        "rows_read",
        "rows_rejected",
        "rows_written",
        F.element_at(F.lit(fact_counts), run_no).cast("bigint").alias("fact_rows"),
    )


def transform_staged_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all staged runs in order and return the employee facts with their source run IDs."""
    warehouse = Warehouse.sandbox(Snapshot(spark, data_dir), "employee_facts")
    backfill.transform_staged_runs(warehouse)
    return warehouse["employee_facts"].select(*EMPLOYEE_FACT_COLUMNS, "run_id")


def merge_feed_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged records into the employee facts and return each fact with its change type."""
    warehouse = Warehouse.sandbox(Snapshot(spark, data_dir), "employee_facts")
    backfill.merge_corrections(warehouse)
    change_type = F.coalesce("last_change", F.lit("KEPT")).alias("change")
    return warehouse["employee_facts"].select(*EMPLOYEE_FACT_COLUMNS, change_type)


def load_department_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the department files and return the department facts."""
    warehouse, inbox = rehearsal(spark, data_dir, DEPARTMENT_FEED, DEPARTMENT_TABLES)
    loading.load_department_feed(warehouse, inbox, REPLAY_OPTIONS)
    return read_department_facts(warehouse)


def reprocess_staged_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the department files, add aliases and reprocess the staged records.

    Returns the department facts, each with its change type from the second pass.
    """
    warehouse, inbox = rehearsal(spark, data_dir, DEPARTMENT_FEED, DEPARTMENT_TABLES)
    load_result = loading.load_department_feed(warehouse, inbox, REPLAY_OPTIONS)
    facts_before = materialize(read_department_facts(warehouse))
    registries.build_aliases(warehouse)
    log.info(
        "transformed again: %s",
        loading.reprocess_department_run(warehouse, load_result.run_id),
    )
    facts_after = read_department_facts(warehouse)
    changes = upsert_with_change_type(
        facts_before, facts_after, DEPARTMENT_FACT_KEY, DEPARTMENT_FACT_VALUES
    )
    current_facts = changes.filter("change != 'KEPT'").replace(
        "UNCHANGED", "KEPT", "change"
    )
    return current_facts.select(*facts_after.columns, "change")


def onboard_kpis(
    spark: SparkSession, data_dir: str, source_codes: Mapping[str, str] = NEW_KPIS
) -> DataFrame:
    """Onboard higher-is-better employee KPIs and backfill their history from staging.

    Returns the department facts for those KPIs and for the completion KPI.
    """
    tables = Snapshot(spark, data_dir)
    warehouse = Warehouse.sandbox(tables, "kpi_definitions", *retention.FACT_TABLES)
    common_fields = {"kpi_scope": "EMPLOYEE", "direction": "H", "is_checklist": False}
    kpi_rows = [
        common_fields | {"kpi_code": kpi_code, "source_metric_code": source_code}
        for kpi_code, source_code in source_codes.items()
    ]
    schema = """kpi_code string, source_metric_code string, kpi_scope string, direction string,
        is_checklist boolean"""
    registries.onboard_kpis(warehouse, create_literal_df(spark, kpi_rows, schema))
    selected_kpis = warehouse["kpi_definitions"].filter(
        F.col("kpi_code").isin(*source_codes, COMPLETION_KPI)
    )
    value_columns = ["actual", "target", "numerator", "denominator", *DERIVED_VALUES]
    facts = warehouse["department_facts"].join(selected_kpis, "kpi_id")
    return facts.select("month_key", "kpi_code", "department_id", *value_columns)


def month_end_close(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Run the load, rollup and mailing steps and return each active recipient's send decision."""
    warehouse, inbox = rehearsal(
        spark, data_dir, copied=(*retention.FACT_TABLES, "delivery_log")
    )
    _, mailing_result = closing.close_month(warehouse, inbox, now, REPLAY_OPTIONS)
    return mailing_result.plan.selectExpr(
        "subscription_id",
        "month_key",
        "total AS kpi_rows",
        "red AS red_rows",
        "decision",
    )


def purge_month(spark: SparkSession, data_dir: str, month: int = 202607) -> DataFrame:
    """Delete a month from both fact tables and return the remaining totals by table and month."""
    warehouse = Warehouse.sandbox(Snapshot(spark, data_dir), *retention.FACT_TABLES)
    retention.purge_month(warehouse, month)
    aggregations = [
        F.count("*").alias("row_count"),
        F.sum("actual").alias("actual_sum"),
    ]
    return union_all(
        [
            warehouse[name]
            .groupBy(F.lit(name).alias("table_name"), "month_key")
            .agg(*aggregations)
            for name in retention.FACT_TABLES
        ]
    )


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cascade-delete retired KPIs and orphaned subscriptions and return row counts per table."""
    tables = Snapshot(spark, data_dir)
    table_names = ["kpi_definitions", *retention.KPI_DEPENDENTS, "subscriptions"]
    warehouse = Warehouse.sandbox(tables, *table_names)
    run_concurrently(
        spark,
        lambda: retention.delete_retired_kpis(warehouse),
        lambda: retention.delete_orphaned_subscriptions(warehouse),
    )
    counts_before = count_table_rows({name: tables[name] for name in table_names}).toDF(
        "table_name", "rows_before"
    )
    counts_after = count_table_rows(
        {name: warehouse[name] for name in table_names}
    ).toDF("table_name", "rows_after")
    return (
        counts_before.unionByName(counts_after, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            F.max("rows_before").alias("rows_before"),
            (F.max("rows_before") - F.max("rows_after")).alias("rows_deleted"),
            F.max("rows_after").alias("rows_after"),
        )
    )
