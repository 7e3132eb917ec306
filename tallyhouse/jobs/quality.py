"""Warehouse-wide data quality checks: constraint validation and load reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.jobs.backfill import classify_records
from tallyhouse.jobs.runs import get_latest_attempts
from tallyhouse.model import (
    DEPARTMENT_FACT_KEY,
    EMPLOYEE_FACT_KEY,
    SUCCESS,
    UNKNOWN_ID,
    TableProvider,
)
from tallyhouse.operators import constraints, documents, lineage, quality, records
from tallyhouse.operators.calendar import get_calendar_range
from tallyhouse.operators.constraints import Rule
from tallyhouse.operators.documents import DEPARTMENT_FEED, EMPLOYEE_FEED, FeedSpec
from tallyhouse.operators.keyed import union_all
from tallyhouse.operators.production import build_production_rules
from tallyhouse.operators.resolving import get_departments_with_aliases
from tallyhouse.operators.rollup import stale_rollups
from tallyhouse.runtime import materialize, materialize_as_table
from tallyhouse.sources.inbox import Inbox
from tallyhouse.sources.warehouse import Warehouse


def check_constraints(warehouse: Warehouse) -> DataFrame:
    """Store every constraint violation with its rule, and return the violation count per rule."""
    rules = constraints.build_warehouse_rules(warehouse)
    return _store_violations(warehouse, "constraint_violations", rules)


def check_plant_records(
    warehouse: Warehouse,
    production: DataFrame,
    downtime: DataFrame,
    departments: DataFrame,
    products: DataFrame,
    years: tuple[int, int],
) -> DataFrame:
    """Store invalid plant records, and return the checked and violating row counts per rule."""
    rules = build_production_rules(production, downtime, departments, products, years)
    row_counts = dict(
        quality.count_table_rows(
            {"production": production, "downtime": downtime}
        ).collect()
    )
    checked = F.coalesce(
        *[F.when(F.col("rule_name") == r.name, row_counts[r.table]) for r in rules]
    )
    violation_counts = _store_violations(warehouse, "production_violations", rules)
    return violation_counts.select(
        "rule_name", checked.cast("bigint").alias("checked"), "violations"
    )


def _store_violations(
    warehouse: Warehouse, table_name: str, rules: list[Rule]
) -> DataFrame:
    """Overwrite the table with one row per record and violated rule; return the counts per rule."""
    warehouse.table(table_name).replace(constraints.violations(rules))
    return constraints.count_violations(warehouse[table_name], rules)


def demanded_by_files(before: TableProvider, inbox: Inbox, feed: FeedSpec) -> DataFrame:
    """Return the row counts expected after loading all of a feed's files into ``before``."""
    files = inbox.files(feed.name)
    file_metadata = files.drop("content")
    scanned = materialize(
        documents.read_selected_files(files, file_metadata, documents.examine_files)
    )
    classified_files = documents.classify_files(
        scanned, ledger=scanned.select("file_hash").limit(0)
    )
    loaded_files = materialize_as_table(
        classified_files.filter(F.col("outcome") == documents.LOADED)
    )
    staged = documents.read_file_records(files, loaded_files, feed)
    if feed is EMPLOYEE_FEED:
        classified = classify_records(before, staged)
        key_cols = EMPLOYEE_FACT_KEY
    else:
        dimensions = get_departments_with_aliases(before), before["kpi_definitions"]
        classified = records.classify_department_records(
            staged, *dimensions, get_calendar_range(before)
        )
        key_cols = DEPARTMENT_FACT_KEY
    classified = materialize_as_table(classified.select(*key_cols, "reject_reason"))
    accepted_keys = records.accepted(classified).select(*key_cols).distinct()
    months = accepted_keys.select("month_key").distinct()
    retained_keys = (
        before[feed.fact_table].join(months, "month_key", "left_anti").select(*key_cols)
    )
    expected = {
        "STAGED_ROWS": classified,
        "REJECTED_ROWS": classified.filter("reject_reason IS NOT NULL"),
        "FACT_ROWS": accepted_keys.unionByName(retained_keys),
        "LEDGER_FILES": loaded_files,
    }
    return materialize(quality.count_table_rows(expected))


def verify_feed(
    warehouse: Warehouse, feed: FeedSpec, expected_counts: DataFrame
) -> DataFrame:
    """Reconcile a feed's row counts against :func:`demanded_by_files`; return PASS/FAIL results."""
    runs = get_latest_attempts(warehouse).filter(F.col("job_name") == feed.job_name)
    facts = warehouse[feed.fact_table]

    def read_run_rows(table_name: str) -> DataFrame:
        return warehouse[table_name].join(runs, "run_id", "left_semi")

    actual = {
        "STAGED_ROWS": read_run_rows(feed.staging_table),
        "REJECTED_ROWS": read_run_rows("reject_log"),
        "FACT_ROWS": facts,
        "LEDGER_FILES": read_run_rows("file_ledger"),
        "UNKNOWN_DEPARTMENT": facts.filter(F.col("department_id") == UNKNOWN_ID),
        "UNSUCCESSFUL_RUNS": runs.filter(F.col("status") != SUCCESS),
    }
    return quality.compare_row_counts(quality.count_table_rows(actual), expected_counts)


def get_fact_lineage(warehouse: Warehouse) -> DataFrame:
    """Summarize both fact tables by month and the job that loaded the rows. Read-only."""

    def build_feed_lineage(feed: FeedSpec) -> DataFrame:
        tables = (
            warehouse[name] for name in (feed.fact_table, "run_log", feed.staging_table)
        )
        lineage_df = lineage.build_job_lineage(*tables, feed.job_name)
        return lineage_df.select(F.lit(feed.fact_table).alias("table_name"), "*")

    return build_feed_lineage(EMPLOYEE_FEED).unionByName(
        build_feed_lineage(DEPARTMENT_FEED)
    )


def get_load_states(warehouse: Warehouse) -> DataFrame:
    """Return each employee load's run log entry with its reconciliation counts. Read-only.

    ``fact_rows`` counts the stored facts with the load's run ID, and ``unstaged_facts`` counts
    those with no matching staging record. ``stale_rollups`` counts missing or outdated department
    rollups in the requested month or, if none was requested, in the months that were loaded.
    """
    runs = get_latest_attempts(warehouse).filter(
        F.col("job_name") == EMPLOYEE_FEED.job_name
    )
    target_months = F.when(F.isnull("month_key"), F.col("months")).otherwise(
        F.array("month_key")
    )
    loads = runs.join(warehouse["applied_runs"], "run_id", "left")
    loads = materialize_as_table(loads.withColumn("months", target_months))
    run_months = loads.select("run_id", F.explode("months").alias("month_key"))

    join_keys = ["run_id", *EMPLOYEE_FACT_KEY]
    facts, staged = (
        warehouse[name].join(loads, "run_id", "left_semi")
        for name in ("employee_facts", "employee_feed")
    )
    staged_counts = (
        records.accepted(classify_records(warehouse, staged))
        .groupBy(*join_keys)
        .count()
    )
    fact_counts = (
        facts.join(staged_counts, join_keys, "left")
        .groupBy("run_id")
        .agg(
            F.count("*").alias("fact_rows"),
            F.count_if(F.isnull("count")).alias("unstaged_facts"),
        )
    )

    months = warehouse.table("employee_facts").partitions_of(run_months)
    fact_tables = (
        warehouse.table(feed.fact_table) for feed in (EMPLOYEE_FEED, DEPARTMENT_FEED)
    )
    stale = stale_rollups(
        *(t.read_partitions(months) for t in fact_tables), warehouse["kpi_definitions"]
    )
    stale_by_month = run_months.join(stale.groupBy("month_key").count(), "month_key")
    stale_counts = stale_by_month.groupBy("run_id").agg(
        F.sum("count").alias("stale_rollups")
    )

    count_cols = ["fact_rows", "unstaged_facts", "stale_rollups"]
    states = (
        loads.join(fact_counts, "run_id", "left")
        .join(stale_counts, "run_id", "left")
        .fillna(0, count_cols)
    )
    run_log_cols = ["rows_read", "rows_rejected", "rows_written"]
    return states.select(
        "run_id", "month_key", "status", *run_log_cols, *count_cols, "error_message"
    )


def verify_loads(warehouse: Warehouse) -> DataFrame:
    """Return PASS/FAIL results for the run log, ledger, staging and rejects of both feeds."""
    feeds = EMPLOYEE_FEED, DEPARTMENT_FEED
    runs = get_latest_attempts(warehouse)
    loads = runs.filter(runs["job_name"].isin([feed.job_name for feed in feeds]))
    staged = union_all(
        [warehouse[feed.staging_table].select("run_id") for feed in feeds]
    )
    return quality.verify_loads(
        loads, warehouse["file_ledger"], staged, warehouse["reject_log"]
    )


def verify_warehouse(warehouse: Warehouse) -> DataFrame:
    """Return PASS/FAIL results for the employee facts, stored derived values and loads."""
    facts = warehouse["department_facts"]
    kpis = warehouse["kpi_definitions"]
    staleness_check = quality.QualityCheck(
        "DERIVED_STALE", quality.find_stale_derived_values(facts, kpis)
    )
    model_results = quality.verify_employee_model(warehouse)
    return union_all(
        [model_results, quality.verdicts([staleness_check]), verify_loads(warehouse)]
    )
