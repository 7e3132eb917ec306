"""Data quality checks and lineage for the stored tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.jobs import backfill, loading
from tallyhouse.jobs import quality as quality_jobs
from tallyhouse.jobs.retention import FACT_TABLES
from tallyhouse.model import EMPLOYEE_FACT_KEY, HISTORY_TABLES, REGISTRY_TABLES
from tallyhouse.operators import lineage, quality, records
from tallyhouse.operators.documents import DEPARTMENT_FEED, EMPLOYEE_FEED, FeedSpec
from tallyhouse.operators.keyed import union_all
from tallyhouse.plans.defaults import PER_EMPLOYEE_FACT, REPLAY_OPTIONS
from tallyhouse.plans.loads import DEPARTMENT_TABLES, rehearsal
from tallyhouse.plans.staging import classify_department_files, classify_staged_records
from tallyhouse.runtime import (
    materialize,
    materialize_as_table,
    run_concurrently,
    tasks_for,
    unsorted_writes,
)
from tallyhouse.sources.archive import ArchiveInbox
from tallyhouse.sources.snapshot import Snapshot
from tallyhouse.sources.warehouse import Warehouse


def verify_employee_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one PASS or FAIL row per invariant of the employee facts and their rollup."""
    return quality.verify_employee_model(Snapshot(spark, data_dir))


def verify_department_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one PASS or FAIL row per check of the department facts against their feed."""
    tables = Snapshot(spark, data_dir)
    classified = materialize(classify_department_files(tables))
    return quality.verify_department_model(
        classified, tables["department_facts"], tables["kpi_definitions"]
    )


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store uniqueness, foreign key, enum and range violations, and return counts per rule."""
    return quality_jobs.check_constraints(Warehouse.sandbox(Snapshot(spark, data_dir)))


def check_kpi_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employee-months with fewer reported KPIs than there are active employee KPIs."""
    tables = Snapshot(spark, data_dir)
    return quality.find_incomplete_coverage(
        tables["employee_facts"], tables["kpi_definitions"]
    )


def check_department_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facts whose department differs from the employee's current department."""
    tables = Snapshot(spark, data_dir)
    mismatches = quality.find_department_mismatches(
        tables["employee_facts"], tables["employees"]
    )
    return mismatches.select(
        *PER_EMPLOYEE_FACT, "fact_department_id", "registry_department_id"
    )


def check_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return departments whose rollup is missing or has drifted from the employee facts."""
    tables = Snapshot(spark, data_dir)
    return quality.find_rollup_discrepancies(
        tables["employee_facts"], tables["department_facts"], tables["kpi_definitions"]
    )


def check_stage_fidelity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored values that differ from the latest staged record."""
    tables = Snapshot(spark, data_dir)
    latest = records.deduplicate_employee_records(classify_staged_records(tables))
    mismatches = quality.find_value_mismatches(
        latest, tables["employee_facts"], EMPLOYEE_FACT_KEY
    )
    return mismatches.select(
        *PER_EMPLOYEE_FACT, "stg_id", "staged_actual", "stored_actual"
    )


def check_company_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return company rates inconsistent with the departments' numerators and denominators."""
    tables = Snapshot(spark, data_dir)
    return quality.find_inconsistent_company_rates(
        tables["department_facts"], tables["kpi_definitions"]
    )


def fact_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the employee facts back to the staged runs that loaded them."""
    tables = Snapshot(spark, data_dir)
    return lineage.build_fact_lineage(tables["employee_facts"], tables["employee_feed"])


def job_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the run log, load the department feed, and trace all facts to their jobs."""
    warehouse, inbox = rehearsal(spark, data_dir, DEPARTMENT_FEED, DEPARTMENT_TABLES)
    backfill.reconcile_staged_runs(warehouse)
    loading.load_department_feed(warehouse, inbox, REPLAY_OPTIONS)
    return quality_jobs.get_fact_lineage(warehouse)


def reconcile_feed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the inbox on top of the staged runs, and count record outcomes per source."""
    with unsorted_writes(spark):
        warehouse, inbox = rehearsal(
            spark, data_dir, copied=(*FACT_TABLES, "employee_feed")
        )
        load_result = loading.load_employee_feed(warehouse, inbox, REPLAY_OPTIONS)
    source_cols = {
        "is_new": F.col("run_id").eqNullSafe(load_result.run_id),
        "source": F.col("source_name"),
    }
    classified = classify_staged_records(warehouse).withColumns(source_cols)
    facts = warehouse["employee_facts"]
    with tasks_for(spark, warehouse["employee_feed"].count() + facts.count()):
        return materialize_as_table(
            lineage.record_fates(classified, facts, list(source_cols))
        )


def verify_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each feed twice, validating the stored data against the source files after each run."""
    tables = Snapshot(spark, data_dir)

    def load_and_verify(
        feed: FeedSpec, load_fn: Callable, copied_tables: tuple[str, ...]
    ) -> DataFrame:
        (warehouse, inbox), expected = run_concurrently(
            spark,
            partial(rehearsal, spark, data_dir, feed, copied_tables),
            partial(quality_jobs.demanded_by_files, tables, ArchiveInbox(tables), feed),
        )
        run_results = []
        for run_no in 1, 2:
            load_fn(warehouse, inbox, REPLAY_OPTIONS)
            label_cols = F.lit(feed.name.upper()).alias("feed"), F.lit(run_no).alias(
                "run_no"
            )
            check_results = quality_jobs.verify_feed(warehouse, feed, expected)
            run_results.append(materialize(check_results.select(*label_cols, "*")))
        return union_all(run_results)

    return union_all(
        run_concurrently(
            spark,
            partial(
                load_and_verify, EMPLOYEE_FEED, loading.load_employee_feed, FACT_TABLES
            ),
            partial(
                load_and_verify,
                DEPARTMENT_FEED,
                loading.load_department_feed,
                DEPARTMENT_TABLES,
            ),
        )
    )


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employee fact rows that have no matching staged run."""
    tables = Snapshot(spark, data_dir)
    return lineage.find_orphan_facts(tables["employee_facts"], tables["employee_feed"])


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each table in ``data_dir``, to verify an import or export."""
    tables = Snapshot(spark, data_dir)
    existing_tables = [
        name for name in REGISTRY_TABLES | HISTORY_TABLES if name in tables
    ]
    return quality.count_table_rows({name: tables[name] for name in existing_tables})
