"""Department and company rollups, and their KPI targets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.jobs import rollups
from tallyhouse.jobs import targets as target_jobs
from tallyhouse.model import DEPARTMENT_FACT_KEY, DEPARTMENT_FACT_VALUES, DERIVED_VALUES
from tallyhouse.operators import records, rollup, targets
from tallyhouse.operators.keyed import with_lookup_column, with_match_flag
from tallyhouse.plans.defaults import PER_DEPARTMENT_FACT
from tallyhouse.plans.staging import classify_department_files, classify_staged_records
from tallyhouse.runtime import materialize
from tallyhouse.sources.snapshot import Snapshot
from tallyhouse.sources.warehouse import Warehouse


def read_department_facts(warehouse: Warehouse) -> DataFrame:
    """Return the department facts with their stored derived values."""
    columns = [*PER_DEPARTMENT_FACT, *DEPARTMENT_FACT_VALUES, *DERIVED_VALUES]
    return warehouse["department_facts"].select(*columns)


def rebuild_rollup(
    spark: SparkSession, data_dir: str, month: int | None = None
) -> DataFrame:
    """Rebuild the rollup for one month or all months, and return the department facts."""
    warehouse = Warehouse.sandbox(Snapshot(spark, data_dir), "department_facts")
    rollups.rebuild_rollup(warehouse, None if month is None else [month])
    return read_department_facts(warehouse)


def refresh_derived(
    spark: SparkSession, data_dir: str, first_month: int = 202603
) -> DataFrame:
    """Refresh previous values and status flags from ``first_month`` on, and return those rows."""
    warehouse = Warehouse.sandbox(Snapshot(spark, data_dir), "department_facts")
    rollups.refresh_derived(warehouse, first_month)
    return (
        warehouse["department_facts"]
        .filter(F.col("month_key") >= first_month)
        .join(warehouse["kpi_definitions"], "kpi_id", "left_semi")
        .select(*PER_DEPARTMENT_FACT, "actual", "target", *DERIVED_VALUES)
    )


def company_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the values reported by departments into company totals."""
    tables = Snapshot(spark, data_dir)
    totals = rollup.compute_company_totals(
        tables["department_facts"], tables["kpi_definitions"]
    )
    return totals.drop("is_rate")


def company_employee_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store company-level rows for the employee KPIs, and return them as separate time series."""
    warehouse = Warehouse.sandbox(Snapshot(spark, data_dir), "department_facts")
    company_facts = rollups.rebuild_company_rollup(warehouse)
    derived = rollup.with_derived_values(company_facts, warehouse["kpi_definitions"])
    return derived.select(
        "month_key",
        "kpi_id",
        "actual",
        "target",
        "numerator",
        "denominator",
        *DERIVED_VALUES
    )


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the department status flags that would change if staged records were merged."""
    tables = Snapshot(spark, data_dir)
    latest = records.deduplicate_employee_records(classify_staged_records(tables))
    corrections = materialize(latest.drop("completed_date", "stg_id", "versions"))
    return rollup.compute_restatement_impact(
        tables["employee_facts"], corrections, tables["kpi_definitions"]
    ).select(*PER_DEPARTMENT_FACT, "old_actual", "new_actual", "old_flag", "new_flag")


def upsert_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert targets from the department files, and return all targets with their change type."""
    tables = Snapshot(spark, data_dir)
    warehouse = Warehouse.sandbox(tables, "kpi_targets")
    latest = records.deduplicate_department_records(classify_department_files(tables))
    upserted = target_jobs.upsert_targets(warehouse, latest)
    all_targets = with_lookup_column(
        warehouse["kpi_targets"], upserted, DEPARTMENT_FACT_KEY, "change"
    )
    return all_targets.fillna({"change": "KEPT"})


def target_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the effective target and baseline for each department fact."""
    tables = Snapshot(spark, data_dir)
    resolved = targets.with_effective_targets(
        tables["department_facts"], tables["kpi_targets"]
    )
    return resolved.select(*PER_DEPARTMENT_FACT, "target", "baseline", "target_row")


def target_grid(spark: SparkSession, data_dir: str, year: int = 2026) -> DataFrame:
    """Fill the missing months of ``year`` with the latest targets, and return that year's rows."""
    warehouse = Warehouse.sandbox(Snapshot(spark, data_dir), "kpi_targets")
    inserted = target_jobs.fill_target_grid(warehouse, year)
    grid = warehouse.table("kpi_targets").read_partitions(
        range(year * 100 + 1, year * 100 + 13)
    )
    return with_match_flag(grid, inserted, DEPARTMENT_FACT_KEY, "added")
