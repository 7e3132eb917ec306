"""Registry and calendar maintenance, run against sandbox copies of the tables."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.periods import FISCAL_START_MONTH
from tallyhouse.jobs import registries as jobs
from tallyhouse.operators import calendar, registries
from tallyhouse.operators.keyed import with_lookup_column, with_match_flag, union_all
from tallyhouse.sources.snapshot import Snapshot
from tallyhouse.sources.warehouse import Warehouse


def upsert_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert employees from staging, and return the registry with each row's change type."""
    warehouse = Warehouse.sandbox(Snapshot(spark, data_dir), "employees")
    upserted = jobs.upsert_employees_from_feed(warehouse)
    employees = with_lookup_column(
        warehouse["employees"], upserted, ["employee_id"], "change"
    )
    return employees.fillna({"change": "KEPT"}).select(
        "employee_code",
        "employee_id",
        F.when(F.col("change") != "INSERTED", F.col("employee_id")).alias(
            "old_employee_id"
        ),
        "employee_name",
        "department_id",
        "is_active",
        "change",
    )


def insert_missing_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the special members and departments found only in staging; return the registry."""
    warehouse = Warehouse.sandbox(Snapshot(spark, data_dir), "departments")
    inserted = jobs.insert_missing_departments(warehouse)
    return with_match_flag(
        warehouse["departments"], inserted, ["department_id"], "inserted"
    ).select(
        "department_code",
        "department_id",
        F.when(~F.col("inserted"), F.col("department_id")).alias("old_department_id"),
        "is_active",
        "inserted",
    )


def build_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the department alias table from all known spellings, and return it."""
    warehouse = Warehouse.sandbox(Snapshot(spark, data_dir))
    jobs.build_aliases(warehouse)
    return warehouse["department_aliases"]


def retire_members(
    spark: SparkSession,
    data_dir: str,
    department_prefix: str = "PKG",
    kpi_codes: Collection[str] = ("COACHING_HOURS", "IDLE_HOURS"),
) -> DataFrame:
    """Deactivate departments by code prefix, their employees and the given KPIs; return all members."""
    warehouse = Warehouse.sandbox(
        Snapshot(spark, data_dir), *jobs.MEMBER_TABLES.values()
    )
    department_filter = F.col("department_code").startswith(department_prefix)
    updated = jobs.retire_members(warehouse, department_filter, kpi_codes)

    def get_member_status(kind: str, table: str) -> DataFrame:
        source_metric_code = (
            F.col("source_metric_code") if kind == "kpi" else F.lit(None)
        )
        return with_match_flag(
            warehouse[table], updated[kind], [f"{kind}_id"], "changed"
        ).select(
            F.lit(kind.upper()).alias("member_kind"),
            F.col(f"{kind}_id").alias("member_id"),
            "is_active",
            source_metric_code.alias("source_metric_code"),
            "changed",
        )

    return union_all(
        [get_member_status(kind, table) for kind, table in jobs.MEMBER_TABLES.items()]
    )


def build_calendar(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 1, 1),
    last_day: date = date(2027, 12, 31),
    fiscal_start_month: int = FISCAL_START_MONTH,
) -> DataFrame:
    """Store the date dimension, and return it with the number of KPIs completed each day."""
    warehouse = Warehouse.sandbox(Snapshot(spark, data_dir))
    jobs.extend_calendar(warehouse, first_day, last_day, fiscal_start_month)
    days = warehouse["calendar"].drop(
        "year", "month_no", "month_short_name", "day_of_month"
    )
    daily_completions = calendar.with_completion_counts(
        days, warehouse["employee_facts"]
    )
    return daily_completions.select(*days.columns, "completions")


def headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active employees per active department, with its position in the department picker."""
    tables = Snapshot(spark, data_dir)
    return registries.headcount(tables["departments"], tables["employees"])
