"""Plans for monitoring KPI completion by employee and department."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import monitoring, months, records
from tallyhouse.operators.calendar import get_calendar_range
from tallyhouse.operators.scopes import DepartmentIds, filter_departments
from tallyhouse.plans.defaults import MONTH, PER_EMPLOYEE_FACT
from tallyhouse.plans.staging import classify_staged_records
from tallyhouse.runtime import materialize
from tallyhouse.sources.snapshot import Snapshot

MATRIX_KPIS = (
    "SHIFT_PRESENCE",
    "EXTRA_HOURS",
    "COACHING_HOURS",
    "DRILL_ATTENDED",
    "REVIEW_FILED",
    "CASES_HANDLED",
)


def department_monitoring(
    spark: SparkSession,
    data_dir: str,
    month: int | None = None,
    department_ids: DepartmentIds = None,
) -> DataFrame:
    """Rank departments by KPI completion, lowest first. Defaults to the latest valid month."""
    tables = Snapshot(spark, data_dir)
    return monitoring.department_monitoring(
        tables["employee_facts"],
        tables["employees"],
        tables["departments"],
        month,
        department_ids,
    )


def staged_feed_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute :func:`department_monitoring` directly from raw staged records, without a load."""
    tables = Snapshot(spark, data_dir)
    facts = materialize(
        records.get_latest_statuses(classify_staged_records(tables)).drop("stg_id")
    )
    return monitoring.department_monitoring(
        facts, tables["employees"], tables["departments"]
    )


def department_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPI completion by department and month for trend analysis."""
    tables = Snapshot(spark, data_dir)
    return monitoring.compute_department_completion(
        tables["employee_facts"], tables["employees"], tables["departments"]
    )


def employee_summary(
    spark: SparkSession,
    data_dir: str,
    month: int | None = None,
    department_ids: DepartmentIds = None,
) -> DataFrame:
    """Rank each department's employees by completion, optionally filtered to one month."""
    tables = Snapshot(spark, data_dir)
    facts = filter_departments(tables["employee_facts"], department_ids)
    if month is not None:
        facts = months.filter_month(facts, month)
    return monitoring.build_employee_summary(
        facts, tables["employees"], tables["departments"]
    )


def _build_employee_kpi_status(tables: Snapshot) -> DataFrame:
    return monitoring.build_employee_kpi_status(
        tables["employee_facts"],
        tables["employees"],
        tables["departments"],
        tables["kpi_definitions"],
    )


def employee_kpi_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employee facts with dimension attributes, achievement percentage and display value."""
    return _build_employee_kpi_status(Snapshot(spark, data_dir)).select(
        *PER_EMPLOYEE_FACT,
        "employee_code",
        "employee_name",
        "department_code",
        "kpi_code",
        "target",
        "actual",
        "completion_status",
        "completed_date",
        "achievement_pct",
        "value_text",
    )


def employee_kpi_lookup(
    spark: SparkSession,
    data_dir: str,
    month: int = MONTH,
    department_ids: DepartmentIds = None,
    employee_id: int | None = None,
    only_incomplete: bool = True,
) -> DataFrame:
    """List a month's KPIs by department and employee, by default only the incomplete ones."""
    statuses = _build_employee_kpi_status(Snapshot(spark, data_dir))
    return monitoring.look_up_employee_kpis(
        statuses, month, department_ids, employee_id, only_incomplete
    )


def employee_matrix(
    spark: SparkSession,
    data_dir: str,
    month: int = MONTH,
    kpi_codes: Sequence[str] | None = MATRIX_KPIS,
) -> DataFrame:
    """Build the employee-by-KPI matrix for employees with incomplete KPIs.

    If ``kpi_codes`` is None, all KPIs present in the data are included.
    """
    tables = Snapshot(spark, data_dir)
    facts = months.filter_month(tables["employee_facts"], month)
    return monitoring.build_employee_matrix(
        facts,
        tables["employees"],
        tables["departments"],
        tables["kpi_definitions"],
        kpi_codes,
    )


def fiscal_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completion by fiscal quarter, with ranked departments and a company total."""
    tables = Snapshot(spark, data_dir)
    return monitoring.build_fiscal_scorecard(
        tables["employee_facts"], get_calendar_range(tables)
    )


def valid_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag months with enough data as valid and rank the valid ones, most recent first."""
    return months.compute_month_validity(Snapshot(spark, data_dir)["employee_facts"])


def valid_months_by_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months that have a company-level value for every KPI in the department feed."""
    tables = Snapshot(spark, data_dir)
    return months.compute_month_validity_by_kpi(
        tables["department_facts"], tables["kpi_definitions"]
    )
