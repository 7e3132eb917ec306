"""KPI completion metrics per employee, department and fiscal quarter.

Facts are aggregated by id before joining the dimension tables, so far fewer rows are joined.
A fact belongs to the department it was recorded under, even if the employee has since transferred.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.formatting import format_cell
from tallyhouse.functions.measures import completion_band, completion_percent, percent
from tallyhouse.functions.periods import fiscal_quarter, fiscal_year, in_calendar
from tallyhouse.model import COMPLETION_STATUSES, DEFAULT_CALENDAR, DONE
from tallyhouse.operators.months import (
    filter_month,
    resolve_reporting_month,
    compute_month_validity,
)
from tallyhouse.operators.ordering import with_row_number
from tallyhouse.operators.scopes import DepartmentIds, filter_departments
from tallyhouse.runtime import materialize

STATUS_COUNT_COLUMNS = [
    "total_kpis",
    *(status.lower() for status in COMPLETION_STATUSES),
]


def _has_status(status: str) -> Column:
    return F.col("completion_status") == status


def compute_employee_progress(employee_facts: DataFrame) -> DataFrame:
    """Count facts by status per month, department and employee. Unreported KPIs are not counted."""
    return employee_facts.groupBy("month_key", "department_id", "employee_id").agg(
        F.count("*").alias("total_kpis"),
        *[
            F.count_if(_has_status(status)).alias(status.lower())
            for status in COMPLETION_STATUSES
        ],
    )


def compute_department_progress(employee_progress: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`compute_employee_progress` by month and department."""
    totals = employee_progress.groupBy("month_key", "department_id").agg(
        F.count("*").alias("employee_count"),
        F.count_if(F.expr("done = total_kpis")).alias("complete_employees"),
        *[F.sum(col_name).alias(col_name) for col_name in STATUS_COUNT_COLUMNS],
    )
    return totals.withColumns(
        {
            "kpi_completion_pct": completion_percent("done", "total_kpis"),
            "employee_completion_pct": completion_percent(
                "complete_employees", "employee_count"
            ),
        }
    )


def compute_department_completion(
    employee_facts: DataFrame, employees: DataFrame, departments: DataFrame
) -> DataFrame:
    """Compute monthly progress and completion band per department.

    Only employees and departments present in the dimension tables are included.
    """
    employee_progress = compute_employee_progress(employee_facts).join(
        employees.select("employee_id"), "employee_id"
    )
    department_codes = departments.select("department_id", "department_code")
    joined = department_codes.join(
        compute_department_progress(employee_progress), "department_id"
    )
    return joined.withColumn("band", completion_band(F.col("kpi_completion_pct")))


def department_monitoring(
    employee_facts: DataFrame,
    employees: DataFrame,
    departments: DataFrame,
    month: int | None = None,
    department_ids: DepartmentIds = None,
) -> DataFrame:
    """Rank departments by KPI completion for one month, lowest first.

    If ``month`` is not among the latest 24 valid months, the latest valid month is used.
    """
    month_facts = filter_month(
        employee_facts, resolve_reporting_month(employee_facts, month)
    )
    completion = compute_department_completion(
        filter_departments(month_facts, department_ids), employees, departments
    )
    return with_row_number(
        completion, ["kpi_completion_pct", "department_code", "department_id"]
    )


def build_employee_summary(
    employee_facts: DataFrame, employees: DataFrame, departments: DataFrame
) -> DataFrame:
    """Summarize monthly employee progress, ranked within each department by lowest completion."""
    summary = (
        compute_employee_progress(employee_facts)
        .join(departments.select("department_id"), "department_id")
        .join(employees.select("employee_id", "employee_code"), "employee_id")
        .select(
            "month_key",
            "department_id",
            "employee_id",
            "employee_code",
            *STATUS_COUNT_COLUMNS,
            completion_percent("done", "total_kpis").alias("completion_pct"),
            F.expr("done = total_kpis").alias("fully_complete"),
        )
    )
    sort_cols = ["completion_pct", "employee_code", "employee_id"]
    return with_row_number(summary, sort_cols, within=["month_key", "department_id"])


def build_employee_kpi_status(
    employee_facts: DataFrame,
    employees: DataFrame,
    departments: DataFrame,
    kpis: DataFrame,
) -> DataFrame:
    """Enrich employee facts with names, achievement percentage and a formatted value.

    Inactive dimension members are included.
    """
    enriched = (
        employee_facts.join(kpis.drop("is_active"), "kpi_id")
        .join(departments.select("department_id", "department_code"), "department_id")
        .join(
            employees.select("employee_id", "employee_code", "employee_name"),
            "employee_id",
        )
    )
    cell_cols = map(
        F.col, ["actual", "completion_status", "decimal_places", "unit", "is_checklist"]
    )
    return enriched.withColumns(
        {
            "achievement_pct": percent(F.col("actual"), F.col("target")),
            "value_text": format_cell(*cell_cols),
        }
    )


def look_up_employee_kpis(
    statuses: DataFrame,
    month: int,
    department_ids: DepartmentIds = None,
    employee_id: int | None = None,
    only_unfinished: bool = False,
) -> DataFrame:
    """List a month's :func:`build_employee_kpi_status` rows by department, employee and KPI."""
    filtered = filter_departments(filter_month(statuses, month), department_ids)
    if employee_id is not None:
        filtered = filtered.filter(F.col("employee_id") == employee_id)
    if only_unfinished:
        filtered = filtered.filter(~_has_status(DONE))
    projected = filtered.select(
        "employee_id",
        "kpi_code",
        "department_code",
        "employee_code",
        "employee_name",
        "completion_status",
        "achievement_pct",
        "value_text",
        "sort_order",
    )
    sort_cols = [
        "department_code",
        "employee_code",
        "sort_order",
        "kpi_code",
        "employee_id",
    ]
    return with_row_number(projected, sort_cols).drop("sort_order")


def build_employee_matrix(
    month_facts: DataFrame,
    employees: DataFrame,
    departments: DataFrame,
    kpis: DataFrame,
    kpi_codes: Sequence[str] | None = None,
    only_unfinished: bool = True,
) -> DataFrame:
    """Pivot one month's completion statuses to a row per employee and a column per KPI.

    ``kpi_codes`` defaults to the KPIs present in the facts, in sort order. A null cell means the
    KPI was not reported. ``only_unfinished`` filters employees rather than cells, so their
    completed KPIs are still shown.
    """
    if kpi_codes is None:
        reported_kpis = kpis.join(month_facts.select("kpi_id").distinct(), "kpi_id")
        sorted_kpis = sorted(reported_kpis.select("sort_order", "kpi_code").collect())
        kpi_codes = [kpi.kpi_code for kpi in sorted_kpis]
    pivot_exprs = {
        code.lower(): F.max(
            F.when(F.col("kpi_code") == code, F.col("completion_status"))
        )
        for code in kpi_codes
    }
    pivoted = (
        month_facts.join(kpis.select("kpi_id", "kpi_code"), "kpi_id", "left")
        .groupBy("department_id", "employee_id")
        .agg(
            F.bool_and(_has_status(DONE)).alias("finished"),
            F.struct(*[expr.alias(name) for name, expr in pivot_exprs.items()]).alias(
                "cells"
            ),
        )
    )
    if only_unfinished:
        pivoted = pivoted.filter("NOT finished")
    return (
        pivoted.join(departments.select("department_id"), "department_id")
        .join(employees.select("employee_id", "employee_code"), "employee_id")
        .select("department_id", "employee_id", "employee_code", "cells.*")
    )


def build_fiscal_scorecard(
    employee_facts: DataFrame, calendar: tuple[int, int] = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute completion per fiscal quarter over valid months, by department and company-wide.

    Company-wide rows have a null department and rank. Equal percentages share a rank.
    """
    month = F.col("month_key")
    quarter_cols = ["fiscal_year", "fiscal_quarter"]
    months = compute_month_validity(employee_facts).filter(
        F.col("is_valid") & in_calendar(month, calendar)
    )
    # A bitmask with one bit per month turns the distinct month count into a mergeable aggregate.
    periods = months.select(
        month,
        fiscal_year(month).alias("fiscal_year"),
        fiscal_quarter(month).alias("fiscal_quarter"),
        F.expr("shiftleft(1, month_key % 100)").alias("month_bits"),
    )
    # Safe to broadcast: the calendar range limits the number of periods.
    period_facts = employee_facts.join(F.broadcast(periods), "month_key").withColumns(
        {"total_kpis": F.lit(1), "done": _has_status(DONE).cast("int")}
    )
    agg_exprs = [
        F.bit_or("month_bits").alias("month_bits"),
        F.sum("total_kpis").alias("total_kpis"),
        F.sum("done").alias("done"),
    ]
    scores = materialize(
        period_facts.withColumn(
            "department_id", F.explode(F.array("department_id", F.lit(None)))
        )
        .groupBy(*quarter_cols, "department_id", "employee_id")
        .agg(*agg_exprs)
        .groupBy(*quarter_cols, "department_id")
        .agg(F.count("*").alias("employee_count"), *agg_exprs)
        .select(
            *quarter_cols,
            "department_id",
            F.bit_count("month_bits").cast("bigint").alias("month_count"),
            "employee_count",
            "total_kpis",
            "done",
            completion_percent("done", "total_kpis").alias("completion_pct"),
        )
    )
    return _with_department_rank(scores, quarter_cols)


def _with_department_rank(scores: DataFrame, quarter_cols: list[str]) -> DataFrame:
    """Rank departments using a histogram, which has at most 1,001 rounded percentages a quarter."""
    bin_key = [*quarter_cols, "completion_pct"]
    is_department = F.isnotnull("department_id")
    rank_window = Window.partitionBy(*quarter_cols).orderBy(F.desc("completion_pct"))
    rank = F.sum("count").over(rank_window) - F.col("count") + 1
    ranks = (
        scores.filter(is_department)
        .groupBy(*bin_key)
        .count()
        .select(*bin_key, rank.alias("rank"))
    )
    return scores.join(F.broadcast(ranks), bin_key, "left").select(
        *scores.columns, F.when(is_department, F.col("rank")).alias("department_rank")
    )
