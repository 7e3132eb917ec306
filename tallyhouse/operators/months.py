"""Distinguish valid reporting months from incomplete ones that few sources have reported.

The unpartitioned windows in this module run after aggregation, over one row per month.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import parse_month
from tallyhouse.functions.periods import in_calendar
from tallyhouse.functions.text import normal_form
from tallyhouse.model import COMPANY_ID, DEFAULT_CALENDAR
from tallyhouse.operators.keyed import add_optimizer_barrier

SELECTABLE_MONTHS = 24

# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_PRECISION = 14


def compute_month_validity(
    employee_facts: DataFrame, selectable: int = SELECTABLE_MONTHS
) -> DataFrame:
    """Flag each month as valid if its employee count is at least half the monthly mean.

    ``recency`` ranks valid months from newest to oldest. Users can select the latest
    ``selectable`` valid months.
    """
    return with_validity(employee_counts(employee_facts), selectable)


def employee_counts(employee_facts: DataFrame) -> DataFrame:
    """Count the distinct employees with facts in each month."""
    by_month = employee_facts.groupBy("month_key")
    return by_month.agg(F.count_distinct("employee_id").alias("employee_count"))


def with_validity(counts: DataFrame, selectable: int = SELECTABLE_MONTHS) -> DataFrame:
    """Add the :func:`compute_month_validity` columns to the output of :func:`employee_counts`."""
    is_valid = F.col("is_valid")
    recency_rank = F.count_if(is_valid).over(Window.orderBy(F.desc("month_key")))
    return counts.withColumn(
        "is_valid", _meets_count_threshold("employee_count")
    ).withColumns(
        {
            "recency": F.when(is_valid, recency_rank),
            "selectable": is_valid & (recency_rank <= selectable),
        }
    )


def _meets_count_threshold(count: str) -> Column:
    """Check that ``count`` is at least half the mean, using integers so the boundary is exact."""
    all_months = Window.partitionBy()
    return F.col(count) * 2 * F.count("*").over(all_months) >= F.sum(count).over(
        all_months
    )


def get_selectable_months(employee_facts: DataFrame) -> list[int]:
    """Return up to 24 of the latest valid months, newest first.

    They are collected to the driver because a literal month filter lets later scans prune all
    other months.
    """
    months = (
        compute_month_validity(employee_facts)
        .filter("selectable")
        .select("month_key")
        .collect()
    )
    return sorted((row.month_key for row in months), reverse=True)


def resolve_reporting_month(
    employee_facts: DataFrame, requested: int | None = None
) -> int | None:
    """Return ``requested`` if selectable, else the latest valid month, or None without facts."""
    months = get_selectable_months(employee_facts)
    return requested if requested in months else next(iter(months), None)


def filter_month(rows: DataFrame, month: int | None) -> DataFrame:
    """Filter ``rows`` to one month. The result is empty if ``month`` is None."""
    return rows.filter(F.col("month_key") == F.lit(month))


def compute_month_validity_by_kpi(
    department_facts: DataFrame, kpis: DataFrame
) -> DataFrame:
    """Flag each month as valid if the department feed has a company value for every active KPI."""
    expected_kpis = kpis.filter(
        "is_active AND kpi_scope = 'DEPARTMENT' AND source_metric_code IS NOT NULL"
    ).select("kpi_id", F.lit(True).alias("expected"))
    is_reported = (
        F.col("expected")
        & (F.col("department_id") == COMPANY_ID)
        & F.isnotnull("actual")
    )
    months = (
        department_facts.join(expected_kpis, "kpi_id", "left")
        .groupBy("month_key")
        .agg(F.count_if(is_reported).alias("reported_kpis"))
        .withColumn("expected_kpis", expected_kpis.agg(F.count("*")).scalar())
    )
    is_valid = "reported_kpis > 0 AND reported_kpis = expected_kpis AS is_valid"
    return months.selectExpr("month_key", "expected_kpis", "reported_kpis", is_valid)


def estimate_staged_months(
    staged: DataFrame, calendar: tuple[int, int] = DEFAULT_CALENDAR
) -> DataFrame:
    """Estimate distinct employees per staged month, to flag incomplete months before a load.

    Needs no joins and shuffles only one HyperLogLog sketch per distinct ``month_text``.
    """
    employee_code = F.nullif(normal_form("employee_code_text"), F.lit(""))
    sketches = staged.groupBy("month_text").agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(employee_code, SKETCH_PRECISION).alias("sketch"),
    )
    months = (
        add_optimizer_barrier(
            sketches.withColumn("month_key", parse_month("month_text"))
        )
        .filter(in_calendar(F.col("month_key"), calendar))
        .groupBy("month_key")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_employees"),
        )
    )
    return months.withColumn("looks_valid", _meets_count_threshold("approx_employees"))
