"""Department KPI measures for dashboards and printed reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import formatting
from tallyhouse.functions.measures import clamp, percent
from tallyhouse.operators.ordering import with_row_number
from tallyhouse.operators.rollup import (
    SERIES_KEY,
    previous_value,
    status_flag,
    with_status_flag,
)
from tallyhouse.operators.scopes import DepartmentIds, filter_departments

TREND_POINTS = 12
UNIT_COST_KPI = "COST_PER_UNIT"


def _join_active_kpis(department_facts: DataFrame, kpis: DataFrame) -> DataFrame:
    return department_facts.join(kpis.filter("is_active").drop("is_active"), "kpi_id")


def _with_measures(facts: DataFrame, departments: DataFrame) -> DataFrame:
    labels = departments.selectExpr(
        "department_id",
        "department_code",
        "department_name",
        "is_active AS department_is_active",
    )
    actual, target, previous = map(F.col, ["actual", "target", "previous_value"])
    return facts.join(labels, "department_id").withColumns(
        {
            "month_label": formatting.month_label(F.col("month_key")),
            "variance": actual - target,
            "achievement_pct": percent(actual, target),
            "mom_pct": percent(actual - previous, previous),
            "status_flag": status_flag(),
        }
    )


def compute_kpi_measures(
    department_facts: DataFrame, kpis: DataFrame, departments: DataFrame
) -> DataFrame:
    """Build the main reporting view: facts of active KPIs with labels, ratios and status flag.

    ``achievement_pct`` ignores the KPI's direction, and ``mom_pct`` is the change from the
    previous value. A null operand or a zero divisor gives null.
    """
    series = _join_active_kpis(department_facts, kpis).withColumn(
        "previous_value", previous_value()
    )
    return _with_measures(series, departments)


def _get_series_for_month(
    department_facts: DataFrame, month: int | None, *extra_aggs: Column
) -> DataFrame:
    """Return each series' row for ``month``, if any, with its previous value and ``extra_aggs``."""
    month_key = F.col("month_key")
    selected_month = F.lit(month).cast("int")
    month_aggs = [
        F.max(F.when(month_key == selected_month, F.col(name))).alias(name)
        for name in ("month_key", "actual", "target")
    ]
    previous = F.max_by("actual", F.when(month_key < selected_month, month_key)).alias(
        "previous_value"
    )
    series = department_facts.groupBy(*SERIES_KEY).agg(
        *month_aggs, previous, *extra_aggs
    )
    return series.filter(month_key.isNotNull())


def compute_month_measures(
    department_facts: DataFrame,
    kpis: DataFrame,
    departments: DataFrame,
    month: int | None,
) -> DataFrame:
    """Like :func:`compute_kpi_measures` for one month. Earlier months only supply previous values."""
    history = department_facts.filter(F.col("month_key") <= F.lit(month))
    series = _get_series_for_month(history.join(kpis, "kpi_id", "left_semi"), month)
    return _with_measures(_join_active_kpis(series, kpis), departments)


def build_dashboard(
    department_facts: DataFrame,
    kpis: DataFrame,
    departments: DataFrame,
    month: int,
    category: str | None = None,
    department_ids: DepartmentIds = None,
) -> DataFrame:
    """Return one month's measures, with row numbers in both KPI order and department order."""
    if category is not None:
        kpis = kpis.filter(F.lower("category") == F.lower(F.lit(category)))
    facts = filter_departments(department_facts, department_ids)
    rows = compute_month_measures(facts, kpis, departments, month).select(
        "department_id",
        "kpi_code",
        "actual",
        "target",
        "achievement_pct",
        "mom_pct",
        "status_flag",
        "sort_order",
    )
    rows = with_row_number(
        rows, ["sort_order", "kpi_code", "department_id"], "kpi_position"
    )
    rows = with_row_number(
        rows, ["department_id", "sort_order", "kpi_code"], "department_position"
    )
    return rows.drop("sort_order")


def compute_kpi_trend(
    department_facts: DataFrame,
    kpis: DataFrame,
    departments: DataFrame,
    points: int = TREND_POINTS,
    through_month: int | None = None,
) -> DataFrame:
    """Return the latest ``points`` rows of each series, numbered oldest first. Gaps are not filled."""
    if through_month is not None:
        department_facts = department_facts.filter(F.col("month_key") <= through_month)
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("month_key")
    unbounded_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rows_to_skip = F.greatest(F.count("*").over(unbounded_window) - points, F.lit(0))
    return (
        _join_active_kpis(department_facts, kpis)
        .join(departments.select("department_id"), "department_id")
        .withColumn("position", F.row_number().over(series_window) - rows_to_skip)
        .filter("position >= 1")
    )


def build_kpi_cards(
    department_facts: DataFrame,
    kpis: DataFrame,
    departments: DataFrame,
    month: int | None,
    points: int = TREND_POINTS,
) -> DataFrame:
    """Build a card per active department and KPI, with the month's measures and latest trend points.

    A single aggregation per series computes the current values, the previous value and the trend.
    """
    newest_first = F.sort_array(
        F.collect_list(F.struct("month_key", "actual")), asc=False
    )
    trend = F.reverse(F.slice(newest_first, 1, points)).alias("trend")
    cards = _join_active_kpis(
        _get_series_for_month(department_facts, month, trend), kpis
    )
    change = F.col("mom_pct")
    return _with_measures(
        cards, departments.filter("is_active AND department_id > 0")
    ).select(
        "department_id",
        "kpi_code",
        "month_key",
        "actual",
        "target",
        "status_flag",
        "mom_pct",
        clamp("achievement_pct", 0.0, 100.0).alias("progress_pct"),
        F.when(F.col("direction") == "L", change < 0)
        .otherwise(change > 0)
        .alias("improved"),
        F.col("trend.month_key").alias("trend_months"),
        F.col("trend.actual").alias("trend_actuals"),
    )


def compute_cost_savings(
    department_facts: DataFrame, kpis: DataFrame, departments: DataFrame
) -> DataFrame:
    """Compute the unit cost saving against the baseline. The saving is negative where costs rose."""
    unit_cost = kpis.filter(F.col("is_active") & (F.col("kpi_code") == UNIT_COST_KPI))
    facts = with_status_flag(department_facts, unit_cost)
    saving = F.col("baseline") - F.col("actual")
    return facts.join(departments, "department_id", "left_semi").select(
        "month_key",
        "department_id",
        "actual",
        "baseline",
        "target",
        saving.alias("saving"),
        percent(saving, F.col("baseline")).alias("cost_down_pct"),
        "status_flag",
    )


def with_formatted_values(measures: DataFrame) -> DataFrame:
    """Add the formatted string columns used in printed reports."""
    actual, target, previous = map(F.col, ["actual", "target", "previous_value"])
    decimal_places = F.col("decimal_places")
    return measures.withColumns(
        {
            "month_text": formatting.month_text(F.col("month_key")),
            "actual_text": formatting.number_text(actual, decimal_places),
            "target_text": formatting.number_text(target, decimal_places),
            "achievement_text": formatting.percent_text(actual, target),
            "mom_text": formatting.percent_text(
                actual - previous, previous, signed=True
            ),
            "status_text": formatting.status_text(F.col("status_flag")),
        }
    )
