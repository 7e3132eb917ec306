"""Plans for department KPI dashboards, printed reports and forecasts."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import dashboards, outlook, reports
from tallyhouse.operators.months import resolve_reporting_month
from tallyhouse.operators.scopes import DepartmentIds
from tallyhouse.plans.defaults import MONTH, PER_DEPARTMENT_FACT
from tallyhouse.sources.snapshot import Snapshot

log = logging.getLogger(__name__)


def _read_kpi_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    tables = Snapshot(spark, data_dir)
    return tables["department_facts"], tables["kpi_definitions"], tables["departments"]


def kpi_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return department facts with labels, variance, achievement, MoM change and status flag."""
    return dashboards.compute_kpi_measures(*_read_kpi_tables(spark, data_dir)).select(
        *PER_DEPARTMENT_FACT,
        "month_label",
        "kpi_code",
        "department_code",
        "actual",
        "target",
        "previous_value",
        "variance",
        "achievement_pct",
        "mom_pct",
        "status_flag",
    )


def dashboard(
    spark: SparkSession,
    data_dir: str,
    month: int = MONTH,
    category: str | None = "Operations",
    department_ids: DepartmentIds = None,
) -> DataFrame:
    """Return measures for one month and category, with sort positions by KPI and by department."""
    return dashboards.build_dashboard(
        *_read_kpi_tables(spark, data_dir), month, category, department_ids
    )


def kpi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest twelve data points for each KPI and department."""
    trend = dashboards.compute_kpi_trend(*_read_kpi_tables(spark, data_dir))
    return trend.select(
        "kpi_code", "department_id", "month_key", "position", "actual", "target"
    )


def kpi_cards(
    spark: SparkSession, data_dir: str, month: int | None = None
) -> DataFrame:
    """Build the dashboard cards for all departments, defaulting to the latest valid month."""
    month = month or resolve_reporting_month(
        Snapshot(spark, data_dir)["employee_facts"]
    )
    return dashboards.build_kpi_cards(*_read_kpi_tables(spark, data_dir), month)


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count green, yellow and red KPIs per month and department."""
    tables = Snapshot(spark, data_dir)
    return reports.count_department_status_flags(
        tables["department_facts"], tables["kpi_definitions"]
    )


def cost_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unit cost savings against the baseline, per month and department."""
    return dashboards.compute_cost_savings(*_read_kpi_tables(spark, data_dir))


def report_table(spark: SparkSession, data_dir: str, month: int = MONTH) -> DataFrame:
    """Format one month's measures as display strings for the printed report."""
    measures = dashboards.compute_month_measures(
        *_read_kpi_tables(spark, data_dir), month
    )
    return dashboards.with_formatted_values(measures).select(
        "department_id",
        "kpi_code",
        "month_text",
        "actual_text",
        "target_text",
        "achievement_text",
        "mom_text",
        "status_text",
    )


def kpi_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next month's value from each twelve-point KPI trend."""
    return outlook.forecast_next_month(
        dashboards.compute_kpi_trend(*_read_kpi_tables(spark, data_dir))
    )


def approx_actual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of employee actuals per month, KPI and department."""
    tables = Snapshot(spark, data_dir)
    quantiles = outlook.compute_actual_quantiles(
        tables["employee_facts"], tables["kpi_definitions"]
    )
    return quantiles.select(*PER_DEPARTMENT_FACT, "value_count", *outlook.QUANTILES)


def completion_risk(
    spark: SparkSession, data_dir: str, month: int = MONTH
) -> DataFrame:
    """Train on earlier months, predict who will not complete ``month``, and log holdout metrics."""
    predictions = outlook.predict_completion_risk(
        Snapshot(spark, data_dir)["employee_facts"], month
    )
    log.info(
        "completion risk on held-out month %d: %s",
        month,
        outlook.evaluate_risk_model(predictions),
    )
    return predictions
