"""DuckDB reference queries for the dashboard plans."""

from tallyhouse.plans.expressions_sql import (
    format_number_sql,
    percent,
    rounded_ratio,
    to_scaled_integer,
)
from tallyhouse.plans.monitoring_sql import LATEST_MONTH_SQL
from tallyhouse.plans.rollups_sql import DERIVED_FACTS_SQL

_DISPLAYED_FACTS_SQL = f"""
SELECT f.*, kpi_code, department_code FROM ({DERIVED_FACTS_SQL}) f
JOIN kpi_definitions k USING (kpi_id) JOIN departments USING (department_id) WHERE k.is_active
"""

_MOM_CHANGE = "actual::DECIMAL(19, 4) - previous_value"

KPI_MEASURES_SQL = f"""
SELECT month_key, kpi_id, department_id,
    printf('%04d-%02d', month_key // 100, month_key % 100) AS month_label, kpi_code,
    department_code, actual, target, previous_value,
    (actual::DECIMAL(19, 4) - target)::DECIMAL(19, 4) AS variance,
    {percent("actual", "target")} AS achievement_pct,
    {percent(_MOM_CHANGE, "previous_value")} AS mom_pct, status_flag
FROM ({_DISPLAYED_FACTS_SQL})
"""

DASHBOARD_SQL = f"""
SELECT department_id, m.kpi_code, actual, target, achievement_pct, mom_pct, status_flag,
    row_number() OVER (ORDER BY sort_order, m.kpi_code, department_id) AS kpi_position,
    row_number() OVER (ORDER BY department_id, sort_order, m.kpi_code) AS department_position
FROM ({KPI_MEASURES_SQL}) m JOIN kpi_definitions USING (kpi_id)
WHERE month_key = 202608 AND lower(category) = 'operations'
"""

KPI_TREND_SQL = f"""
SELECT kpi_code, department_id, month_key,
    row_number() OVER (PARTITION BY kpi_id, department_id ORDER BY month_key) AS position,
    actual, target
FROM (SELECT * FROM ({_DISPLAYED_FACTS_SQL})
      QUALIFY row_number() OVER (PARTITION BY kpi_id, department_id ORDER BY month_key DESC) <= 12)
"""

KPI_CARDS_SQL = f"""
WITH trends AS (
    SELECT kpi_code, department_id, list(month_key ORDER BY position) AS trend_months,
        list(actual ORDER BY position) AS trend_actuals
    FROM ({KPI_TREND_SQL}) GROUP BY ALL)
SELECT department_id, kpi_code, month_key, actual, target, status_flag, mom_pct,
    least(greatest(coalesce(achievement_pct, 0), 0), 100) AS progress_pct,
    if(direction = 'L', mom_pct < 0, mom_pct > 0) AS improved, trend_months, trend_actuals
FROM ({KPI_MEASURES_SQL}) JOIN trends USING (kpi_code, department_id)
JOIN kpi_definitions USING (kpi_id, kpi_code) JOIN departments d USING (department_id)
WHERE month_key = ({LATEST_MONTH_SQL}) AND d.is_active AND department_id > 0
"""

STATUS_FLAG_COUNTS = """count(*) AS total, count(*) FILTER (status_flag = 'GREEN') AS green,
    count(*) FILTER (status_flag = 'YELLOW') AS yellow,
    count(*) FILTER (status_flag = 'RED') AS red"""

STATUS_COUNTS_SQL = f"""
SELECT month_key, department_id, {STATUS_FLAG_COUNTS}
FROM ({DERIVED_FACTS_SQL}) JOIN kpi_definitions USING (kpi_id) WHERE is_active GROUP BY ALL
"""

COST_DOWN_SQL = f"""
SELECT month_key, department_id, actual, baseline, target,
    (baseline::DECIMAL(19, 4) - actual)::DECIMAL(19, 4) AS saving,
    {percent("saving", "baseline")} AS cost_down_pct, status_flag
FROM ({_DISPLAYED_FACTS_SQL}) WHERE kpi_code = 'COST_PER_UNIT'
"""

REPORT_TABLE_SQL = f"""
WITH rounded AS (
    SELECT m.*, decimal_places,
        {rounded_ratio(f"100 * {to_scaled_integer('actual')}", to_scaled_integer("target"), 28, 1)} AS achievement,
        abs({rounded_ratio(f"100 * {to_scaled_integer(_MOM_CHANGE)}", to_scaled_integer("previous_value"), 28, 1)}) AS change
    FROM ({KPI_MEASURES_SQL}) m JOIN kpi_definitions USING (kpi_id) WHERE month_key = 202608)
SELECT department_id, kpi_code, 'Aug 2026' AS month_text,
    coalesce({format_number_sql("actual", "decimal_places")}, '-') AS actual_text,
    coalesce({format_number_sql("target", "decimal_places")}, '-') AS target_text,
    coalesce({format_number_sql("achievement", "1")} || '%', '-') AS achievement_text,
    coalesce(if(mom_pct >= 0, '+', '-') || {format_number_sql("change", "1")} || '%', '-') AS mom_text,
    CASE status_flag WHEN 'GREEN' THEN 'On Target' WHEN 'YELLOW' THEN 'Watch'
        WHEN 'RED' THEN 'Below Target' ELSE 'N/A' END AS status_text
FROM rounded
"""

KPI_FORECAST_SQL = f"""
WITH points AS (
    SELECT *, (month_key // 100 - 2000) * 12 + month_key % 100 AS x FROM ({KPI_TREND_SQL})
    WHERE actual IS NOT NULL AND month_key % 100 BETWEEN 1 AND 12)
SELECT kpi_code, department_id, count(*) AS point_count,
    max(month_key) + if(max(month_key) % 100 = 12, 89, 1) AS forecast_month,
    avg(actual) + regr_slope(actual, x) * (max(x) + 1 - avg(x)) AS forecast
FROM points GROUP BY ALL HAVING count(*) >= 3
"""

SORTED_ACTUALS_SQL = """
SELECT month_key, kpi_id, department_id, list(actual ORDER BY actual) AS actuals
FROM employee_facts JOIN kpi_definitions USING (kpi_id)
WHERE actual IS NOT NULL AND is_active AND NOT is_checklist GROUP BY ALL
"""
