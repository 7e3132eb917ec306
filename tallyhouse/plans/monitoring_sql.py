"""DuckDB SQL equivalents of the monitoring plans."""

from tallyhouse.plans.expressions_sql import (
    completion_percent,
    in_calendar,
    format_number_sql,
    percent,
)
from tallyhouse.plans.staging_sql import LATEST_WINS_SQL

STATUS_COUNTS = """count(*) AS total_kpis, count(*) FILTER (completion_status = 'DONE') AS done,
    count(*) FILTER (completion_status = 'IN_PROGRESS') AS in_progress,
    count(*) FILTER (completion_status = 'NOT_STARTED') AS not_started"""

EMPLOYEE_COUNTS = """count(DISTINCT employee_id) AS employee_count,
    employee_count - count(DISTINCT employee_id) FILTER (completion_status <> 'DONE')
        AS complete_employees"""


def _valid_months_sql(facts: str) -> str:
    return f"""
    WITH counts AS (
        SELECT month_key, count(DISTINCT employee_id) AS employee_count FROM ({facts}) GROUP BY 1),
    rated AS (
        SELECT *, 2 * employee_count * count(*) OVER () >= sum(employee_count) OVER () AS is_valid
        FROM counts)
    SELECT *,
        if(is_valid, row_number() OVER (PARTITION BY is_valid ORDER BY month_key DESC), NULL)
            AS recency,
        coalesce(recency <= 24, false) AS selectable
    FROM rated"""


def latest_month_sql(facts: str) -> str:
    """Return SQL that selects the latest valid month in the given employee facts."""
    return f"SELECT month_key FROM ({_valid_months_sql(facts)}) WHERE recency = 1"


def _completion_sql(facts: str) -> str:
    return f"""
    SELECT *, {completion_percent("done", "total_kpis")} AS kpi_completion_pct,
        {completion_percent("complete_employees", "employee_count")} AS employee_completion_pct,
        CASE WHEN kpi_completion_pct = 100 THEN 'GREEN' WHEN kpi_completion_pct >= 80 THEN 'YELLOW'
            ELSE 'RED' END AS band
    FROM (
        SELECT department_id, department_code, month_key, {EMPLOYEE_COUNTS}, {STATUS_COUNTS}
        FROM ({facts}) JOIN departments USING (department_id)
        WHERE employee_id IN (SELECT employee_id FROM employees)
        GROUP BY department_id, department_code, month_key)"""


def _monitoring_sql(facts: str) -> str:
    return f"""
    WITH monitored AS ({facts})
    SELECT *, row_number() OVER (ORDER BY kpi_completion_pct, department_code) AS position
    FROM ({_completion_sql("FROM monitored")}) WHERE month_key = ({latest_month_sql("FROM monitored")})"""


VALID_MONTHS_SQL = _valid_months_sql("FROM employee_facts")
LATEST_MONTH_SQL = latest_month_sql("FROM employee_facts")
DEPARTMENT_COMPLETION_SQL = _completion_sql("FROM employee_facts")
DEPARTMENT_MONITORING_SQL = _monitoring_sql("FROM employee_facts")
STAGED_FEED_MONITORING_SQL = _monitoring_sql(LATEST_WINS_SQL)

EMPLOYEE_SUMMARY_SQL = f"""
SELECT *, {completion_percent("done", "total_kpis")} AS completion_pct,
    done = total_kpis AS fully_complete,
    row_number() OVER (PARTITION BY month_key, department_id ORDER BY completion_pct, employee_code)
        AS position
FROM (
    SELECT month_key, f.department_id, employee_id, employee_code, {STATUS_COUNTS}
    FROM employee_facts f JOIN employees USING (employee_id)
    WHERE f.department_id IN (SELECT department_id FROM departments) GROUP BY ALL)
"""

EMPLOYEE_KPI_STATUS_SQL = f"""
SELECT month_key, employee_id, kpi_id, employee_code, employee_name, department_code, kpi_code,
    target, actual, completion_status, completed_date,
    {percent("actual", "target")} AS achievement_pct,
    CASE WHEN is_checklist THEN if(completion_status = 'DONE', '✓', '—')
        WHEN actual IS NULL THEN '—'
        ELSE {format_number_sql("actual", "decimal_places")} || if(unit = '', '', ' ' || unit)
    END AS value_text
FROM employee_facts JOIN departments USING (department_id) JOIN employees USING (employee_id)
JOIN kpi_definitions USING (kpi_id)
"""

EMPLOYEE_KPI_LOOKUP_SQL = f"""
SELECT employee_id, s.kpi_code, department_code, employee_code, employee_name, completion_status,
    achievement_pct, value_text,
    row_number() OVER (ORDER BY department_code, employee_code, sort_order, s.kpi_code) AS position
FROM ({EMPLOYEE_KPI_STATUS_SQL}) s JOIN kpi_definitions USING (kpi_id)
WHERE month_key = 202608 AND completion_status <> 'DONE'
"""

EMPLOYEE_MATRIX_SQL = """
SELECT f.department_id, employee_id, employee_code,
    max(completion_status) FILTER (kpi_code = 'SHIFT_PRESENCE') AS shift_presence,
    max(completion_status) FILTER (kpi_code = 'EXTRA_HOURS') AS extra_hours,
    max(completion_status) FILTER (kpi_code = 'COACHING_HOURS') AS coaching_hours,
    max(completion_status) FILTER (kpi_code = 'DRILL_ATTENDED') AS drill_attended,
    max(completion_status) FILTER (kpi_code = 'REVIEW_FILED') AS review_filed,
    max(completion_status) FILTER (kpi_code = 'CASES_HANDLED') AS cases_handled
FROM employee_facts f JOIN departments USING (department_id) JOIN employees USING (employee_id)
LEFT JOIN kpi_definitions USING (kpi_id)
WHERE month_key = 202608 GROUP BY ALL HAVING bool_or(completion_status <> 'DONE')
"""

FISCAL_SCORECARD_SQL = f"""
WITH dated AS (
    SELECT *, try_strptime(month_key::VARCHAR, '%Y%m') + INTERVAL 3 MONTH AS shifted
    FROM employee_facts WHERE {in_calendar("month_key")}
        AND month_key IN (SELECT month_key FROM ({VALID_MONTHS_SQL}) WHERE is_valid)),
scores AS (
    SELECT year(shifted)::INT AS fiscal_year, quarter(shifted)::INT AS fiscal_quarter,
        department_id, count(DISTINCT month_key) AS month_count,
        count(DISTINCT employee_id) AS employee_count, count(*) AS total_kpis,
        count(*) FILTER (completion_status = 'DONE') AS done
    FROM dated GROUP BY fiscal_year, fiscal_quarter, ROLLUP (department_id))
SELECT *, {completion_percent("done", "total_kpis")} AS completion_pct,
    if(department_id IS NULL, NULL, rank() OVER (
        PARTITION BY fiscal_year, fiscal_quarter, department_id IS NULL
        ORDER BY completion_pct DESC)) AS department_rank
FROM scores
"""

VALID_MONTHS_BY_KPI_SQL = """
WITH expected AS (
    SELECT kpi_id FROM kpi_definitions
    WHERE is_active AND kpi_scope = 'DEPARTMENT' AND source_metric_code IS NOT NULL),
months AS (
    SELECT month_key, (SELECT count(*) FROM expected) AS expected_kpis,
        count(DISTINCT kpi_id) FILTER (
            department_id = -99 AND actual IS NOT NULL AND kpi_id IN (FROM expected))
            AS reported_kpis
    FROM department_facts GROUP BY month_key)
SELECT *, reported_kpis > 0 AND reported_kpis = expected_kpis AS is_valid FROM months
"""
