"""DuckDB SQL equivalents of the registry plans."""

from tallyhouse.functions.periods import THAI_MONTH_NAMES
from tallyhouse.plans.expressions_sql import normal_form
from tallyhouse.plans.staging_sql import DEPARTMENT_SPELLINGS_SQL

UPSERT_EMPLOYEES_SQL = f"""
WITH roster AS (
    SELECT {normal_form("employee_code_text")} AS code, employee_name_text AS name, d.id AS unit
    FROM employee_feed JOIN ({DEPARTMENT_SPELLINGS_SQL}) d
        ON d.form = {normal_form("department_text")}
    WHERE name IS NOT NULL AND code <> '' QUALIFY stg_id = max(stg_id) OVER (PARTITION BY code)),
codes AS (
    SELECT {normal_form("employee_code")} AS code, min(employee_id) AS id
    FROM employees GROUP BY code),
updates AS (SELECT * FROM roster JOIN codes USING (code) WHERE id > 0)
SELECT employee_code, employee_id, employee_id AS old_employee_id,
    coalesce(name, e.employee_name) AS employee_name,
    coalesce(unit, e.department_id) AS department_id, e.is_active OR id IS NOT NULL AS is_active,
    if(name <> e.employee_name OR unit <> e.department_id OR id > 0 AND NOT e.is_active,
        'UPDATED', 'KEPT') AS change
FROM employees e LEFT JOIN updates ON id = employee_id
UNION ALL
SELECT code,
    (SELECT greatest(max(employee_id), 0) FROM employees) + row_number() OVER (ORDER BY code),
    NULL, name, unit, true, 'INSERTED'
FROM roster ANTI JOIN codes USING (code)
ANTI JOIN (SELECT unnest(aliases) AS code FROM employees) USING (code)
"""

INSERT_MISSING_DEPARTMENTS_SQL = f"""
WITH specials AS (
    SELECT * FROM (VALUES ('UNKNOWN', -1, false), ('ALL', -99, true)) AS s(code, id, active)
    WHERE NOT EXISTS (FROM departments WHERE department_id = id OR department_code = code)),
known AS (
    SELECT unnest(aliases || [{normal_form("department_code")}, {normal_form("department_name")}])
        AS form
    FROM departments UNION SELECT lower(code) FROM specials),
staged AS (SELECT DISTINCT {normal_form("department_text")} AS form FROM employee_feed)
SELECT department_code, department_id, department_id AS old_department_id, is_active,
    false AS inserted
FROM departments
UNION ALL SELECT code, id, NULL, active, true FROM specials
UNION ALL
SELECT form,
    (SELECT greatest(max(department_id), 0) FROM departments) + row_number() OVER (ORDER BY form),
    NULL, true, true
FROM staged ANTI JOIN known USING (form) WHERE form <> ''
"""

BUILD_ALIASES_SQL = f"""
WITH names AS (
    SELECT department_id, unnest([department_code, department_name, department_name_th]) AS name
    FROM departments WHERE department_id > 0),
claims AS (
    SELECT unnest(aliases) AS alias_text, department_id AS id, false AS candidate FROM departments
    UNION ALL SELECT nullif({normal_form("name")}, ''), department_id, true FROM names)
SELECT alias_text, first(id ORDER BY candidate, id) AS department_id, bool_and(candidate) AS added,
    count(DISTINCT id) AS claimants
FROM claims WHERE alias_text IS NOT NULL GROUP BY alias_text
"""

RETIRE_MEMBERS_SQL = """
WITH units AS (
    SELECT *, is_active AND NOT starts_with(department_code, 'PKG') AS stays FROM departments),
staff AS (
    SELECT e.*, e.is_active AND (employee_id <= 0 OR coalesce(u.stays, true)) AS stays
    FROM employees e LEFT JOIN units u USING (department_id)),
kpis AS (
    SELECT *, is_active AND kpi_code NOT IN ('COACHING_HOURS', 'IDLE_HOURS') AS stays
    FROM kpi_definitions)
SELECT 'KPI' AS member_kind, kpi_id AS member_id, stays AS is_active,
    if(stays, k.source_metric_code, NULL) AS source_metric_code,
    NOT stays AND (k.is_active OR k.source_metric_code IS NOT NULL) AS changed
FROM kpis k
UNION ALL SELECT 'DEPARTMENT', department_id, stays, NULL, stays <> is_active FROM units
UNION ALL SELECT 'EMPLOYEE', employee_id, stays, NULL, stays <> is_active FROM staff
"""

BUILD_CALENDAR_SQL = f"""
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d::DATE AS full_date,
    strftime(d, '%Y%m')::INT AS month_key, quarter(d)::INT AS quarter, monthname(d) AS month_name,
    {THAI_MONTH_NAMES}[month(d)] AS month_name_th, isodow(d)::INT AS day_of_week,
    dayname(d) AS day_name, week(d)::INT AS iso_week, isodow(d) >= 6 AS is_weekend,
    year(d + INTERVAL 3 MONTH)::INT AS fiscal_year,
    quarter(d + INTERVAL 3 MONTH)::INT AS fiscal_quarter,
    (SELECT count(*) FROM employee_facts WHERE completion_status = 'DONE' AND completed_date = d)
        AS completions
FROM generate_series(DATE '2025-01-01', DATE '2027-12-31', INTERVAL 1 DAY) AS days(d)
"""

HEADCOUNT_SQL = """
SELECT department_id, department_code, department_name,
    (SELECT count(*) FROM employees e WHERE e.is_active AND e.department_id = d.department_id)
        AS headcount,
    row_number() OVER (ORDER BY department_id <> -99, department_name, department_id) AS position
FROM departments d WHERE is_active
"""
