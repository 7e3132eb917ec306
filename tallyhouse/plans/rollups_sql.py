"""DuckDB SQL equivalents of the rollup and target plans."""

from tallyhouse.plans.expressions_sql import (
    percent,
    rounded_ratio,
    traffic_light,
    to_scaled_integer,
)
from tallyhouse.plans.staging_sql import (
    DEPARTMENT_WINNERS_SQL,
    MERGE_FEED_CORRECTIONS_SQL,
)

DEPARTMENT_FACT_COLUMNS = (
    "month_key, kpi_id, department_id, actual, target, baseline, numerator, denominator"
)


def with_derived_values_sql(facts: str) -> str:
    """Return SQL that adds the previous value and status flag to department facts."""
    return f"""
    SELECT f.*,
        if(direction IS NULL, NULL,
            lag(actual) OVER (PARTITION BY f.kpi_id, department_id ORDER BY month_key))
            AS previous_value,
        {traffic_light()} AS status_flag
    FROM ({facts}) f LEFT JOIN kpi_definitions k ON k.kpi_id = f.kpi_id"""


def _mean_sql(measure: str) -> str:
    return rounded_ratio(
        to_scaled_integer(f"sum({measure})"), f"10000 * count({measure})", 18, 4
    )


def rollup_sql(employee_facts: str) -> str:
    """Return SQL that aggregates employee facts by month, KPI and department."""
    done_count = "count(*) FILTER (completion_status = 'DONE')"
    return f"""
    SELECT month_key, k.kpi_id, department_id,
        if(is_share, {rounded_ratio(f"100 * {done_count}", "count(*)", 18, 4)}, {_mean_sql("f.actual")})
            AS actual,
        if(is_share, 100, {_mean_sql("f.target")})::DECIMAL(18, 4) AS target,
        NULL::DECIMAL(18, 4) AS baseline,
        ({done_count})::DECIMAL(18, 4) AS numerator, count(*)::DECIMAL(18, 4) AS denominator
    FROM ({employee_facts}) f
    JOIN (SELECT *, is_checklist OR kpi_code = 'DEPT_KPI_COMPLETION' AS is_share
          FROM kpi_definitions) k ON k.kpi_id = f.kpi_id OR kpi_code = 'DEPT_KPI_COMPLETION'
    GROUP BY month_key, k.kpi_id, department_id, is_share"""


def facts_after_rollup_sql(employee_facts: str) -> str:
    """Return SQL for the department facts after upserting the rollup of ``employee_facts``."""
    return with_derived_values_sql(f"""
    WITH rolled AS ({rollup_sql(employee_facts)})
    SELECT {DEPARTMENT_FACT_COLUMNS} FROM rolled UNION ALL
    SELECT {DEPARTMENT_FACT_COLUMNS} FROM department_facts
    ANTI JOIN rolled USING (month_key, kpi_id, department_id)""")


DERIVED_FACTS_SQL = with_derived_values_sql(
    f"SELECT {DEPARTMENT_FACT_COLUMNS} FROM department_facts"
)

REBUILD_ROLLUP_SQL = facts_after_rollup_sql("FROM employee_facts")

REFRESH_DERIVED_SQL = f"""
SELECT month_key, kpi_id, department_id, actual, target, previous_value, status_flag
FROM ({DERIVED_FACTS_SQL}) SEMI JOIN kpi_definitions USING (kpi_id) WHERE month_key >= 202603
"""

COMPANY_ROLLUP_SQL = f"""
SELECT month_key, kpi_id, count(*) AS department_count,
    sum(f.numerator)::DECIMAL(28, 4) AS numerator,
    if(unit = '%', sum(f.denominator), NULL)::DECIMAL(28, 4) AS denominator,
    if(unit = '%', {percent("sum(f.numerator)", "sum(f.denominator)")}, sum(f.numerator)::DOUBLE)
        AS actual
FROM department_facts f JOIN kpi_definitions USING (kpi_id)
WHERE department_id <> -99 AND kpi_scope = 'DEPARTMENT'
    AND if(unit = '%', f.denominator, f.numerator) IS NOT NULL
GROUP BY month_key, kpi_id, unit
"""

COMPANY_EMPLOYEE_ROLLUP_SQL = f"""
SELECT * EXCLUDE (department_id, baseline)
FROM ({with_derived_values_sql(rollup_sql("SELECT * REPLACE (-99 AS department_id) FROM employee_facts"))})
"""

RESTATEMENT_IMPACT_SQL = f"""
SELECT month_key, kpi_id, department_id, o.actual AS old_actual, n.actual AS new_actual,
    o.status_flag AS old_flag, n.status_flag AS new_flag
FROM ({with_derived_values_sql(rollup_sql("FROM employee_facts"))}) o
FULL JOIN ({with_derived_values_sql(rollup_sql(MERGE_FEED_CORRECTIONS_SQL))}) n
    USING (month_key, kpi_id, department_id)
WHERE o.status_flag IS DISTINCT FROM n.status_flag
"""

UPSERT_TARGETS_SQL = f"""
WITH incoming AS (
    SELECT kpi_id, month_key, nullif(department_id, -99) AS department_id, target
    FROM ({DEPARTMENT_WINNERS_SQL}) WHERE target IS NOT NULL)
SELECT coalesce(i.kpi_id, t.kpi_id) AS kpi_id, coalesce(i.month_key, t.month_key) AS month_key,
    coalesce(i.department_id, t.department_id) AS department_id,
    coalesce(i.target, t.target) AS target, t.baseline,
    CASE WHEN t.kpi_id IS NULL THEN 'INSERTED'
        WHEN i.kpi_id IS NOT NULL AND i.target IS DISTINCT FROM t.target THEN 'UPDATED'
        ELSE 'KEPT' END AS change
FROM incoming i FULL JOIN kpi_targets t ON i.kpi_id = t.kpi_id AND i.month_key = t.month_key
    AND i.department_id IS NOT DISTINCT FROM t.department_id
"""


def with_targets_sql(facts: str, targets: str) -> str:
    """Return SQL that resolves the effective target and baseline for each department fact."""
    return f"""
    SELECT f.month_key, f.kpi_id, f.department_id, f.actual, coalesce(f.target, t.target) AS target,
        t.baseline, f.numerator, f.denominator,
        CASE WHEN t.kpi_id IS NULL THEN 'NONE' WHEN t.department_id IS NULL THEN 'DEFAULT'
            ELSE 'DEPARTMENT' END AS target_row
    FROM ({facts}) f LEFT JOIN ({targets}) t ON t.kpi_id = f.kpi_id AND t.month_key = f.month_key
        AND coalesce(t.department_id, f.department_id) = f.department_id
    QUALIFY row_number() OVER (
        PARTITION BY f.month_key, f.kpi_id, f.department_id ORDER BY t.department_id NULLS LAST) = 1
    """


TARGET_FALLBACK_SQL = f"""
SELECT month_key, kpi_id, department_id, target, baseline, target_row
FROM ({with_targets_sql("FROM department_facts", "FROM kpi_targets")})
"""

TARGET_GRID_SQL = """
WITH standing AS (
    SELECT * FROM kpi_targets WHERE month_key <= 202612
    QUALIFY month_key = max(month_key) OVER (PARTITION BY kpi_id, department_id)),
grid AS (SELECT * REPLACE (unnest(range(202601, 202613))::INT AS month_key) FROM standing)
SELECT g.kpi_id, g.month_key, g.department_id,
    if(t.kpi_id IS NULL, g.target, t.target) AS target,
    if(t.kpi_id IS NULL, g.baseline, t.baseline) AS baseline, t.kpi_id IS NULL AS added
FROM grid g LEFT JOIN kpi_targets t ON t.kpi_id = g.kpi_id AND t.month_key = g.month_key
    AND t.department_id IS NOT DISTINCT FROM g.department_id
"""
