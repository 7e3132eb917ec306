"""DuckDB SQL for the expected warehouse state after each load plan."""

from tallyhouse.plans.expressions_sql import substitute_table
from tallyhouse.plans.mailing_sql import scheduled_decisions_sql
from tallyhouse.plans.monitoring_sql import latest_month_sql
from tallyhouse.plans.registries_sql import BUILD_ALIASES_SQL
from tallyhouse.plans.rollups_sql import (
    DEPARTMENT_FACT_COLUMNS,
    UPSERT_TARGETS_SQL,
    facts_after_rollup_sql,
    with_derived_values_sql,
    with_targets_sql,
)
from tallyhouse.plans.staging_sql import (
    CLASSIFIED_STAGING_SQL,
    DEPARTMENT_WINNERS_SQL,
    DOCUMENTS_SQL,
    LATEST_WINS_SQL,
    classify_records_sql,
    file_records,
)

FACT_COLUMNS = """month_key, employee_id, kpi_id, department_id, target, actual, completion_status,
    completed_date"""


def _facts_after_load_sql(condition: str = "true") -> str:
    return f"""
    WITH winners AS (
        SELECT * FROM ({classify_records_sql(file_records("employee", condition))})
        WHERE reject_reason IS NULL
        QUALIFY row_number() OVER (
            PARTITION BY month_key, employee_id, kpi_id ORDER BY file_path DESC, line_no DESC) = 1)
    SELECT {FACT_COLUMNS}, true AS loaded FROM winners
    UNION ALL SELECT {FACT_COLUMNS}, false FROM employee_facts ANTI JOIN winners USING (month_key)"""


LOAD_EMPLOYEE_FEED_SQL = _facts_after_load_sql()

_AUGUST_LOAD_SQL = _facts_after_load_sql(
    "contains(string_split(file_path, '/')[-1], '202608')"
)

LOAD_FEED_MONTH_SQL = f"""
SELECT * FROM ({facts_after_rollup_sql(f"FROM ({_AUGUST_LOAD_SQL}) WHERE month_key = 202608")})
WHERE month_key >= 202608
"""

_POLL_NUMBER = "if(modified_at < DATE '2026-09-06', 1, 2)"

RESTART_FEED_LOAD_SQL = f"""
WITH files AS (
    SELECT file_hash, {_POLL_NUMBER} AS poll, min(poll) OVER (PARTITION BY file_hash) AS first_poll
    FROM ({DOCUMENTS_SQL}) WHERE starts_with(file_path, 'employee/') AND record_count IS NOT NULL),
records AS (
    SELECT *, {_POLL_NUMBER} AS poll
    FROM ({classify_records_sql(file_records("employee", first_copy=f"{_POLL_NUMBER}, file_path"))})),
written AS (
    SELECT DISTINCT poll, month_key, employee_id, kpi_id FROM records WHERE reject_reason IS NULL
    UNION ALL SELECT 0, month_key, employee_id, kpi_id FROM employee_facts),
months AS (
    SELECT poll, count(*) AS facts,
        lead(poll, 1, 4) OVER (PARTITION BY month_key ORDER BY poll) AS replaced_at
    FROM written GROUP BY poll, month_key)
SELECT run_no,
    (SELECT count(DISTINCT file_hash) FROM files WHERE first_poll = run_no) AS files_loaded,
    (SELECT count(*) FROM files WHERE poll <= run_no)
        - (SELECT count(DISTINCT file_hash) FROM files WHERE first_poll = run_no) AS files_skipped,
    (SELECT count(*) FROM records WHERE poll = run_no) AS rows_read,
    (SELECT count(reject_reason) FROM records WHERE poll = run_no) AS rows_rejected,
    (SELECT count(*) FROM written WHERE poll = run_no) AS rows_written,
    (SELECT coalesce(sum(facts), 0)::BIGINT FROM months
     WHERE poll <= run_no AND replaced_at > run_no) AS fact_rows
FROM (VALUES (1), (2), (3)) AS runs(run_no)
"""

TRANSFORM_STAGED_RUNS_SQL = f"""
WITH winners AS (
    SELECT * FROM ({CLASSIFIED_STAGING_SQL}) WHERE reject_reason IS NULL
    QUALIFY run_id = max(run_id) OVER (PARTITION BY month_key)
        AND stg_id = max(stg_id) OVER (PARTITION BY run_id, month_key, employee_id, kpi_id))
SELECT {FACT_COLUMNS}, run_id FROM winners
UNION ALL SELECT {FACT_COLUMNS}, run_id FROM employee_facts ANTI JOIN winners USING (month_key)
"""

LOAD_DEPARTMENT_FEED_SQL = with_derived_values_sql(f"""
WITH winners AS ({with_targets_sql(DEPARTMENT_WINNERS_SQL, UPSERT_TARGETS_SQL)})
SELECT {DEPARTMENT_FACT_COLUMNS} FROM winners
UNION ALL SELECT {DEPARTMENT_FACT_COLUMNS} FROM department_facts ANTI JOIN winners USING (month_key)
""")

_ALIASED_DEPARTMENTS_SQL = f"""
SELECT department_id, department_code, built AS aliases FROM departments LEFT JOIN (
    SELECT department_id, list(alias_text) AS built FROM ({BUILD_ALIASES_SQL}) GROUP BY ALL
) USING (department_id)
"""
_SECOND_PASS_SQL = substitute_table(
    "departments", _ALIASED_DEPARTMENTS_SQL, LOAD_DEPARTMENT_FEED_SQL
)
_VALUE_TUPLE_TEMPLATE = (
    "({0}.actual, {0}.target, {0}.baseline, {0}.numerator, {0}.denominator)"
)

REPROCESS_STAGED_FEED_SQL = f"""
SELECT b.*, CASE WHEN a.kpi_id IS NULL THEN 'INSERTED'
    WHEN {_VALUE_TUPLE_TEMPLATE.format("a")} IS DISTINCT FROM {_VALUE_TUPLE_TEMPLATE.format("b")} THEN 'UPDATED'
    ELSE 'KEPT' END AS change
FROM ({substitute_table("kpi_targets", UPSERT_TARGETS_SQL, _SECOND_PASS_SQL)}) b
LEFT JOIN ({LOAD_DEPARTMENT_FEED_SQL}) a USING (month_key, kpi_id, department_id)
"""

_ONBOARDED_KPIS_SQL = """
SELECT coalesce(kpi_id, 1000000 + number) AS kpi_id, kpi_code, code AS source_metric_code,
    true AS is_active, 'EMPLOYEE' AS kpi_scope, 'H' AS direction, false AS is_checklist, number
FROM (VALUES (1, 'FINDINGS_SCORE', 'M_FINDINGS'), (2, 'DESK_AUDITS', 'M_DESK'))
    AS given(number, kpi_code, code)
LEFT JOIN kpi_definitions USING (kpi_code)
UNION ALL BY NAME FROM kpi_definitions WHERE kpi_code NOT IN ('FINDINGS_SCORE', 'DESK_AUDITS')
"""
_RECOVERED_MONTHS_SQL = f"""
WITH recovered AS (
    SELECT {FACT_COLUMNS} FROM ({LATEST_WINS_SQL}) JOIN kpi_definitions USING (kpi_id) WHERE number > 0)
FROM recovered UNION ALL
SELECT {FACT_COLUMNS} FROM employee_facts ANTI JOIN recovered USING (month_key, employee_id, kpi_id)
WHERE month_key IN (SELECT month_key FROM recovered)
"""

ONBOARD_KPIS_SQL = substitute_table(
    "kpi_definitions",
    _ONBOARDED_KPIS_SQL,
    f"""SELECT month_key, kpi_code, department_id, actual, target, numerator, denominator,
        previous_value, status_flag
    FROM ({facts_after_rollup_sql(_RECOVERED_MONTHS_SQL)}) JOIN kpi_definitions USING (kpi_id)
    WHERE number > 0 OR kpi_code = 'DEPT_KPI_COMPLETION'""",
)

MONTH_END_CLOSE_SQL = f"""
WITH loaded_facts AS ({LOAD_EMPLOYEE_FEED_SQL})
SELECT subscription_id, month_key, kpi_rows, red_rows, decision
FROM ({scheduled_decisions_sql(latest_month_sql("FROM loaded_facts"), facts_after_rollup_sql("FROM loaded_facts"))})
"""

PURGE_MONTH_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, month_key, count(*) AS row_count,
        sum(actual)::DECIMAL(28, 4) AS actual_sum
    FROM {table} WHERE month_key <> 202607 GROUP BY month_key"""
    for table in ("employee_facts", "department_facts")
)

_IS_RETIRED_KPI = "kpi_id IN (SELECT kpi_id FROM kpi_definitions WHERE NOT is_active)"
_DELETE_CONDITIONS = {
    "kpi_definitions": _IS_RETIRED_KPI,
    "employee_facts": _IS_RETIRED_KPI,
    "department_facts": _IS_RETIRED_KPI,
    "kpi_targets": _IS_RETIRED_KPI,
    "subscriptions": "user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM accounts)",
}

CASCADE_DELETE_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS rows_before,
        count(*) FILTER (doomed) AS rows_deleted, count(*) FILTER (NOT doomed) AS rows_after
    FROM (SELECT {delete_condition} AS doomed FROM {table})"""
    for table, delete_condition in _DELETE_CONDITIONS.items()
)
