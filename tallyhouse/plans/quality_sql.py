"""DuckDB SQL equivalents of the data quality plans."""

from tallyhouse.model import HISTORY_TABLES, REGISTRY_TABLES
from tallyhouse.plans.expressions_sql import (
    month,
    normal_form,
    percent,
    to_scaled_integer,
)
from tallyhouse.plans.loads_sql import LOAD_DEPARTMENT_FEED_SQL, LOAD_EMPLOYEE_FEED_SQL
from tallyhouse.plans.monitoring_sql import VALID_MONTHS_BY_KPI_SQL
from tallyhouse.plans.rollups_sql import COMPANY_ROLLUP_SQL
from tallyhouse.plans.staging_sql import (
    CLASSIFY_DEPARTMENT_ROWS_SQL,
    DEPARTMENT_WINNERS_SQL,
    DOCUMENTS_SQL,
    LATEST_WINS_SQL,
    classify_records_sql,
    file_records,
)

_EMPLOYEE_KPIS = "FROM kpi_definitions WHERE is_active AND kpi_scope = 'EMPLOYEE'"

CHECK_KPI_COVERAGE_SQL = f"""
SELECT * FROM (
    SELECT month_key, employee_id, count(DISTINCT kpi_id) AS kpi_count,
        (SELECT count(*) {_EMPLOYEE_KPIS}) AS expected_kpis
    FROM employee_facts GROUP BY month_key, employee_id)
WHERE kpi_count < expected_kpis
"""

CHECK_DEPARTMENT_MATCH_SQL = """
SELECT month_key, employee_id, kpi_id, f.department_id AS fact_department_id,
    e.department_id AS registry_department_id
FROM employee_facts f JOIN employees e USING (employee_id) WHERE f.department_id <> e.department_id
"""

CHECK_ROLLUP_SQL = f"""
WITH live AS (
    SELECT month_key, department_id, count(*) FILTER (completion_status = 'DONE') AS done,
        count(*) AS facts
    FROM employee_facts GROUP BY ALL),
completion AS (
    SELECT month_key, department_id, actual FROM department_facts
    JOIN kpi_definitions USING (kpi_id) WHERE kpi_code = 'DEPT_KPI_COMPLETION')
SELECT month_key, department_id, 'DRIFT' AS problem, actual AS stored_pct,
    {percent("done", "facts")} AS live_pct
FROM live JOIN completion USING (month_key, department_id)
WHERE abs({to_scaled_integer("actual")} * facts - 1000000 * done) > 500 * facts
UNION ALL
SELECT month_key, department_id, 'MISSING', NULL, {percent("done", "facts")}
FROM live ANTI JOIN department_facts USING (month_key, department_id)
"""

_ACTUAL_MISMATCH = f"""(abs({to_scaled_integer("w.actual")} - {to_scaled_integer("f.actual")}) > 1
    OR (w.actual IS NULL) <> (f.actual IS NULL))"""

CHECK_STAGE_FIDELITY_SQL = f"""
SELECT month_key, employee_id, kpi_id, stg_id, w.actual AS staged_actual, f.actual AS stored_actual
FROM ({LATEST_WINS_SQL}) w JOIN employee_facts f USING (month_key, employee_id, kpi_id)
WHERE {_ACTUAL_MISMATCH}
"""

CHECK_COMPANY_TOTAL_SQL = f"""
SELECT month_key, kpi_id, f.actual AS stated_actual, c.actual AS computed_actual
FROM ({COMPANY_ROLLUP_SQL}) c JOIN department_facts f USING (month_key, kpi_id)
WHERE department_id = -99 AND c.actual IS NOT NULL
    AND abs({to_scaled_integer("f.actual")} * {to_scaled_integer("c.denominator")} - 1000000 * {to_scaled_integer("c.numerator")})
        > 500 * abs({to_scaled_integer("c.denominator")})
"""


def _check_result_sql(check_name: str, query: str, pass_condition: str = "= 0") -> str:
    return f"""SELECT '{check_name}' AS check_name, count(*) AS measured,
        if(count(*) {pass_condition}, 'PASS', 'FAIL') AS result FROM ({query})"""


VERIFY_EMPLOYEE_MODEL_SQL = " UNION ALL ".join(
    [
        _check_result_sql("EMPLOYEE_KPIS", _EMPLOYEE_KPIS, ">= 6"),
        _check_result_sql(
            "DEPARTMENTS",
            "FROM departments WHERE is_active AND department_id > 0",
            ">= 10",
        ),
        _check_result_sql(
            "EMPLOYEES", "FROM employees WHERE is_active AND employee_id > 0", ">= 100"
        ),
        _check_result_sql("FACT_ROWS", "FROM employee_facts", ">= 1"),
        _check_result_sql("KPI_COVERAGE", CHECK_KPI_COVERAGE_SQL),
        _check_result_sql("DEPARTMENT_MATCH", CHECK_DEPARTMENT_MATCH_SQL),
        _check_result_sql(
            "ROLLUP_MISSING", f"FROM ({CHECK_ROLLUP_SQL}) WHERE problem = 'MISSING'"
        ),
        _check_result_sql(
            "ROLLUP_DRIFT", f"FROM ({CHECK_ROLLUP_SQL}) WHERE problem = 'DRIFT'"
        ),
    ]
)

_FROM_LATEST_RECORDS = f"FROM ({DEPARTMENT_WINNERS_SQL}) w"
_JOIN_DEPARTMENT_FACTS = (
    "JOIN department_facts f USING (month_key, kpi_id, department_id)"
)

VERIFY_DEPARTMENT_MODEL_SQL = " UNION ALL ".join(
    [
        _check_result_sql(
            "VALID_MONTHS", f"FROM ({VALID_MONTHS_BY_KPI_SQL}) WHERE is_valid", ">= 1"
        ),
        _check_result_sql(
            "UNKNOWN_DEPARTMENT",
            f"FROM ({CLASSIFY_DEPARTMENT_ROWS_SQL}) WHERE reject_reason = 'UNKNOWN_DEPARTMENT'",
        ),
        _check_result_sql(
            "NOT_LOADED", f"{_FROM_LATEST_RECORDS} ANTI {_JOIN_DEPARTMENT_FACTS}"
        ),
        _check_result_sql(
            "VALUE_CHANGED",
            f"{_FROM_LATEST_RECORDS} {_JOIN_DEPARTMENT_FACTS} WHERE {_ACTUAL_MISMATCH}",
        ),
        _check_result_sql("COMPANY_TOTAL", CHECK_COMPANY_TOTAL_SQL),
        _check_result_sql("WITHOUT_RUN", "FROM department_facts WHERE run_id IS NULL"),
    ]
)

_IS_ORPHAN = """department_id NOT IN (SELECT department_id FROM departments)
    OR kpi_id NOT IN (SELECT kpi_id FROM kpi_definitions)"""

_CONSTRAINT_VIOLATIONS = {
    "FACT_KEY": """employee_facts
        QUALIFY count(*) OVER (PARTITION BY month_key, employee_id, kpi_id) > 1""",
    "FACT_REFERENCE": f"""employee_facts
        WHERE {_IS_ORPHAN} OR employee_id NOT IN (SELECT employee_id FROM employees)""",
    "FACT_STATUS": """employee_facts
        WHERE completion_status NOT IN ('DONE', 'IN_PROGRESS', 'NOT_STARTED')""",
    "DEPARTMENT_FACT_REFERENCE": f"department_facts WHERE {_IS_ORPHAN}",
    "EMPLOYEE_CODE": f"""employees
        QUALIFY count(*) OVER (PARTITION BY {normal_form("employee_code")}) > 1""",
    "DEPARTMENT_CODE": f"""departments
        QUALIFY count(*) OVER (PARTITION BY {normal_form("department_code")}) > 1""",
    "SCHEDULE": """subscriptions
        WHERE send_day NOT BETWEEN 1 AND 31 OR send_hour NOT BETWEEN 0 AND 23""",
    "RECIPIENT": """subscriptions QUALIFY coalesce(user_id, email) IS NULL
        OR count(*) OVER (PARTITION BY coalesce(user_id, lower(email))) > 1""",
    "DELIVERY_STATUS": "delivery_log WHERE status NOT IN ('PENDING', 'SENT', 'FAILED')",
}

CHECK_CONSTRAINTS_SQL = " UNION ALL ".join(
    f"SELECT '{rule}' AS rule_name, count(*) AS violations FROM (FROM {violating_rows})"
    for rule, violating_rows in _CONSTRAINT_VIOLATIONS.items()
)

FACT_LINEAGE_SQL = f"""
WITH staged AS (SELECT run_id, {month("month_text")} AS month_key FROM employee_feed),
traced AS (
    SELECT month_key, run_id, count(*) AS fact_rows,
        (SELECT count(*) FROM staged s WHERE s.run_id = f.run_id) AS staged_rows
    FROM employee_facts f GROUP BY month_key, run_id)
SELECT *, staged_rows = 0 AS is_orphan,
    EXISTS (FROM staged s WHERE s.month_key = t.month_key) AS month_staged
FROM traced t
"""

ORPHAN_FACTS_SQL = "SELECT * FROM employee_facts ANTI JOIN employee_feed USING (run_id)"

TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in REGISTRY_TABLES | HISTORY_TABLES
)

_ALL_STAGED_SQL = f"""
SELECT false AS is_new, source_name AS source, * FROM employee_feed UNION ALL BY NAME
SELECT true AS is_new, file_path AS source,
    row_number() OVER (ORDER BY file_path, line_no) AS stg_id, *
FROM ({file_records("employee")})
"""
_RECORD_OUTCOMES = ["rejected", "superseded", "lost", "changed", "stored"]

RECONCILE_FEED_SOURCES_SQL = f"""
WITH fates AS (
    SELECT is_new, source, CASE WHEN reject_reason IS NOT NULL THEN 'rejected'
        WHEN row_number() OVER (PARTITION BY reject_reason, month_key, employee_id, kpi_id
            ORDER BY is_new DESC, stg_id DESC) > 1 THEN 'superseded'
        WHEN loaded IS NULL THEN 'lost' WHEN {_ACTUAL_MISMATCH} THEN 'changed' ELSE 'stored' END AS fate
    FROM ({classify_records_sql(_ALL_STAGED_SQL)}) w
    LEFT JOIN ({LOAD_EMPLOYEE_FEED_SQL}) f USING (month_key, employee_id, kpi_id))
SELECT is_new, source, count(*) AS rows_read,
    {", ".join(f"count(*) FILTER (fate = '{outcome}') AS {outcome}" for outcome in _RECORD_OUTCOMES)}
FROM fates GROUP BY is_new, source
"""


def _lineage_sql(table: str, job_name: str, facts: str, staged_months: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, month_key, job_name, count(*) AS fact_rows,
        count(DISTINCT run_id) AS run_count, count(*) - count(run_id) AS without_run,
        job_name IS DISTINCT FROM '{job_name}' AS is_orphan,
        coalesce(month_key IN ({staged_months}), false) AS month_staged
    FROM ({facts}) GROUP BY month_key, job_name"""


_SELECT_WITH_JOB = """SELECT month_key, run_id,
    if(run_id IN (SELECT run_id FROM employee_feed), 'EMPLOYEE_FEED', NULL) AS job_name"""
_LOADED_DEPARTMENT_FACTS_SQL = f"""
WITH winners AS ({DEPARTMENT_WINNERS_SQL})
{_SELECT_WITH_JOB} FROM department_facts ANTI JOIN winners USING (month_key)
UNION ALL SELECT month_key, 0, 'DEPARTMENT_FEED' FROM winners
"""

JOB_LINEAGE_SQL = " UNION ALL ".join(
    [
        _lineage_sql(
            "employee_facts",
            "EMPLOYEE_FEED",
            f"{_SELECT_WITH_JOB} FROM employee_facts",
            f"SELECT {month('month_text')} FROM employee_feed",
        ),
        _lineage_sql(
            "department_facts",
            "DEPARTMENT_FEED",
            _LOADED_DEPARTMENT_FACTS_SQL,
            f"SELECT month_key FROM ({CLASSIFY_DEPARTMENT_ROWS_SQL})",
        ),
    ]
)


def _load_counts_sql(feed: str, classified: str, facts: str) -> str:
    return f"""
    WITH judged AS (SELECT count(*) AS staged, count(reject_reason) AS rejected FROM ({classified})),
    facts AS (
        SELECT count(*) AS kept, count(*) FILTER (department_id = -1) AS stray FROM ({facts})),
    files AS (
        SELECT count(DISTINCT file_hash) AS contents FROM ({DOCUMENTS_SQL})
        WHERE starts_with(file_path, '{feed}/') AND record_count IS NOT NULL)
    SELECT upper('{feed}') AS feed,
        unnest(['STAGED_ROWS', 'REJECTED_ROWS', 'FACT_ROWS', 'LEDGER_FILES', 'UNKNOWN_DEPARTMENT',
            'UNSUCCESSFUL_RUNS']) AS check_name,
        unnest([staged, rejected, kept, contents, stray, 0]) AS measured,
        unnest([staged, rejected, kept, contents, 0, 0]) AS expected
    FROM judged POSITIONAL JOIN facts POSITIONAL JOIN files"""


VERIFY_LOADS_SQL = f"""
SELECT feed, unnest([1, 2]) AS run_no, check_name, measured, expected,
    if(measured = expected, 'PASS', 'FAIL') AS result
FROM (({_load_counts_sql("employee", classify_records_sql(file_records("employee")), LOAD_EMPLOYEE_FEED_SQL)})
    UNION ALL
    ({_load_counts_sql("department", CLASSIFY_DEPARTMENT_ROWS_SQL, LOAD_DEPARTMENT_FEED_SQL)}))
"""
