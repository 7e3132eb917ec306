"""DuckDB SQL equivalents of the import, correction and recovery plans."""

from tallyhouse.plans.expressions_sql import substitute_table, normal_form
from tallyhouse.plans.loads_sql import FACT_COLUMNS
from tallyhouse.plans.quality_sql import CHECK_STAGE_FIDELITY_SQL
from tallyhouse.plans.rollups_sql import (
    DERIVED_FACTS_SQL,
    DEPARTMENT_FACT_COLUMNS,
    facts_after_rollup_sql,
    rollup_sql,
)
from tallyhouse.plans.staging_sql import (
    DOCUMENTS_SQL,
    FILE_RECORDS_SQL,
    LATEST_WINS_SQL,
    MERGE_FEED_CORRECTIONS_SQL,
    classify_records_sql,
)


def _validation_cte(
    table: str, value_check: str = "true", linked: str = "true", twins: str = ""
) -> str:
    """Build a CTE that tags each row of ``table`` with the first rule it violates, if any.

    ``linked`` is the foreign key check. ``twins`` holds the partition keys and ORDER BY clause of
    the deduplication window.
    """
    is_duplicate = (
        f"row_number() OVER (PARTITION BY broken, {twins}) > 1" if twins else "false"
    )
    return f"""judged_{table} AS (
        SELECT *, coalesce(broken, if({is_duplicate}, 'KEY', NULL)) AS rule_name FROM (
            SELECT *, CASE WHEN ({value_check}) IS NOT TRUE THEN 'VALUE'
                WHEN NOT ({linked}) THEN 'REFERENCE' END AS broken FROM {table}))"""


def _foreign_key_check(table: str, column: str) -> str:
    valid_keys_sql = f"SELECT {column} FROM judged_{table} WHERE rule_name IS NULL"
    return f"({column} IS NULL OR {column} IN ({valid_keys_sql}))"


def _code_dedup_window(entity: str) -> str:
    return f"{normal_form(f'{entity}_code')} ORDER BY {entity}_id"


_DEPARTMENT_FK_CHECK = _foreign_key_check("departments", "department_id")
_FACT_FK_CHECK = (
    f"{_DEPARTMENT_FK_CHECK} AND {_foreign_key_check('kpi_definitions', 'kpi_id')}"
)
_RECIPIENT_KEY = "coalesce(user_id, lower(email))"
_SCOPE_CHECK = """list_has_all(
    (SELECT coalesce(list(department_code), []) FROM judged_departments WHERE rule_name IS NULL),
    department_codes)"""
_VALIDATION_CTES = [
    _validation_cte("departments", twins=_code_dedup_window("department")),
    _validation_cte(
        "kpi_definitions",
        "direction IN ('H', 'L') AND kpi_scope IN ('EMPLOYEE', 'DEPARTMENT')",
        twins=_code_dedup_window("kpi"),
    ),
    _validation_cte(
        "employees", linked=_DEPARTMENT_FK_CHECK, twins=_code_dedup_window("employee")
    ),
    _validation_cte(
        "employee_facts",
        "completion_status IN ('DONE', 'IN_PROGRESS', 'NOT_STARTED')",
        f"{_FACT_FK_CHECK} AND {_foreign_key_check('employees', 'employee_id')}",
    ),
    _validation_cte("department_facts", linked=_FACT_FK_CHECK),
    _validation_cte("kpi_targets", linked=_FACT_FK_CHECK),
    _validation_cte(
        "subscriptions",
        f"send_day BETWEEN 1 AND 31 AND send_hour BETWEEN 0 AND 23 AND {_RECIPIENT_KEY} IS NOT NULL",
        _SCOPE_CHECK,
        f"{_RECIPIENT_KEY} ORDER BY subscription_id",
    ),
    _validation_cte(
        "delivery_log",
        "status IN ('PENDING', 'SENT', 'FAILED') AND trigger_type IN ('SCHEDULED', 'MANUAL')",
    ),
]
_ROW_IDS = {
    "departments": "department_id, NULL, NULL",
    "kpi_definitions": "kpi_id, NULL, NULL",
    "employees": "employee_id, NULL, NULL",
    "employee_facts": "employee_id, month_key, kpi_id",
    "department_facts": "department_id, month_key, kpi_id",
    "kpi_targets": "department_id, month_key, kpi_id",
    "subscriptions": "subscription_id, NULL, NULL",
    "delivery_log": "delivery_id, NULL, NULL",
}
_OUTCOME_QUERIES = [
    f"SELECT '{name}', {ids}, rule_name FROM judged_{name}"
    for name, ids in _ROW_IDS.items()
]

IMPORT_WITH_QUARANTINE_SQL = f"""
WITH {", ".join(_VALIDATION_CTES)}
FROM ({" UNION ALL ".join(_OUTCOME_QUERIES)}) AS fates(table_name, row_id, month_key, kpi_id, rule_name)
"""

# After reprocessing, each row has the same outcome as if all tables had been imported together.
READMIT_QUARANTINE_SQL = f"""
SELECT table_name,
    count(*) FILTER (rule_name IS NOT NULL OR table_name = 'employee_facts') AS waiting_before,
    count(rule_name) AS waiting_after, count(*) FILTER (rule_name IS NULL) AS stored_rows
FROM ({IMPORT_WITH_QUARANTINE_SQL}) GROUP BY table_name
"""

_BATCH_NO = (
    "1 + (loaded_at >= DATE '2026-09-06')::INT + (loaded_at >= DATE '2026-09-12')::INT"
)
_PUBLISHED_VALUES_TEMPLATE = "({0}.actual, {0}.target, {0}.baseline, {0}.numerator, {0}.denominator, {0}.status_flag)"


def _after_batch_ctes(n: int) -> str:
    """Build CTEs that fully recompute both fact tables after batch ``n`` and list its changes."""
    batch_sql = f"FROM employee_feed WHERE {_BATCH_NO} = {n}"
    rolled_up_sql = facts_after_rollup_sql(
        f"FROM facts_{n} SEMI JOIN winners_{n} USING (month_key)"
    )
    return f"""
    winners_{n} AS MATERIALIZED ({substitute_table("employee_feed", batch_sql, LATEST_WINS_SQL)}),
    facts_{n} AS MATERIALIZED (
        SELECT {FACT_COLUMNS} FROM winners_{n} UNION ALL
        SELECT {FACT_COLUMNS} FROM facts_{n - 1}
        ANTI JOIN winners_{n} USING (month_key, employee_id, kpi_id)),
    figures_{n} AS MATERIALIZED (
        {substitute_table("department_facts", f"SELECT {DEPARTMENT_FACT_COLUMNS} FROM figures_{n - 1}", rolled_up_sql)}),
    changes_{n} AS (
        SELECT {n} AS batch_no, b.month_key, b.kpi_id, b.department_id,
            CASE WHEN a.kpi_id IS NULL THEN 'INSERTED'
                WHEN {_PUBLISHED_VALUES_TEMPLATE.format("a")} IS DISTINCT FROM {_PUBLISHED_VALUES_TEMPLATE.format("b")} THEN 'UPDATED'
                WHEN a.previous_value IS DISTINCT FROM b.previous_value THEN 'DERIVED'
            END AS change,
            b.* EXCLUDE (month_key, kpi_id, department_id),
            a.actual AS old_actual, a.status_flag AS old_flag
        FROM figures_{n} b LEFT JOIN figures_{n - 1} a USING (month_key, kpi_id, department_id))"""


PROPAGATE_CORRECTIONS_SQL = f"""
WITH facts_0 AS (FROM employee_facts), figures_0 AS ({DERIVED_FACTS_SQL}),
{", ".join(map(_after_batch_ctes, (1, 2, 3)))}
FROM (FROM changes_1 UNION ALL FROM changes_2 UNION ALL FROM changes_3) WHERE change IS NOT NULL
"""

RECONCILE_BUCKETED_FACTS_SQL = f"""
SELECT month_key, count(*) AS fact_rows,
    count(*) FILTER (change IN ('INSERTED', 'UPDATED')) AS written_rows,
    count(stg_id) AS altered_before, 0::BIGINT AS altered_after
FROM ({MERGE_FEED_CORRECTIONS_SQL})
LEFT JOIN ({CHECK_STAGE_FIDELITY_SQL}) USING (month_key, employee_id, kpi_id) GROUP BY month_key
"""


def _month_file_filter(month: int) -> str:
    return f"""starts_with(file_path, 'employee/')
        AND contains(string_split(file_path, '/')[-1], '{month}')"""


def _after_run_ctes(n: int, month: int, status: str, known: str = "false") -> str:
    """Build CTEs for the warehouse state after run ``n``.

    ``known`` is a predicate for already loaded files; the run skips files with the same hash.
    """
    records_sql = f"""FROM file_records WHERE {_month_file_filter(month)}
        AND file_hash NOT IN (SELECT file_hash FROM files WHERE {known})
        QUALIFY rank() OVER (PARTITION BY file_hash ORDER BY file_path) = 1"""
    return f"""
    records_{n} AS MATERIALIZED ({classify_records_sql(records_sql)}),
    winners_{n} AS (
        SELECT {FACT_COLUMNS}, {n} AS run_no FROM records_{n} WHERE reject_reason IS NULL
        QUALIFY row_number() OVER (
            PARTITION BY month_key, employee_id, kpi_id ORDER BY file_path DESC, line_no DESC) = 1),
    facts_{n} AS MATERIALIZED (
        FROM winners_{n} UNION ALL FROM facts_{n - 1} ANTI JOIN winners_{n} USING (month_key)),
    runs_{n} AS MATERIALIZED (
        SELECT {n} AS run_no, {month} AS month_key, '{status}' AS status, count(*) AS rows_read,
            count(reject_reason) AS rows_rejected,
            (SELECT count(*) FROM winners_{n}) AS rows_written
        FROM records_{n} HAVING EXISTS (FROM files WHERE {_month_file_filter(month)})
        {f"UNION ALL FROM runs_{n - 1}" if n > 1 else ""}),
    fresh_{n} AS MATERIALIZED ({rollup_sql(f"FROM facts_{n}")}),
    rolled_{n} AS (
        FROM fresh_{n} SEMI JOIN (FROM runs_{n} WHERE run_no = {n} AND status = 'SUCCESS')
        USING (month_key)),
    figures_{n} AS MATERIALIZED (
        SELECT {DEPARTMENT_FACT_COLUMNS} FROM rolled_{n} UNION ALL SELECT {DEPARTMENT_FACT_COLUMNS} FROM figures_{n - 1}
        ANTI JOIN rolled_{n} USING (month_key, kpi_id, department_id)),
    stale_{n} AS (
        SELECT * EXCLUDE (baseline) FROM fresh_{n}
        EXCEPT SELECT * EXCLUDE (baseline) FROM figures_{n}),
    states_{n} AS (
        SELECT {n} AS after_run, *,
            (SELECT count(*) FROM facts_{n} f WHERE f.run_no = r.run_no) AS fact_rows,
            0 AS unstaged_facts,
            (SELECT count(*) FROM stale_{n} s WHERE s.month_key = r.month_key) AS stale_rollups
        FROM runs_{n} r)"""


# Expected output of recover_failed_load, excluding run IDs because they depend on the current time.
LOAD_STATES_SQL = f"""
WITH files AS MATERIALIZED ({DOCUMENTS_SQL}), file_records AS MATERIALIZED ({FILE_RECORDS_SQL}),
facts_0 AS (SELECT {FACT_COLUMNS}, 0 AS run_no FROM employee_facts), figures_0 AS (FROM department_facts),
{_after_run_ctes(1, 202607, "FAILED")},
{_after_run_ctes(2, 202609, "SUCCESS")},
{_after_run_ctes(3, 202607, "SUCCESS", known=_month_file_filter(202609))}
FROM states_1 UNION ALL FROM states_2 UNION ALL FROM states_3
"""
