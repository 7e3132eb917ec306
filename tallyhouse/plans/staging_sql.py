"""DuckDB SQL equivalents of the staging plans."""

from tallyhouse.plans.expressions_sql import in_calendar, month, normal_form, number

DOCUMENTS_SQL = """
WITH files AS (
    SELECT *, CASE WHEN content[1] = chr(65279) THEN content[2:] ELSE content END AS body
    FROM feed_files WHERE ends_with(file_path, '.json')),
parsed AS (SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS document FROM files),
arrays AS (
    SELECT *, list_filter([document -> 'records', document -> 'metrics'], lambda a:
        json_type(a) = 'ARRAY'
        AND len(list_filter(json_type(a, '$[*]'), lambda t: t <> 'OBJECT')) = 0)[1] AS records
    FROM parsed)
SELECT file_path, modified_at, sha256(content) AS file_hash, strlen(content) AS size_bytes,
    document ->> 'period' AS period, records, json_array_length(records)::BIGINT AS record_count
FROM arrays
"""

FILE_RECORDS_SQL = f"""
SELECT file_path, modified_at, file_hash, line_no::INT AS line_no,
    coalesce(record ->> 'period', period) AS month_text,
    record ->> 'employeeCode' AS employee_code_text, record ->> 'department' AS department_text,
    record ->> 'metricCode' AS kpi_code_text, record ->> 'target' AS target_text,
    record ->> 'actual' AS actual_text, record ->> 'status' AS status_text,
    record ->> 'completedDate' AS completed_date_text, record ->> 'numerator' AS numerator_text,
    record ->> 'denominator' AS denominator_text
FROM (
    SELECT file_path, modified_at, file_hash, period, unnest(records -> '$[*]') AS record,
        unnest(range(1, record_count + 1)) AS line_no
    FROM ({DOCUMENTS_SQL}))
"""


def file_records(
    folder: str, condition: str = "true", first_copy: str = "file_path"
) -> str:
    """Build a query for the records in ``folder`` that match ``condition``.

    Files are deduplicated by content hash, keeping the first when ordered by ``first_copy``.
    """
    return f"""
    SELECT * FROM ({FILE_RECORDS_SQL}) WHERE starts_with(file_path, '{folder}/') AND {condition}
    QUALIFY rank() OVER (PARTITION BY file_hash ORDER BY {first_copy}) = 1"""


FEED_FILE_LEDGER_SQL = f"""
SELECT file_path, CASE WHEN modified_at < DATE '2026-09-06' THEN 1 ELSE 2 END AS poll,
    file_hash, size_bytes, record_count,
    CASE WHEN record_count IS NULL THEN 'UNREADABLE'
        WHEN row_number() OVER (PARTITION BY file_hash ORDER BY poll, file_path) = 1 THEN 'LOADED'
        ELSE 'SKIPPED' END AS outcome
FROM ({DOCUMENTS_SQL})
"""


def _alias_lookup_sql(table: str, entity: str) -> str:
    return f"""
    SELECT form, id FROM (
        SELECT {normal_form(f"{entity}_code")} AS form, {entity}_id AS id, 1 AS choice
        FROM {table} WHERE {entity}_id > 0
        UNION ALL SELECT unnest(aliases), {entity}_id, 2 FROM {table})
    WHERE form <> '' QUALIFY row_number() OVER (PARTITION BY form ORDER BY choice, id) = 1"""


def _kpi_lookup_sql(condition: str) -> str:
    return f"""
    SELECT {normal_form("source_metric_code")} AS form, min(kpi_id) AS id FROM kpi_definitions
    WHERE is_active AND {condition} AND form <> '' GROUP BY form"""


EMPLOYEE_SPELLINGS_SQL = _alias_lookup_sql("employees", "employee")
DEPARTMENT_SPELLINGS_SQL = _alias_lookup_sql("departments", "department")
EMPLOYEE_KPI_SPELLINGS_SQL = _kpi_lookup_sql("kpi_scope = 'EMPLOYEE'")

_DATE_FORMATS = [
    (r"\d{4}-\d\d-\d\d", "date_text", "%Y-%m-%d"),
    (r"\d{4}/\d\d/\d\d", "date_text", "%Y/%m/%d"),
    (r"\d\d?[- ][A-Za-z]{3}[- ]\d{4}", "replace(date_text, ' ', '-')", "%d-%b-%Y"),
    (
        r"\d\d?[- ][A-Za-z]{3}[- ]\d\d",
        "replace(date_text[:-3], ' ', '-') || if(date_text[-2:] < '50', 20, 19) || date_text[-2:]",
        "%d-%b-%Y",
    ),
    (r"\d\d?/\d\d?/\d{4}", "date_text", "%d/%m/%Y"),
    (r"\d\d?/\d\d?/\d{4}", "date_text", "%m/%d/%Y"),
]
_DATE_PARSE_CASES = ", ".join(
    f"""CASE WHEN regexp_full_match(date_text, '{pattern}') AND NOT contains(date_text, '0000')
        THEN try_strptime({text_expr}, '{date_format}')::DATE END"""
    for pattern, text_expr, date_format in _DATE_FORMATS
)


def classify_records_sql(staged_sql: str) -> str:
    """Build a query that adds typed values, IDs, status and reject reason to employee records."""
    return f"""
    WITH typed AS (
        SELECT *, {month("month_text")} AS month_key, {number("target_text")} AS target,
            {number("actual_text")} AS actual, trim(completed_date_text, ' ') AS date_text,
            upper(trim(coalesce(status_text, ''), ' ')) AS word
        FROM ({staged_sql})),
    resolved AS (
        SELECT t.*, {in_calendar("month_key")} AS in_calendar, coalesce({_DATE_PARSE_CASES}) AS completed_date,
            e.employee_id, coalesce(e.department_id, ds.id) AS department_id, k.kpi_id,
            CASE WHEN word IN ('DONE', 'COMPLETED', 'COMPLETE', 'FINISHED', 'Y', 'YES', '1')
                    THEN 'DONE'
                WHEN word IN ('IN_PROGRESS', 'INPROGRESS', 'PARTIAL', 'WIP') THEN 'IN_PROGRESS'
                WHEN word IN ('NOT_STARTED', 'NOTSTARTED', 'NONE', 'N', 'NO', '0')
                    THEN 'NOT_STARTED'
                WHEN word <> '' THEN NULL
                WHEN actual IS NULL THEN 'NOT_STARTED'
                WHEN is_checklist THEN if(actual > 0, 'DONE', 'NOT_STARTED')
                WHEN target IS NULL THEN 'IN_PROGRESS'
                WHEN direction = 'H' AND actual >= target OR direction = 'L' AND actual <= target
                    THEN 'DONE'
                WHEN direction = 'H' AND actual = 0 THEN 'NOT_STARTED'
                ELSE 'IN_PROGRESS' END AS completion_status
        FROM typed t
        LEFT JOIN ({EMPLOYEE_SPELLINGS_SQL}) es ON es.form = {normal_form("employee_code_text")}
        LEFT JOIN employees e ON e.employee_id = es.id
        LEFT JOIN ({DEPARTMENT_SPELLINGS_SQL}) ds ON ds.form = {normal_form("department_text")}
        LEFT JOIN ({EMPLOYEE_KPI_SPELLINGS_SQL}) ks ON ks.form = {normal_form("kpi_code_text")}
        LEFT JOIN kpi_definitions k ON k.kpi_id = ks.id)
    SELECT *, CASE WHEN month_key IS NULL THEN 'INVALID_MONTH'
        WHEN NOT in_calendar THEN 'MONTH_OUT_OF_CALENDAR'
        WHEN employee_id IS NULL THEN 'UNKNOWN_EMPLOYEE'
        WHEN kpi_id IS NULL THEN 'UNKNOWN_KPI'
        WHEN completion_status IS NULL THEN 'UNKNOWN_STATUS' END AS reject_reason
    FROM resolved"""


CLASSIFIED_STAGING_SQL = classify_records_sql("FROM employee_feed")

CLEAN_VALUES_SQL = f"""
SELECT stg_id, month_key, in_calendar, target, actual,
    actual IS NULL AND trim(coalesce(actual_text, ''), ' ') <> '' AS actual_failed
FROM ({CLASSIFIED_STAGING_SQL})
"""

CLEAN_DATES_SQL = f"""
SELECT stg_id, completed_date, completed_date IS NULL AND coalesce(date_text, '') <> '' AS failed
FROM ({CLASSIFIED_STAGING_SQL})
"""

RESOLVE_FEED_KEYS_SQL = f"""
SELECT stg_id, employee_id, department_id, kpi_id FROM ({CLASSIFIED_STAGING_SQL})
"""

RESOLVE_DEPARTMENT_LENIENT_SQL = f"""
WITH by_alias AS (
    SELECT form, min(department_id) AS id
    FROM (SELECT department_id, unnest(aliases) AS form FROM departments) GROUP BY form),
by_name AS (
    SELECT {normal_form("text")} AS form, min(department_id) AS id
    FROM (SELECT department_id, unnest([department_code, department_name]) AS text FROM departments)
    GROUP BY form),
staged AS (SELECT stg_id, nullif({normal_form("department_text")}, '') AS form FROM employee_feed)
SELECT stg_id, coalesce(a.id, n.id, -1) AS department_id,
    CASE WHEN a.id IS NOT NULL THEN 'ALIAS' WHEN n.id IS NOT NULL THEN 'CODE_OR_NAME'
        ELSE 'NONE' END AS matched_by
FROM staged s LEFT JOIN by_alias a ON a.form = s.form LEFT JOIN by_name n ON n.form = s.form
"""

UNRESOLVED_SPELLINGS_SQL = f"""
WITH texts AS (
    SELECT stg_id, unnest(['EMPLOYEE', 'DEPARTMENT', 'KPI']) AS kind,
        unnest([employee_code_text, department_text, kpi_code_text]) AS text
    FROM employee_feed),
known AS (
    SELECT 'EMPLOYEE' AS kind, form FROM ({EMPLOYEE_SPELLINGS_SQL})
    UNION ALL SELECT 'DEPARTMENT', form FROM ({DEPARTMENT_SPELLINGS_SQL})
    UNION ALL SELECT 'KPI', form FROM ({EMPLOYEE_KPI_SPELLINGS_SQL}))
SELECT kind, form AS normal_form, count(*) AS row_count, count(DISTINCT text) AS spelling_count,
    min(text) AS example, max(stg_id) AS last_stg_id,
    row_number() OVER (PARTITION BY kind ORDER BY count(*) DESC, form) AS position
FROM (SELECT *, {normal_form("text")} AS form FROM texts) ANTI JOIN known USING (kind, form)
WHERE form <> '' GROUP BY kind, form
"""

INFER_STATUS_SQL = f"""
SELECT stg_id, completion_status, word = '' AS inferred FROM ({CLASSIFIED_STAGING_SQL})
WHERE kpi_id IS NOT NULL
"""

REJECT_ROWS_SQL = f"""
SELECT stg_id, run_id, reject_reason,
    json_object('Month', coalesce(month_text, ''), 'Employee', coalesce(employee_code_text, ''),
        'Dept', coalesce(department_text, ''), 'Kpi', coalesce(kpi_code_text, ''),
        'Actual', coalesce(actual_text, ''))::VARCHAR AS raw_payload
FROM ({CLASSIFIED_STAGING_SQL}) WHERE reject_reason IS NOT NULL
"""

REJECT_SUMMARY_SQL = f"""
WITH rejects AS (SELECT *, max(run_id) OVER () AS latest_run_id FROM ({REJECT_ROWS_SQL}))
SELECT reject_reason, count(*) AS reject_count, count(DISTINCT run_id) AS run_count, latest_run_id,
    count(*) FILTER (run_id = latest_run_id) AS latest_count, min(raw_payload) AS example_payload,
    row_number() OVER (ORDER BY latest_count DESC, reject_reason) AS position
FROM rejects GROUP BY reject_reason, latest_run_id
"""

LATEST_WINS_SQL = f"""
SELECT month_key, employee_id, kpi_id, department_id, target, actual, completion_status,
    completed_date, stg_id, count(*) OVER same_key AS versions
FROM ({CLASSIFIED_STAGING_SQL}) WHERE reject_reason IS NULL
WINDOW same_key AS (PARTITION BY month_key, employee_id, kpi_id)
QUALIFY stg_id = max(stg_id) OVER same_key
"""

RUN_ACCOUNTING_SQL = f"""
SELECT run_id, count(DISTINCT source_name) AS source_count, count(*) AS rows_read,
    count(reject_reason) AS rows_rejected,
    count(DISTINCT (month_key, employee_id, kpi_id)) FILTER (reject_reason IS NULL) AS rows_written,
    rows_read - rows_rejected - rows_written AS duplicates,
    count(DISTINCT month_key) FILTER (reject_reason IS NULL) AS months_replaced
FROM ({CLASSIFIED_STAGING_SQL}) WHERE run_id IS NOT NULL GROUP BY run_id
"""

EXACT_STAGED_MONTHS_SQL = f"""
SELECT month_key, count(*) AS row_count,
    count(DISTINCT nullif({normal_form("employee_code_text")}, '')) AS employees
FROM ({CLASSIFIED_STAGING_SQL}) WHERE in_calendar GROUP BY month_key
"""

CLASSIFY_DEPARTMENT_ROWS_SQL = f"""
WITH typed AS (
    SELECT file_path, line_no, {month("month_text")} AS month_key, ks.id AS kpi_id,
        if({normal_form("department_text")} IN ('all', '99', 'company', 'total'), -99, ds.id)
            AS department_id,
        {number("actual_text")} AS actual, {number("target_text")} AS target,
        {number("numerator_text")} AS numerator, {number("denominator_text")} AS denominator
    FROM ({file_records("department")})
    LEFT JOIN ({DEPARTMENT_SPELLINGS_SQL}) ds ON ds.form = {normal_form("department_text")}
    LEFT JOIN ({_kpi_lookup_sql("true")}) ks ON ks.form = {normal_form("kpi_code_text")})
SELECT *, CASE WHEN month_key IS NULL THEN 'INVALID_MONTH'
    WHEN NOT {in_calendar("month_key")} THEN 'MONTH_OUT_OF_CALENDAR'
    WHEN kpi_id IS NULL THEN 'UNKNOWN_KPI'
    WHEN department_id IS NULL THEN 'UNKNOWN_DEPARTMENT'
    WHEN actual IS NULL THEN 'MISSING_ACTUAL_VALUE' END AS reject_reason
FROM typed
"""

DEPARTMENT_WINNERS_SQL = f"""
SELECT * FROM ({CLASSIFY_DEPARTMENT_ROWS_SQL}) WHERE reject_reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY month_key, kpi_id, department_id ORDER BY file_path DESC, line_no DESC) = 1
"""

MERGE_FEED_CORRECTIONS_SQL = f"""
WITH winners AS ({LATEST_WINS_SQL})
SELECT w.* EXCLUDE (stg_id, versions),
    CASE WHEN f.department_id IS NULL THEN 'INSERTED'
        WHEN (w.department_id, w.target, w.actual, w.completion_status, w.completed_date)
            IS DISTINCT FROM
            (f.department_id, f.target, f.actual, f.completion_status, f.completed_date)
            THEN 'UPDATED'
        ELSE 'UNCHANGED' END AS change
FROM winners w LEFT JOIN employee_facts f USING (month_key, employee_id, kpi_id)
UNION ALL BY NAME
SELECT * EXCLUDE (run_id), 'KEPT' AS change
FROM employee_facts ANTI JOIN winners USING (month_key, employee_id, kpi_id)
"""
