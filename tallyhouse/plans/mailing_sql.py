"""DuckDB SQL equivalents of the subscription and mailing plans."""

from tallyhouse.plans.access_sql import EFFECTIVE_DEPARTMENT_SQL
from tallyhouse.plans.dashboards_sql import KPI_MEASURES_SQL, STATUS_FLAG_COUNTS
from tallyhouse.plans.expressions_sql import NOW, substitute_table
from tallyhouse.plans.monitoring_sql import LATEST_MONTH_SQL, VALID_MONTHS_SQL
from tallyhouse.plans.rollups_sql import DERIVED_FACTS_SQL

ADDRESSED_SQL = f"""
SELECT s.* REPLACE (coalesce(a.email, user_name, s.email) AS email,
        coalesce(display_name, user_name, s.email) AS display_name),
    len(department_codes) = 0 AS company_wide,
    CASE WHEN s.user_id IS NOT NULL AND a.user_id IS NULL THEN 'ACCOUNT_MISSING'
        WHEN lockout_end > {NOW} THEN 'ACCOUNT_DISABLED'
        WHEN NOT is_active THEN 'PAUSED' END AS silent_reason
FROM subscriptions s LEFT JOIN accounts a ON a.user_id = s.user_id
"""


def _subscriptions_with_scope_sql(condition: str) -> str:
    return f"""
    SELECT * FROM ({ADDRESSED_SQL}) LEFT JOIN (
        SELECT subscription_id, list(department_id ORDER BY department_code) AS ids,
            string_agg(department_code, ',' ORDER BY department_code) AS codes,
            string_agg(department_name, ', ' ORDER BY department_code) AS names
        FROM subscriptions JOIN departments d ON list_contains(department_codes, department_code)
        WHERE {condition} GROUP BY subscription_id) USING (subscription_id)"""


def _send_slot_sql(reference_date: str) -> str:
    return f"""date_trunc('month', {reference_date})::TIMESTAMP
        + to_days(least(greatest(send_day, 1), day(last_day({reference_date})))::INT - 1)
        + to_hours(least(greatest(send_hour, 0), 23))"""


_ACTIVE_RECIPIENTS_SQL = f"""
SELECT *, if(company_wide, 'All Departments', names) AS scope_label,
    if(company_wide, '*', codes) AS report_key,
    'Monthly:' || if(company_wide, 'ALL', names) AS report_name,
    {_send_slot_sql(NOW)} AS slot, slot <= {NOW} AS is_due,
    if(is_due, {_send_slot_sql(f"{NOW} + INTERVAL 1 MONTH")}, slot) AS next_send_at
FROM ({_subscriptions_with_scope_sql("d.is_active")}) WHERE silent_reason IS NULL
"""

ACTIVE_SUBSCRIPTIONS_SQL = f"""
SELECT subscription_id, email, display_name, company_wide, scope_label, slot, is_due, next_send_at
FROM ({_ACTIVE_RECIPIENTS_SQL})
"""

SUBSCRIPTION_HEALTH_SQL = f"""
SELECT subscription_id, email, array_to_string(ids, ',') AS department_ids,
    names AS department_names, coalesce(len(ids), 0) AS department_count, silent_reason,
    silent_reason IS NULL AS will_receive,
    row_number() OVER (ORDER BY names NULLS FIRST, email NULLS FIRST, subscription_id) AS position
FROM ({_subscriptions_with_scope_sql("true")})
"""

MERGE_SUBSCRIPTIONS_SQL = """
WITH merged AS (
    SELECT min(subscription_id) AS survivor, coalesce(user_id, lower(email)) AS recipient_key,
        count(*) AS merged_count, list_sort(list_distinct(flatten(list(department_codes)))) AS codes
    FROM subscriptions
    GROUP BY recipient_key, if(user_id IS NULL AND email IS NULL, subscription_id, NULL))
SELECT subscription_id, recipient_key, merged_count,
    coalesce(array_to_string(codes, ','), '') AS department_codes, is_active, send_day, send_hour
FROM merged JOIN subscriptions ON subscription_id = survivor
"""

_MATCHING_DELIVERIES = """FROM delivery_log l WHERE l.month_key = r.month_key
    AND lower(l.report_name) = lower(r.report_name) AND lower(l.email) = lower(r.email)"""
_IS_DELIVERED = (
    f"EXISTS ({_MATCHING_DELIVERIES} AND status = 'SENT' AND superseded_at IS NULL)"
)

UNSENT_REPORTS_SQL = f"""
SELECT subscription_id, month_key, report_name, (SELECT count(*) {_MATCHING_DELIVERIES}) AS attempts
FROM (SELECT *, unnest((SELECT list(month_key) FROM ({VALID_MONTHS_SQL}) WHERE selectable))
          AS month_key
      FROM ({_ACTIVE_RECIPIENTS_SQL})) r
WHERE scope_label IS NOT NULL AND NOT {_IS_DELIVERED}
"""

EXPORT_REPORTS_SQL = f"""
WITH scopes AS (
    SELECT DISTINCT report_key, company_wide, ids, unnest(['SUMMARY', 'BY_DEPARTMENT']) AS section
    FROM ({_ACTIVE_RECIPIENTS_SQL})),
figures AS (
    SELECT m.*, sort_order, department_name, d.is_active FROM ({KPI_MEASURES_SQL}) m
    JOIN kpi_definitions USING (kpi_id) JOIN departments d USING (department_id)
    WHERE month_key = ({LATEST_MONTH_SQL})),
lines AS (
    SELECT *, row_number() OVER (PARTITION BY report_key, section
        ORDER BY department_name, department_id, sort_order, kpi_code) AS position
    FROM scopes JOIN figures ON CASE
        WHEN company_wide AND section = 'SUMMARY' THEN department_id = -99
        WHEN company_wide THEN department_id <> -99 AND is_active
        ELSE list_contains(ids, department_id) AND (section = 'SUMMARY' OR len(ids) > 1) END)
SELECT report_key, section, department_id, kpi_id, position,
    position = min(position) OVER (PARTITION BY report_key, section, department_id)
        AS first_of_department,
    actual, target, status_flag
FROM lines QUALIFY bool_or(section = 'SUMMARY') OVER (PARTITION BY report_key)
"""

REPORT_DIGEST_COUNTS_SQL = f"""
SELECT subscription_id, email, scope_label, {STATUS_FLAG_COUNTS}, red > 0 AS has_alert
FROM ({_ACTIVE_RECIPIENTS_SQL}) JOIN ({EXPORT_REPORTS_SQL}) USING (report_key)
WHERE section = 'SUMMARY' GROUP BY subscription_id, email, scope_label
"""

REPORT_SIZES_SQL = f"""
SELECT report_key, count(DISTINCT subscription_id) AS recipient_count,
    count(*) // recipient_count AS row_count
FROM ({_ACTIVE_RECIPIENTS_SQL}) JOIN ({EXPORT_REPORTS_SQL}) USING (report_key) GROUP BY report_key
"""


def _with_kpi_row_counts_sql(
    recipients_sql: str, month_sql: str, facts_sql: str
) -> str:
    return f"""
    WITH dated AS (SELECT *, ({month_sql}) AS month_key FROM ({recipients_sql})),
    figures AS (SELECT * FROM ({facts_sql}) JOIN kpi_definitions USING (kpi_id) WHERE is_active),
    counts AS (
        SELECT subscription_id, count(kpi_id) AS kpi_rows,
            count(*) FILTER (status_flag = 'RED') AS red_rows
        FROM dated r LEFT JOIN figures f ON f.month_key = r.month_key
            AND list_contains(if(company_wide, [-99], ids), department_id)
        GROUP BY subscription_id)
    SELECT * FROM dated JOIN counts USING (subscription_id) WHERE month_key IS NOT NULL"""


def scheduled_decisions_sql(month_sql: str, facts_sql: str) -> str:
    """Build the query for a month's scheduled send decisions.

    ``facts_sql`` must return the department facts with their ``status_flag`` column.
    """
    return f"""
    WITH first_pass AS (
        SELECT *, CASE WHEN NOT is_due THEN 'NOT_DUE' WHEN {_IS_DELIVERED} THEN 'ALREADY_SENT'
            WHEN kpi_rows = 0 THEN 'NO_DATA' ELSE 'SEND' END AS alone
        FROM ({_with_kpi_row_counts_sql(_ACTIVE_RECIPIENTS_SQL, month_sql, facts_sql)}) r)
    SELECT *, if(alone = 'SEND' AND email IS NOT NULL AND subscription_id > min(subscription_id)
            OVER (PARTITION BY alone, lower(report_name), lower(email)), 'ALREADY_SENT', alone)
        AS decision
    FROM first_pass"""


SEND_SCHEDULED_REPORTS_SQL = f"""
SELECT subscription_id, month_key, email, report_name, kpi_rows, decision
FROM ({scheduled_decisions_sql(LATEST_MONTH_SQL, DERIVED_FACTS_SQL)})
"""

SEND_REPORTS_NOW_SQL = f"""
SELECT subscription_id, month_key, email,
    'Monthly_Manual:' || if(company_wide, 'ALL', names) AS report_name, kpi_rows,
    CASE WHEN silent_reason IN ('ACCOUNT_MISSING', 'ACCOUNT_DISABLED') THEN silent_reason
        WHEN kpi_rows = 0 THEN 'NO_DATA' ELSE 'SEND' END AS decision
FROM ({_with_kpi_row_counts_sql(_subscriptions_with_scope_sql("true"), LATEST_MONTH_SQL, DERIVED_FACTS_SQL)})
"""

_MONTH_END = "TIMESTAMP '2026-09-30 23:00:00'"

_ATTEMPTS_SQL = f"""
SELECT subscription_id, month_key, email, report_name, report_key, {NOW} AS tried_at
FROM ({scheduled_decisions_sql(LATEST_MONTH_SQL, DERIVED_FACTS_SQL)})
WHERE decision = 'SEND' AND report_key IN (SELECT report_key FROM ({EXPORT_REPORTS_SQL}))
"""

DELIVERY_ATTEMPTS_SQL = f"""
WITH first_poll AS MATERIALIZED (
    SELECT 1 AS poll, *, coalesce(ends_with(lower(email), '.test'), true) AS failed
    FROM ({_ATTEMPTS_SQL})),
second_poll AS (
    SELECT 2, *, email IS NULL FROM ({_ATTEMPTS_SQL.replace(NOW, _MONTH_END)}) b
    WHERE NOT EXISTS (FROM first_poll a WHERE if(
        b.email IS NULL, a.subscription_id = b.subscription_id,
        NOT failed AND lower(a.email) = lower(b.email)
            AND lower(a.report_name) = lower(b.report_name))))
SELECT * EXCLUDE (tried_at, failed), if(failed, 'FAILED', 'SENT') AS status,
    failed::INT AS retry_count, if(failed, NULL, tried_at) AS sent_at
FROM (FROM first_poll UNION ALL FROM second_poll)
"""

_EXPORT_REQUESTS = "FROM audit_log WHERE action_type IN ('EXPORT_PDF', 'EXPORT_EXCEL')"
_EXPORTS_AS_VIEWS_SQL = (
    f"SELECT * REPLACE ('VIEW_DASHBOARD' AS action_type) {_EXPORT_REQUESTS}"
)

# Fulfilled export requests, excluding the file name and size columns.
DOWNLOAD_COUNTS_SQL = f"""
WITH requests AS (
    SELECT audit_id, a.user_id, if(action_type = 'EXPORT_PDF', 'PDF', 'XLSX') AS file_format,
        if(regexp_full_match(entity_key, '[0-9]{{6}}'), entity_key::INT, latest) AS month_key,
        department_id, list_contains(role_names, 'Admin') AS is_admin
    FROM ({_EXPORT_REQUESTS}) JOIN accounts a USING (user_id)
    JOIN ({substitute_table("audit_log", _EXPORTS_AS_VIEWS_SQL, EFFECTIVE_DEPARTMENT_SQL)}) USING (audit_id),
        ({LATEST_MONTH_SQL}) AS valid(latest)),
figures AS (FROM ({KPI_MEASURES_SQL}) JOIN departments USING (department_id))
SELECT audit_id, user_id, file_format, month_key, department_id, department_name AS scope_label,
    coalesce(total, 0) AS summary_rows, if(is_admin, coalesce(everyone, 0), 0) AS department_rows,
    coalesce(green, 0) AS green, coalesce(yellow, 0) AS yellow, coalesce(red, 0) AS red
FROM requests LEFT JOIN departments USING (department_id)
LEFT JOIN (SELECT month_key, department_id, {STATUS_FLAG_COUNTS} FROM figures GROUP BY ALL)
    USING (month_key, department_id)
LEFT JOIN (
    SELECT month_key, count(*) AS everyone FROM figures
    WHERE is_active AND department_id <> -99 GROUP BY ALL) USING (month_key)
"""
