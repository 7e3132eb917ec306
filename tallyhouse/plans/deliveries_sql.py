"""DuckDB SQL equivalents of the delivery log plans."""

from tallyhouse.plans.expressions_sql import NOW, rounded_ratio
from tallyhouse.plans.mailing_sql import ADDRESSED_SQL, SUBSCRIPTION_HEALTH_SQL

_SIZE_UNIT_INDEX = (
    "CASE WHEN size_bytes >= 1048576 THEN 3 WHEN size_bytes >= 1024 THEN 2 ELSE 1 END"
)
_SCALED_SIZE = rounded_ratio(
    "size_bytes", f"[1, 1024, 1048576][{_SIZE_UNIT_INDEX}]", 24, 1
)

DELIVERY_DETAIL_SQL = rf"""
SELECT delivery_id, display_name, department_count AS current_department_count,
    coalesce(scope_label, '-') AS scope_label, coalesce(sent_at, created_at) AS event_at,
    status = 'PENDING' AND created_at < {NOW} - INTERVAL 15 MINUTE AS is_stale,
    status = 'SENT' AND superseded_at IS NULL AND lower(trigger_type) <> 'manual' AS can_reset,
    if(size_bytes > 0,
        regexp_replace({_SCALED_SIZE}::VARCHAR, '\.0$', '') || [' B', ' KB', ' MB'][{_SIZE_UNIT_INDEX}], '-')
        AS size_text
FROM delivery_log LEFT JOIN ({ADDRESSED_SQL}) USING (subscription_id)
LEFT JOIN ({SUBSCRIPTION_HEALTH_SQL}) USING (subscription_id)
"""

DELIVERY_SEARCH_SQL = f"""
SELECT delivery_id, row_number() OVER (ORDER BY delivery_id DESC) AS position, month_key, email,
    error_message, created_at
FROM delivery_log WHERE status = 'FAILED' AND trigger_type = 'SCHEDULED'
    AND lower(email) IN (SELECT lower(email) FROM ({ADDRESSED_SQL}) WHERE NOT company_wide)
QUALIFY position <= 200
"""

_ATTEMPT_COUNTS = """count(delivery_id) AS total, count(*) FILTER (status = 'SENT') AS sent,
    count(*) FILTER (status = 'FAILED') AS failed, total - sent - failed AS pending,
    count(*) FILTER (lower(trigger_type) = 'manual') AS manual, total - manual AS scheduled"""

DELIVERY_STATS_SQL = (
    f"SELECT month_key, {_ATTEMPT_COUNTS} FROM delivery_log GROUP BY month_key"
)

_SUBSCRIPTION_ATTEMPTS_SQL = f"""
SELECT l.* REPLACE (s.subscription_id AS subscription_id, s.email AS email)
FROM ({ADDRESSED_SQL}) s JOIN delivery_log l ON l.subscription_id = s.subscription_id
UNION ALL
SELECT l.* REPLACE (s.subscription_id AS subscription_id)
FROM ({ADDRESSED_SQL}) s JOIN delivery_log l ON lower(l.email) = lower(s.email)
WHERE l.subscription_id IS NULL
"""

DELIVERY_HISTORY_SQL = f"""
WITH kept AS (
    SELECT * FROM ({_SUBSCRIPTION_ATTEMPTS_SQL})
    QUALIFY row_number() OVER (PARTITION BY subscription_id ORDER BY delivery_id DESC) <= 200)
SELECT subscription_id, {_ATTEMPT_COUNTS},
    max(delivery_id) FILTER (status = 'SENT') AS last_sent_id, total = 200 AS truncated
FROM subscriptions LEFT JOIN kept USING (subscription_id) GROUP BY subscription_id
"""

BACKFILL_DELIVERIES_SQL = f"""
WITH owners AS (
    SELECT lower(email) AS address, min(subscription_id) AS owner FROM ({ADDRESSED_SQL})
    GROUP BY address HAVING count(*) = 1),
filled AS (
    SELECT l.*, coalesce(subscription_id, owner) AS new_id,
        if(starts_with(report_name, 'Monthly_Manual:'), 'MANUAL', trigger_type) AS new_trigger,
        if(contains(report_name, ':'), string_split(report_name, ':')[-1], NULL) AS tail,
        coalesce(scope_label, if(tail = 'ALL', 'ทุกแผนก', tail)) AS new_label
    FROM delivery_log l LEFT JOIN owners ON address = lower(email))
SELECT delivery_id, new_id AS subscription_id, new_trigger AS trigger_type,
    new_label AS scope_label,
    (new_id, new_trigger, new_label)
        IS DISTINCT FROM (f.subscription_id, f.trigger_type, f.scope_label) AS changed
FROM filled f
"""

RESET_REPORT_CYCLE_SQL = f"""
WITH covered AS (
    SELECT delivery_id, audit_id, occurred_at, user_name
    FROM ({_SUBSCRIPTION_ATTEMPTS_SQL}) JOIN audit_log ON lower(entity_key) = lower(email)
        AND try_cast(detail AS INT) = month_key AND created_at <= occurred_at
    WHERE action_type = 'REPORT_CYCLE_RESET' AND regexp_full_match(detail, '[0-9]{{6}}')
        AND status = 'SENT' AND superseded_at IS NULL AND starts_with(report_name, 'Monthly:')
    QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY occurred_at, audit_id) = 1)
SELECT delivery_id, coalesce(occurred_at, l.superseded_at) AS superseded_at,
    if(audit_id IS NULL, l.superseded_by, user_name) AS superseded_by,
    audit_id IS NOT NULL AS reset_now
FROM delivery_log l LEFT JOIN covered USING (delivery_id)
"""
