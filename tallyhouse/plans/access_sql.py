"""DuckDB reference queries for the access plans."""

from tallyhouse.plans.expressions_sql import NOW
from tallyhouse.plans.monitoring_sql import DEPARTMENT_MONITORING_SQL

_USER_CTES = """
users AS (
    SELECT *, coalesce(list_contains(role_names, 'Admin'), false) AS is_admin FROM accounts),
allowed AS (
    SELECT user_id, d.department_id, d.department_code, d.department_name,
        bool_or(coalesce(a.is_primary, false)) AS is_primary
    FROM (SELECT user_id, unnest(assignments, recursive := true) FROM accounts) a
    JOIN departments d ON d.department_code = a.department_code AND d.is_active GROUP BY ALL),
profiles AS (
    SELECT user_id, list(department_code) AS codes,
        first(department_id ORDER BY is_primary DESC, department_id) AS home,
        string_agg(department_name, ', ' ORDER BY is_primary DESC, department_name) AS names
    FROM allowed GROUP BY user_id)"""

VISIBLE_ROWS_SQL = f"""
WITH {_USER_CTES}
SELECT user_id, department_id, kpi_id, actual, false AS sees_all
FROM users JOIN allowed USING (user_id) JOIN department_facts USING (department_id)
WHERE NOT is_admin AND month_key = 202608
UNION ALL SELECT user_id, NULL, NULL, NULL, true FROM users WHERE is_admin
"""

OVERALL_COMPLETION_SQL = f"""
WITH {_USER_CTES},
seen AS (
    SELECT user_id, m.* FROM users LEFT JOIN profiles USING (user_id)
    JOIN ({DEPARTMENT_MONITORING_SQL}) m ON is_admin OR list_contains(codes, department_code)),
totals AS (
    SELECT user_id, count(department_id) AS department_count,
        coalesce(sum(employee_count), 0)::BIGINT AS employee_count,
        coalesce(sum(complete_employees), 0)::BIGINT AS complete_employees,
        coalesce(sum(total_kpis), 0)::BIGINT AS total_kpis, coalesce(sum(done), 0)::BIGINT AS done
    FROM users LEFT JOIN seen USING (user_id) GROUP BY user_id),
divided AS (
    SELECT *, 1000 * done // nullif(total_kpis, 0) AS tenths,
        2 * (1000 * done % nullif(total_kpis, 0)) - total_kpis AS beyond_half
    FROM totals)
SELECT * EXCLUDE (tenths, beyond_half),
    (0.1 * coalesce(tenths + (beyond_half > 0 OR beyond_half = 0 AND tenths % 2 = 1)::INT, 0))
        ::DECIMAL(5, 1) AS completion_pct
FROM divided
"""

EFFECTIVE_DEPARTMENT_SQL = f"""
WITH {_USER_CTES},
selectable AS (
    SELECT user_id, department_id, department_name FROM users LEFT JOIN profiles USING (user_id)
    JOIN departments ON is_admin OR list_contains(codes, department_code)
    WHERE is_active AND department_id > 0),
firsts AS (
    SELECT user_id, first(department_id ORDER BY department_name, department_id) AS first_id
    FROM selectable GROUP BY user_id),
requests AS (
    SELECT audit_id, user_id, coalesce(detail, '') <> '' AS asked,
        asked AND NOT is_admin AND NOT coalesce(list_contains(codes, detail), false) AS denied,
        CASE WHEN asked AND NOT denied THEN d.department_id WHEN NOT is_admin THEN home END
            AS candidate
    FROM audit_log JOIN users USING (user_id) LEFT JOIN profiles USING (user_id)
    LEFT JOIN departments d ON d.department_code = detail WHERE action_type = 'VIEW_DASHBOARD')
SELECT audit_id, r.user_id, coalesce(s.department_id, first_id) AS department_id, denied
FROM requests r LEFT JOIN firsts USING (user_id)
LEFT JOIN selectable s ON s.user_id = r.user_id AND s.department_id = candidate
"""

_DETAIL_TOKENS = (
    "list_transform(string_split(coalesce(detail, ''), ','), lambda p: trim(p, ' '))"
)

INTERSECT_SCOPE_SQL = f"""
WITH {_USER_CTES},
requests AS (
    SELECT audit_id, is_admin, coalesce(codes, []) AS allowed_codes,
        list_distinct(list_filter({_DETAIL_TOKENS}, lambda p: p <> '')) AS asked
    FROM audit_log JOIN users USING (user_id) LEFT JOIN profiles USING (user_id)
    WHERE action_type = 'VIEW_MONITORING'),
scopes AS (
    SELECT audit_id, is_admin AND len(asked) = 0 AS sees_all,
        CASE WHEN is_admin THEN asked WHEN len(asked) = 0 THEN allowed_codes
            ELSE list_intersect(asked, allowed_codes) END AS codes
    FROM requests)
SELECT audit_id, sees_all,
    if(sees_all, NULL, coalesce(array_to_string(list_sort(codes), ','), '')) AS department_codes,
    if(sees_all, NULL, len(codes)) AS department_count
FROM scopes
"""

MANAGEABLE_SUBSCRIPTIONS_SQL = f"""
WITH {_USER_CTES},
scopes AS (
    SELECT subscription_id, list(department_code) FILTER (department_code IS NOT NULL) AS listed
    FROM subscriptions LEFT JOIN departments ON list_contains(department_codes, department_code)
    GROUP BY subscription_id)
SELECT user_id, count(subscription_id) AS subscription_count,
    min(subscription_id) AS first_subscription_id, max(subscription_id) AS last_subscription_id
FROM users LEFT JOIN profiles USING (user_id)
LEFT JOIN scopes ON is_admin OR list_has_all(codes, listed) GROUP BY user_id
"""

COVERAGE_GAPS_SQL = f"""
WITH {_USER_CTES},
gaps AS (
    SELECT user_id, 'NO_DEPARTMENT' AS gap, user_name FROM accounts
    WHERE list_contains(role_names, 'Manager') AND len(assignments) = 0
    UNION ALL
    SELECT user_id, 'NO_SUBSCRIPTION', user_name FROM accounts
    ANTI JOIN subscriptions USING (user_id))
SELECT gaps.*, home AS primary_department_id FROM gaps LEFT JOIN profiles USING (user_id)
"""


def _roster_sql(search: str) -> str:
    return f"""
    WITH {_USER_CTES},
    listed AS (
        SELECT *, contains(lower(user_name), '{search}') AS found
        FROM users LEFT JOIN profiles USING (user_id))
    SELECT user_id, user_name, role_names[1] AS role_name, coalesce(names, '') AS department_names,
        coalesce(lockout_end > {NOW}, false) AS disabled,
        NOT disabled AND (coalesce(role_name, '') = '' OR role_name = 'Manager' AND codes IS NULL)
            AS needs_attention,
        if(found, row_number() OVER (PARTITION BY found ORDER BY user_name), NULL) AS position,
        (position + 19) // 20 AS page
    FROM listed"""


ACCOUNT_ROSTER_SQL = _roster_sql("@works.")

ROSTER_PAGE_SQL = (
    f"SELECT * FROM ({_roster_sql('')}) QUALIFY page = least(2, max(page) OVER ())"
)

REASSIGN_ROLE_SQL = """
SELECT user_id, if(held = 'Viewer', 'Manager', held) AS role_name,
    bool_and(held = 'Viewer') AS moved
FROM (SELECT user_id, unnest(role_names) AS held FROM accounts) WHERE held IS NOT NULL GROUP BY ALL
"""

REPLACE_ASSIGNMENTS_SQL = f"""
WITH requests AS (
    SELECT entity_key AS user_id, audit_id, {_DETAIL_TOKENS} AS pieces,
        (SELECT list(department_code) FROM departments) AS known
    FROM audit_log WHERE action_type = 'USER_DEPT_CHANGED'
    QUALIFY audit_id = max(audit_id) OVER (PARTITION BY entity_key)),
sets AS (
    SELECT user_id, audit_id, list_filter(pieces, lambda p: list_contains(known, p)) AS wanted,
        list_sort(list_distinct(list_transform(assignments, lambda a: a.department_code)))
            AS old_set,
        list_sort(list_distinct(wanted)) AS new_set
    FROM requests JOIN accounts USING (user_id))
SELECT user_id, audit_id, coalesce(array_to_string(old_set, ','), '') AS old_codes,
    coalesce(array_to_string(new_set, ','), '') AS new_codes, old_set <> new_set AS changed,
    if(changed, wanted[1], NULL) AS new_primary_code
FROM sets
"""

RECENT_DENIALS_SQL = """
SELECT audit_id, row_number() OVER (ORDER BY audit_id DESC) AS position, occurred_at, user_name,
    detail, is_success
FROM audit_log WHERE action_type = 'ACCESS_DENIED' QUALIFY position <= 10
"""

_RECENT_REQUEST_COUNT_SQL = """SELECT count(*) FROM audit_log e WHERE e.action_type = 'PASSWORD_RESET_REQUESTED'
    AND (e.occurred_at, e.audit_id) < (r.occurred_at, r.audit_id)
    AND e.occurred_at >= r.occurred_at - INTERVAL 15 MINUTE"""

TRAILING_REQUEST_COUNTS_SQL = f"""
WITH counts AS (
    SELECT audit_id, ({_RECENT_REQUEST_COUNT_SQL} AND lower(e.user_name) = lower(r.user_name)) AS email_count,
        ({_RECENT_REQUEST_COUNT_SQL} AND e.ip_address = r.ip_address AND e.ip_address <> '') AS ip_count
    FROM audit_log r WHERE action_type IN ('PASSWORD_RESET_REQUESTED', 'PASSWORD_RESET_THROTTLED'))
SELECT *, email_count >= 3 OR ip_count >= 10 AS over_limit FROM counts
"""
