"""DuckDB SQL for the expected output of each stream after all input has been processed."""

from tallyhouse.plans.access_sql import TRAILING_REQUEST_COUNTS_SQL
from tallyhouse.plans.expressions_sql import completion_percent
from tallyhouse.plans.loads_sql import FACT_COLUMNS
from tallyhouse.plans.monitoring_sql import EMPLOYEE_COUNTS, STATUS_COUNTS
from tallyhouse.plans.staging_sql import (
    LATEST_WINS_SQL,
    classify_records_sql,
    file_records,
)

FEED_STREAM_SQL = f"""
WITH winners AS (
    SELECT * FROM ({classify_records_sql(file_records("employee", first_copy="modified_at, file_path"))})
    WHERE reject_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY month_key, employee_id, kpi_id
        ORDER BY modified_at DESC, file_path DESC, line_no DESC) = 1)
SELECT {FACT_COLUMNS}, file_path FROM winners
UNION ALL
SELECT {FACT_COLUMNS}, NULL FROM employee_facts ANTI JOIN winners USING (month_key, employee_id, kpi_id)
"""

COMPLETION_STREAM_SQL = f"""
SELECT *, {completion_percent("done", "total_kpis")} AS completion_pct
FROM (SELECT month_key, department_id, {EMPLOYEE_COUNTS}, {STATUS_COUNTS}
      FROM ({LATEST_WINS_SQL}) GROUP BY month_key, department_id)
"""

DELIVERY_STATE_STREAM_SQL = """
SELECT month_key, lower(report_name) AS report_name, lower(email) AS email, count(*) AS attempts,
    count(*) FILTER (status = 'FAILED') AS failures, max(delivery_id) AS last_delivery_id,
    last(status ORDER BY delivery_id) AS last_status,
    if(last_status = 'FAILED', last(error_message ORDER BY delivery_id), NULL) AS last_error,
    max(sent_at) FILTER (status = 'SENT') AS last_sent_at,
    bool_or(status = 'SENT' AND superseded_at IS NULL) AS delivered
FROM delivery_log WHERE email IS NOT NULL GROUP BY 1, 2, 3
"""

REQUEST_LIMIT_STREAM_SQL = f"""
WITH requests AS (SELECT * FROM ({TRAILING_REQUEST_COUNTS_SQL}) JOIN audit_log USING (audit_id))
SELECT audit_id, 'EMAIL' AS limit_kind, lower(user_name) AS limit_key, occurred_at,
    email_count AS recent_count
FROM requests WHERE email_count >= 3
UNION ALL
SELECT audit_id, 'IP', ip_address, occurred_at, ip_count FROM requests WHERE ip_count >= 10
"""
