"""Warehouse data model: special dimension members, status values, keys and table schemas."""

from dataclasses import dataclass
from functools import cache
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

COMPANY_ID = -99
UNKNOWN_ID = -1

MEASURE_TYPE = "decimal(18,4)"

DONE, IN_PROGRESS, NOT_STARTED = COMPLETION_STATUSES = (
    "DONE",
    "IN_PROGRESS",
    "NOT_STARTED",
)
GREEN, YELLOW, RED = "GREEN", "YELLOW", "RED"
PENDING, SENT, FAILED = DELIVERY_STATUSES = ("PENDING", "SENT", "FAILED")
RUNNING, SUCCESS = "RUNNING", "SUCCESS"
SCHEDULED, MANUAL = TRIGGER_TYPES = ("SCHEDULED", "MANUAL")

# Report name prefixes, kept distinct so a manual email never counts as the scheduled delivery.
SCHEDULED_PREFIX = "Monthly:"
MANUAL_PREFIX = "Monthly_Manual:"

# Derived KPI with no source feed: the share of a department's employee KPIs that are done.
COMPLETION_KPI = "DEPT_KPI_COMPLETION"

# First and last month accepted by loads when the warehouse has no calendar table.
DEFAULT_CALENDAR = (202501, 202712)

# Keys list the most selective column first, because Spark sorts fastest that way.
EMPLOYEE_FACT_KEY = ["employee_id", "month_key", "kpi_id"]
EMPLOYEE_FACT_VALUES = [
    "department_id",
    "target",
    "actual",
    "completion_status",
    "completed_date",
]
DEPARTMENT_FACT_KEY = ["department_id", "month_key", "kpi_id"]
DEPARTMENT_FACT_VALUES = ["actual", "target", "baseline", "numerator", "denominator"]
DERIVED_VALUES = ["previous_value", "status_flag"]


class TableProvider(Protocol):
    """Interface for looking up tables by name, such as a snapshot, a warehouse or a plain dict."""

    def __contains__(self, name: str) -> bool: ...

    def __getitem__(self, name: str) -> DataFrame: ...


@dataclass(frozen=True)
class TableSpec:
    """Schema and storage layout of a table.

    Writers must supply ``columns``; ``optional`` columns default to null when omitted.
    ``key`` is the merge key, ``partition`` defines the partitions that a write overwrites, and
    ``clustered_by`` sorts the data files so that filters on it can skip most of them. If
    ``by_key`` is set, an upsert appends only the upserted rows, and the key is never null.
    """

    columns: str
    optional: str = ""
    key: tuple[str, ...] = ()
    partition: str | None = None
    clustered_by: tuple[str, ...] = ()
    by_key: bool = False

    @property
    def ddl(self) -> str:
        return f"{self.columns}, {self.optional}" if self.optional else self.columns


@cache
def column_types(ddl: str) -> dict[str, str]:
    """Parse a DDL string into a mapping of column name to type, in schema order."""
    fields = StructType.fromDDL(ddl).fields if ddl else []
    return {field.name: field.dataType.simpleString() for field in fields}


_EMPLOYEE_TEXT_SCHEMA = """month_text string, employee_code_text string, employee_name_text string,
    department_text string, kpi_code_text string, target_text string, actual_text string,
    status_text string, completed_date_text string"""

_REPORT_ROW_SCHEMA = f"""report_key string, section string, department_id bigint, department_name string,
    kpi_id bigint, kpi_code string, kpi_name string, unit string, decimal_places int,
    sort_order int, actual {MEASURE_TYPE}, target {MEASURE_TYPE}, previous_value {MEASURE_TYPE},
    status_flag string, position bigint, first_of_department boolean, month_key int"""

_DOCUMENT_SCHEMA = """report_key string, file_format string, file_name string, row_count bigint,
    size_bytes bigint, file_hash string, lost_characters bigint, content binary, month_key int"""

# Master data. Jobs cannot run without it, so a missing registry table is an error.
REGISTRY_TABLES = {
    "employees": TableSpec(
        """employee_id bigint, employee_code string, employee_name string, department_id bigint,
        job_title string, hire_date date, is_active boolean, aliases array<string>""",
        key=("employee_id",),
    ),
    "departments": TableSpec(
        """department_id bigint, department_code string, department_name string,
        department_name_th string, plant_code string, manager_name string, is_active boolean,
        aliases array<string>""",
        key=("department_id",),
    ),
    "kpi_definitions": TableSpec(
        """kpi_id bigint, kpi_code string, kpi_name string, kpi_name_th string, category string,
        unit string, decimal_places int, direction string, sort_order int, is_active boolean,
        source_metric_code string, kpi_scope string, is_checklist boolean""",
        key=("kpi_id",),
    ),
    "accounts": TableSpec(
        """user_id string, user_name string, email string, lockout_end timestamp_ntz,
        must_change_password boolean, role_names array<string>,
        assignments array<struct<department_code: string, is_primary: boolean>>""",
        key=("user_id",),
    ),
    "subscriptions": TableSpec(
        """subscription_id bigint, user_id string, email string, display_name string,
        is_active boolean, send_day int, send_hour int, department_codes array<string>""",
        key=("subscription_id",),
    ),
}

# Fact and log tables included in a warehouse export alongside the registry tables.
HISTORY_TABLES = {
    "feed_files": TableSpec(
        "file_path string, modified_at timestamp_ntz, content string",
        key=("file_path",),
    ),
    "employee_feed": TableSpec(
        f"""stg_id bigint, run_id bigint, loaded_at timestamp_ntz, source_name string, line_no int,
        {_EMPLOYEE_TEXT_SCHEMA}""",
        optional="modified_at timestamp_ntz",
        key=("stg_id",),
        partition="run_id",
    ),
    "employee_facts": TableSpec(
        f"""month_key int, employee_id bigint, department_id bigint, kpi_id bigint,
        target {MEASURE_TYPE}, actual {MEASURE_TYPE}, completion_status string, completed_date date,
        run_id bigint""",
        optional="file_path string, modified_at timestamp_ntz, last_change string",
        key=tuple(EMPLOYEE_FACT_KEY),
        partition="month_key",
        by_key=True,
    ),
    "department_facts": TableSpec(
        f"""month_key int, kpi_id bigint, department_id bigint, actual {MEASURE_TYPE}, target {MEASURE_TYPE},
        baseline {MEASURE_TYPE}, numerator {MEASURE_TYPE}, denominator {MEASURE_TYPE}, run_id bigint""",
        optional=f"previous_value {MEASURE_TYPE}, status_flag string",
        key=tuple(DEPARTMENT_FACT_KEY),
        partition="month_key",
        by_key=True,
    ),
    "kpi_targets": TableSpec(
        f"kpi_id bigint, month_key int, department_id bigint, target {MEASURE_TYPE}, baseline {MEASURE_TYPE}",
        key=tuple(DEPARTMENT_FACT_KEY),
        partition="month_key",
    ),
    "delivery_log": TableSpec(
        """delivery_id bigint, subscription_id bigint, month_key int, report_name string,
        file_format string, size_bytes bigint, email string, status string, error_message string,
        retry_count int, trigger_type string, triggered_by string, scope_label string,
        created_at timestamp_ntz, sent_at timestamp_ntz, superseded_at timestamp_ntz,
        superseded_by string""",
        key=("delivery_id",),
        partition="month_key",
        by_key=True,
    ),
    "audit_log": TableSpec(
        """audit_id bigint, occurred_at timestamp_ntz, user_id string, user_name string,
        action_type string, entity_name string, entity_key string, detail string,
        ip_address string, is_success boolean""",
        key=("audit_id",),
    ),
}

# Tables written only by the batch and streaming jobs.
JOB_OUTPUT_TABLES = {
    "run_log": TableSpec(
        "run_id bigint, attempt int, job_name string, status string, started_at timestamp_ntz",
        optional="""finished_at timestamp_ntz, month_key int, triggered_by string,
        files_loaded bigint, files_skipped bigint, files_unreadable bigint, rows_read bigint,
        rows_rejected bigint, rows_written bigint, error_message string""",
        key=("run_id", "attempt", "job_name", "status"),
    ),
    "step_log": TableSpec(
        """run_id bigint, attempt int, step_no int, step_name string, status string,
        finished_at timestamp_ntz, rows_read bigint, rows_rejected bigint, rows_written bigint"""
    ),
    "file_ledger": TableSpec(
        """file_hash string, file_path string, size_bytes bigint, modified_at timestamp_ntz,
        record_count bigint, run_id bigint""",
        partition="run_id",
    ),
    "file_index": TableSpec(
        """file_path string, size_bytes bigint, modified_at timestamp_ntz, file_hash string,
        record_count bigint, records_at bigint, period string, run_id bigint""",
        partition="run_id",
    ),
    "unreadable_files": TableSpec(
        """file_path string, file_hash string, size_bytes bigint, modified_at timestamp_ntz,
        run_id bigint""",
        key=("file_path", "file_hash"),
    ),
    "applied_runs": TableSpec(
        "run_id bigint, months array<int>", key=("run_id", "months")
    ),
    "month_sizes": TableSpec("month_key int, version string, employee_count bigint"),
    "series_ends": TableSpec(
        f"department_id bigint, kpi_id bigint, last_actual {MEASURE_TYPE}",
        key=("department_id", "kpi_id"),
        by_key=True,
    ),
    "figure_changes": TableSpec(
        f"""batch_no int, month_key int, kpi_id bigint, department_id bigint, change string,
        actual {MEASURE_TYPE}, target {MEASURE_TYPE}, baseline {MEASURE_TYPE}, numerator {MEASURE_TYPE},
        denominator {MEASURE_TYPE}, previous_value {MEASURE_TYPE}, status_flag string, old_actual {MEASURE_TYPE},
        old_flag string""",
        partition="batch_no",
    ),
    "quarantine": TableSpec(
        "table_name string, rule_name string, offending_row string, run_id bigint",
        partition="run_id",
    ),
    "staged_department_records": TableSpec(
        """file_path string, modified_at timestamp_ntz, line_no int, month_text string,
        kpi_code_text string, department_text string, actual_text string, target_text string,
        numerator_text string, denominator_text string, run_id bigint""",
        partition="run_id",
    ),
    "reject_log": TableSpec(
        "reject_reason string, raw_payload string, run_id bigint",
        optional="stg_id bigint, file_path string, line_no int",
        key=("stg_id", "run_id"),
        partition="run_id",
    ),
    "department_aliases": TableSpec(
        "alias_text string, department_id bigint, added boolean, claimants bigint",
        key=("alias_text",),
    ),
    "calendar": TableSpec(
        """date_key int, full_date date, month_key int, year int, quarter int, month_no int,
        month_name string, month_short_name string, month_name_th string, day_of_month int,
        day_of_week int, day_name string, iso_week int, is_weekend boolean, fiscal_year int,
        fiscal_quarter int""",
        key=("date_key",),
    ),
    "constraint_violations": TableSpec(
        "rule_name string, table_name string, offending_row string"
    ),
    "production_violations": TableSpec(
        "rule_name string, table_name string, offending_row string"
    ),
    "report_rows": TableSpec(
        _REPORT_ROW_SCHEMA,
        partition="month_key",
        clustered_by=("report_key", "section", "position"),
    ),
    "report_recipients": TableSpec(
        "subscription_id bigint, email string, report_key string, month_key int",
        partition="month_key",
    ),
    "report_documents": TableSpec(_DOCUMENT_SCHEMA, partition="month_key"),
    "report_files": TableSpec(
        """report_key string, file_format string, volume bigint, file_path string, row_count bigint,
        size_bytes bigint, lost_characters bigint, month_key int""",
        partition="month_key",
    ),
    "downloads": TableSpec(
        """audit_id bigint, user_id string, file_format string, month_key int, department_id bigint,
        scope_label string, summary_rows bigint, department_rows bigint, green bigint,
        yellow bigint, red bigint, file_name string, size_bytes bigint, file_path string""",
        key=("audit_id",),
        by_key=True,
    ),
    "export_log": TableSpec(
        """audit_id bigint, action_type string, user_id string, month_key int, scope_label string,
        row_count bigint, detail string, served_at timestamp_ntz""",
        key=("audit_id", "action_type"),
    ),
    "draft_outbox": TableSpec(
        """subscription_id bigint, email string, scope_label string, total bigint, green bigint,
        yellow bigint, red bigint, has_alert boolean, subject string, body_html string,
        report_key string, month_key int""",
        partition="month_key",
    ),
    "outbox": TableSpec(
        """delivery_id bigint, mailing_id bigint, subscription_id bigint, email string,
        report_name string, report_key string, subject string, body_html string,
        file_format string, file_name string, size_bytes bigint, file_hash string,
        undeliverable string, queued_at timestamp_ntz, month_key int""",
        key=("delivery_id",),
        partition="month_key",
    ),
    "outbox_report_rows": TableSpec(
        f"{_REPORT_ROW_SCHEMA}, mailing_id bigint", partition="mailing_id"
    ),
    "outbox_attachments": TableSpec(
        f"{_DOCUMENT_SCHEMA}, mailing_id bigint", partition="mailing_id"
    ),
    "live_statuses": TableSpec(
        """month_key int, employee_id bigint, kpi_id bigint, department_id bigint,
        completion_status string, stg_id bigint""",
        key=tuple(EMPLOYEE_FACT_KEY),
        partition="month_key",
        by_key=True,
    ),
    "live_completion": TableSpec(
        """month_key int, department_id bigint, employee_count bigint, complete_employees bigint,
        total_kpis bigint, done bigint, in_progress bigint, not_started bigint,
        completion_pct decimal(5,1)""",
        key=("month_key", "department_id"),
        partition="month_key",
        by_key=True,
    ),
    "delivery_states": TableSpec(
        """month_key int, report_name string, email string, attempts bigint, failures bigint,
        last_delivery_id bigint, last_status string, last_error string, last_sent_at timestamp_ntz,
        delivered boolean""",
        key=("month_key", "report_name", "email"),
        partition="month_key",
        by_key=True,
    ),
    "reset_requests": TableSpec(
        """audit_id bigint, occurred_at timestamp_ntz, email string, ip string, counted boolean,
        month_key int""",
        key=("audit_id",),
        partition="month_key",
        clustered_by=("occurred_at", "audit_id"),
    ),
    "limit_alerts": TableSpec(
        """audit_id bigint, limit_kind string, limit_key string, occurred_at timestamp_ntz,
        recent_count bigint, month_key int""",
        key=("audit_id", "limit_kind"),
        partition="month_key",
        by_key=True,
    ),
}

TABLE_SPECS = REGISTRY_TABLES | HISTORY_TABLES | JOB_OUTPUT_TABLES
