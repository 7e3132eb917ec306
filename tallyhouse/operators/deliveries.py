"""Query and update the delivery log, which has one row per attempt to send a report.

The ``recipients`` parameter is always the result of ``subscriptions.resolve_subscription_addresses``.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.formatting import NO_VALUE, size_text
from tallyhouse.functions.periods import wall_clock
from tallyhouse.model import (
    DELIVERY_STATUSES,
    FAILED,
    MANUAL,
    MANUAL_PREFIX,
    PENDING,
    SCHEDULED_PREFIX,
    SENT,
    TRIGGER_TYPES,
)
from tallyhouse.operators.keyed import join_aggregate
from tallyhouse.operators.ordering import get_top_n, with_running_total
from tallyhouse.operators.scopes import with_listed_departments

# The "all departments" scope as it appears in report names and in the log's Thai scope label.
COMPANY_SCOPE = "ALL"
COMPANY_SCOPE_LABEL = "ทุกแผนก"

STALE_AFTER = timedelta(minutes=15)
DEFAULT_LIMIT = 200
MIN_LIMIT = 20
MAX_LIMIT = 1000


def _has_status(status: str) -> Column:
    return F.col("status") == status


def _is_manual() -> Column:
    return F.upper("trigger_type") == MANUAL


def _normalized_address() -> Column:
    return F.lower("email").alias("address")


def is_delivered() -> Column:
    """Return whether an attempt succeeded and has not been reset since."""
    return _has_status(SENT) & F.isnull("superseded_at")


def create_pending_attempts(
    emails: DataFrame, now: datetime, trigger_type: str, triggered_by: str | None = None
) -> DataFrame:
    """Convert ``emails`` to PENDING log rows created at ``now``, without id or attachment columns."""
    initial_values = {
        "status": PENDING,
        "retry_count": 0,
        "trigger_type": trigger_type,
        "triggered_by": triggered_by,
        "created_at": wall_clock(now),
    }
    null_columns = ["error_message", "sent_at", "superseded_at", "superseded_by"]
    return emails.withColumns(
        {
            name: F.lit(initial_values.get(name))
            for name in [*initial_values, *null_columns]
        }
    )


def finalize_attempts(pending: DataFrame, error: Column, sent_at: Column) -> DataFrame:
    """Mark attempts SENT where ``error`` is null, otherwise FAILED with ``retry_count`` incremented."""
    failed = error.isNotNull()
    return pending.withColumns(
        {
            "status": F.when(failed, FAILED).otherwise(SENT),
            "error_message": error,
            "retry_count": F.col("retry_count") + failed.cast("int"),
            "sent_at": F.when(~failed, sent_at),
        }
    )


def build_delivery_detail(
    delivery_log: DataFrame,
    recipients: DataFrame,
    departments: DataFrame,
    now: datetime,
) -> DataFrame:
    """Return log rows with current recipient details, the scope at send time, and warning flags."""
    current_recipients = with_listed_departments(
        recipients, "subscription_id", "department_codes", departments
    ).select(
        "subscription_id",
        "display_name",
        F.array_size("departments").cast("bigint").alias("current_department_count"),
    )
    overdue = F.col("created_at") < wall_clock(now - STALE_AFTER)
    return join_aggregate(delivery_log, current_recipients, "subscription_id").select(
        "delivery_id",
        "display_name",
        "current_department_count",
        F.coalesce("scope_label", F.lit(NO_VALUE)).alias("scope_label"),
        F.coalesce("sent_at", "created_at").alias("event_at"),
        (_has_status(PENDING) & overdue).alias("is_stale"),
        (is_delivered() & ~_is_manual()).alias("can_reset"),
        size_text(F.col("size_bytes")).alias("size_text"),
    )


def search_deliveries(
    delivery_log: DataFrame,
    month: int | None = None,
    status: str | None = None,
    trigger_type: str | None = None,
    permitted: DataFrame | None = None,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return the latest attempts matching the filters. Unknown statuses and triggers are ignored.

    ``permitted`` is an allowlist with an ``email`` column. None allows every address, and an
    empty DataFrame allows none.
    """
    rows = delivery_log
    if month is not None:
        rows = rows.filter(F.col("month_key") == month)
    if status in DELIVERY_STATUSES:
        rows = rows.filter(_has_status(status))
    if trigger_type in TRIGGER_TYPES:
        rows = rows.filter(F.col("trigger_type") == trigger_type)
    if permitted is not None:
        addresses = permitted.select(_normalized_address()).distinct()
        rows = join_aggregate(
            rows.select("*", _normalized_address()), addresses, "address", "left_semi"
        )
    return get_top_n(rows.drop("address"), [F.desc("delivery_id")], _clamp_limit(limit))


def get_logged_months(delivery_log: DataFrame) -> DataFrame:
    """Return the distinct months available as search filters, newest first."""
    return delivery_log.select("month_key").distinct().orderBy(F.desc("month_key"))


def _clamp_limit(limit: int) -> int:
    return min(max(limit, MIN_LIMIT), MAX_LIMIT)


def _attempt_counts() -> list[Column]:
    return [
        F.count("delivery_id").alias("total"),
        F.count_if(_has_status(SENT)).alias("sent"),
        F.count_if(_has_status(FAILED)).alias("failed"),
        F.count_if(~F.col("status").isin(SENT, FAILED)).alias("pending"),
        F.count_if(_is_manual()).alias("manual"),
        F.count_if(~_is_manual()).alias("scheduled"),
    ]


def compute_delivery_stats(attempts: DataFrame, *group_cols: str) -> DataFrame:
    """Count attempts by status and by trigger type, overall or per group."""
    return attempts.groupBy(*group_cols).agg(*_attempt_counts())


def summarize_delivery_history(
    delivery_log: DataFrame, recipients: DataFrame, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Summarise each subscription's latest attempts, including legacy rows matched by address only.

    Each address is limited to its latest attempts before the join to subscriptions. This does
    not change the result, and it keeps a shared mailbox from fanning out the whole log.
    """
    limit = _clamp_limit(limit)

    def get_latest_attempts(attempts: DataFrame, partition_col: str) -> DataFrame:
        # Spark applies a rank limit of up to 1000 in every task, before the shuffle.
        row_number = F.row_number().over(
            Window.partitionBy(partition_col).orderBy(F.desc("delivery_id"))
        )
        return (
            attempts.withColumn("age", row_number)
            .filter(F.col("age") <= limit)
            .drop("age")
        )

    attempt_cols = ["delivery_id", "status", "trigger_type"]
    subscribers = recipients.select("subscription_id", _normalized_address())
    linked = delivery_log.filter("subscription_id IS NOT NULL").select(
        "subscription_id", *attempt_cols
    )
    unlinked = delivery_log.filter("subscription_id IS NULL").select(
        _normalized_address(), *attempt_cols
    )
    matched = join_aggregate(
        subscribers, get_latest_attempts(unlinked, "address"), "address", "inner"
    ).drop("address")
    latest = get_latest_attempts(linked.unionByName(matched), "subscription_id")
    last_sent = F.max(F.when(_has_status(SENT), F.col("delivery_id"))).alias(
        "last_sent_id"
    )
    return (
        subscribers.join(latest, "subscription_id", "left")
        .groupBy("subscription_id")
        .agg(*_attempt_counts(), last_sent)
        .withColumn("truncated", F.col("total") == limit)
    )


def delivery_states(attempts: DataFrame) -> DataFrame:
    """Aggregate attempts into one delivery state per month, report and address.

    All aggregates are order-independent, so this works for both batch and streaming input.
    """
    error = F.when(_has_status(FAILED), F.col("error_message"))
    group_key = [
        "month_key",
        F.lower("report_name").alias("report_name"),
        _normalized_address().alias("email"),
    ]
    return (
        attempts.filter("email IS NOT NULL")
        .groupBy(*group_key)
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(_has_status(FAILED)).alias("failures"),
            F.max("delivery_id").alias("last_delivery_id"),
            F.max_by("status", "delivery_id").alias("last_status"),
            F.max_by(error, "delivery_id").alias("last_error"),
            F.max(F.when(_has_status(SENT), F.col("sent_at"))).alias("last_sent_at"),
            F.bool_or(is_delivered()).alias("delivered"),
        )
    )


def backfilled_deliveries(delivery_log: DataFrame, recipients: DataFrame) -> DataFrame:
    """Backfill trigger type, scope label and subscription id, returning only the changed log rows.

    The subscription is inferred from the address only if exactly one subscription has it.
    """
    unique_subscribers = (
        recipients.groupBy(_normalized_address())
        .agg(F.when(F.count("*") == 1, F.min("subscription_id")).alias("owner"))
        .filter("owner IS NOT NULL")
    )
    report_name = F.col("report_name")
    scope = F.when(report_name.contains(":"), F.substring_index(report_name, ":", -1))
    label = F.when(scope == COMPANY_SCOPE, COMPANY_SCOPE_LABEL).otherwise(scope)
    updates = {
        "subscription_id": F.coalesce("subscription_id", "owner"),
        "trigger_type": F.coalesce(
            F.when(report_name.startswith(MANUAL_PREFIX), MANUAL), "trigger_type"
        ),
        "scope_label": F.coalesce("scope_label", label),
    }
    rows = join_aggregate(
        delivery_log.select("*", _normalized_address()), unique_subscribers, "address"
    )
    changed = rows.filter(F.struct(*updates) != F.struct(*updates.values()))
    return changed.withColumns(updates).select(*delivery_log.columns)


def reset_requests(audit_log: DataFrame) -> DataFrame:
    """Extract the requests to resend a month's report to an address from the audit log."""
    is_valid_reset = (F.col("action_type") == "REPORT_CYCLE_RESET") & F.col(
        "detail"
    ).rlike(r"^\d{6}\z")
    return audit_log.filter(is_valid_reset).select(
        F.lower("entity_key").alias("address"),
        F.col("detail").try_cast("int").alias("month_key"),
        "audit_id",
        "occurred_at",
        "user_name",
    )


def find_superseded_deliveries(
    delivery_log: DataFrame, recipients: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return the active scheduled deliveries covered by a reset, marked with the earliest such reset.

    A request covers deliveries created at or before its timestamp. This as-of join avoids pairing
    each delivery with every request for its address: both are unioned and sorted latest first, and
    a running count of requests gives each delivery the number of the request just before it in
    that order.
    """
    reset_key = ["address", "month_key"]
    active = delivery_log.filter(
        is_delivered() & F.col("report_name").startswith(SCHEDULED_PREFIX)
    )
    subscribers = recipients.select("subscription_id", _normalized_address())
    unlinked = active.filter("subscription_id IS NULL").select(
        "*", _normalized_address()
    )
    candidates = active.join(subscribers, "subscription_id").unionByName(
        join_aggregate(
            unlinked, subscribers.select("address").distinct(), "address", "left_semi"
        )
    )
    matched = join_aggregate(
        candidates, requests.select(*reset_key).distinct(), reset_key, "left_semi"
    )
    timeline = with_running_total(
        requests.unionByName(
            matched.select(
                *reset_key, "delivery_id", F.col("created_at").alias("occurred_at")
            ),
            allowMissingColumns=True,
        ),
        [
            *reset_key,
            F.desc("occurred_at"),
            F.desc_nulls_last("audit_id"),
            "delivery_id",
        ],
        F.isnotnull("audit_id").cast("int"),
        "request_no",
    )
    join_key = [*reset_key, "request_no"]
    resets = timeline.filter("audit_id IS NOT NULL").selectExpr(
        *join_key, "occurred_at AS superseded_at", "user_name AS superseded_by"
    )
    updates = (
        timeline.filter("audit_id IS NULL")
        .select(*join_key, "delivery_id")
        .join(resets, join_key)
    )
    return active.drop("superseded_at", "superseded_by").join(
        updates.drop(*join_key), "delivery_id"
    )
