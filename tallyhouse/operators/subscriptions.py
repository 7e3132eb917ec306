"""Resolve report recipients and their email addresses, department scopes and schedules.

A subscription is company-wide only if it lists no departments. If none of its listed departments
exist any more, its scope is empty and it gets no report; it never falls back to company-wide.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.periods import scheduled_send_time, wall_clock
from tallyhouse.operators.access import is_disabled
from tallyhouse.operators.ordering import with_row_number
from tallyhouse.operators.scopes import with_listed_departments

COMPANY_LABEL = "All Departments"
COMPANY_REPORT_KEY = "*"


def resolve_subscription_addresses(
    subscriptions: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Resolve the effective ``email`` and ``display_name`` of each subscription.

    A linked account's address takes precedence, so address changes are picked up automatically.
    """
    account_details = accounts.selectExpr(
        "user_id", "user_name", "email AS account_email", "lockout_end"
    )
    resolved_columns = {
        "email": F.coalesce("account_email", "user_name", "email"),
        "display_name": F.coalesce("display_name", "user_name", "email"),
        "account_missing": F.isnotnull("user_id") & F.isnull("user_name"),
    }
    joined = subscriptions.join(account_details, "user_id", "left")
    return joined.withColumns(resolved_columns).drop("account_email", "user_name")


def build_recipients(
    subscriptions: DataFrame, accounts: DataFrame, departments: DataFrame, now: datetime
) -> DataFrame:
    """Add each subscription's address, scope within ``departments`` and any suppression reason.

    Subscriptions that share a ``report_key`` get the same report; it is null for an empty scope.
    """
    scoped = with_listed_departments(
        subscriptions, "subscription_id", "department_codes", departments
    )
    is_company_wide = F.array_size("department_codes") == 0
    scope_label = F.when(is_company_wide, COMPANY_LABEL).otherwise(
        _concat_department_field("department_name", ", ")
    )
    report_key = F.when(is_company_wide, COMPANY_REPORT_KEY).otherwise(
        _concat_department_field("department_code", ",")
    )
    suppression_reason = (
        F.when(F.col("account_missing"), "ACCOUNT_MISSING")
        .when(is_disabled(now), "ACCOUNT_DISABLED")
        .when(~F.col("is_active"), "PAUSED")
    )
    return resolve_subscription_addresses(scoped, accounts).withColumns(
        {
            "company_wide": is_company_wide,
            "scope_label": scope_label,
            "report_key": report_key,
            "silent_reason": suppression_reason,
        }
    )


def _concat_department_field(field: str, separator: str) -> Column:
    values = F.col(f"departments.{field}").cast("array<string>")
    return F.when(F.array_size(values) > 0, F.array_join(values, separator))


def get_active_subscriptions(
    subscriptions: DataFrame, accounts: DataFrame, departments: DataFrame, now: datetime
) -> DataFrame:
    """Return unsuppressed recipients with their active departments and this month's send time."""
    active = build_recipients(
        subscriptions.filter("is_active"),
        accounts,
        departments.filter("is_active"),
        now,
    ).filter("silent_reason IS NULL")
    slot = scheduled_send_time(now.year, now.month, "send_day", "send_hour")
    next_slot = scheduled_send_time(
        now.year + now.month // 12, now.month % 12 + 1, "send_day", "send_hour"
    )
    is_due = slot <= wall_clock(now)
    next_send_at = F.when(is_due, next_slot).otherwise(slot)
    return active.withColumns(
        {"slot": slot, "is_due": is_due, "next_send_at": next_send_at}
    )


def compute_subscription_health(
    subscriptions: DataFrame, accounts: DataFrame, departments: DataFrame, now: datetime
) -> DataFrame:
    """List all subscriptions with their scope and suppression reason, company-wide ones first."""
    health = build_recipients(subscriptions, accounts, departments, now).select(
        "subscription_id",
        "email",
        _concat_department_field("department_id", ",").alias("department_ids"),
        _concat_department_field("department_name", ", ").alias("department_names"),
        F.array_size("departments").cast("bigint").alias("department_count"),
        "silent_reason",
        F.isnull("silent_reason").alias("will_receive"),
    )
    return with_row_number(health, ["department_names", "email", "subscription_id"])


def summarize_subscription_health(health: DataFrame) -> DataFrame:
    """Count the subscriptions that receive email and those that are suppressed."""
    return health.selectExpr(
        "count_if(will_receive) AS receiving", "count_if(NOT will_receive) AS silent"
    )


def recipient_key() -> Column:
    """Return the recipient deduplication key: the user id, or else the lowercased email."""
    return F.coalesce("user_id", F.lower("email"))


def merge_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Keep each recipient's oldest subscription, with the union of all their department codes.

    The union is a set that is partially aggregated before the shuffle, so its size is bounded by
    the merged scope no matter how many subscriptions a shared mailbox has.
    """
    other_columns = [
        name for name in subscriptions.columns if name != "department_codes"
    ]
    exploded = subscriptions.select(
        *other_columns, F.posexplode_outer("department_codes").alias("index", "code")
    )
    fallback_key = F.when(recipient_key().isNull(), F.col("subscription_id"))
    merged = exploded.groupBy(recipient_key().alias("recipient_key"), fallback_key).agg(
        F.min_by(F.struct(*other_columns), "subscription_id").alias("survivor"),
        F.count_if(F.zeroifnull("index") == 0).alias("merged_count"),
        F.sort_array(F.collect_set("code")).alias("department_codes"),
    )
    return merged.select(
        "survivor.*", "department_codes", "recipient_key", "merged_count"
    )
