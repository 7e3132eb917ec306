"""Plan which report emails to send, for all recipients in one batch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.model import MANUAL_PREFIX, SCHEDULED_PREFIX
from tallyhouse.operators.deliveries import COMPANY_SCOPE, is_delivered
from tallyhouse.operators.keyed import anti_join, join_aggregate
from tallyhouse.runtime import materialize

SEND = "SEND"
NOT_DUE = "NOT_DUE"
ALREADY_SENT = "ALREADY_SENT"
NO_DATA = "NO_DATA"

# Deduplication key for emails: month, report name and address, compared case-insensitively.
_MAIL_KEY = ["month_key", "mail_name", "mail_address"]


def _report_name(prefix: str) -> Column:
    scope = F.when(F.col("company_wide"), COMPANY_SCOPE).otherwise(F.col("scope_label"))
    return F.concat(F.lit(prefix), scope)


def _with_mail_key(mails: DataFrame) -> DataFrame:
    return mails.selectExpr(
        "*", "lower(report_name) AS mail_name", "lower(email) AS mail_address"
    )


def _with_attempts(mails: DataFrame, delivery_log: DataFrame) -> DataFrame:
    """Add each scheduled email's report name, logged ``attempts`` and ``delivered`` flag."""
    attempt_stats = (
        _with_mail_key(delivery_log)
        .groupBy(*_MAIL_KEY)
        .agg(
            F.count("*").alias("attempts"), F.bool_or(is_delivered()).alias("delivered")
        )
    )
    keyed_mails = _with_mail_key(
        mails.withColumn("report_name", _report_name(SCHEDULED_PREFIX))
    )
    return join_aggregate(keyed_mails, attempt_stats, _MAIL_KEY).fillna(
        {"attempts": 0, "delivered": False}
    )


def plan_scheduled_mails(
    recipients: DataFrame,
    delivery_log: DataFrame,
    force: bool = False,
    ignore_schedule: bool = False,
) -> DataFrame:
    """Add a scheduled-email ``decision`` to active ``recipients`` with their status flag counts.

    ``force`` resends emails that were already delivered. Subscriptions that resolve to the same
    email are deduplicated, and only the oldest one sends it.
    """
    decision = (
        F.when(~F.col("is_due") & F.lit(not ignore_schedule), NOT_DUE)
        .when(F.col("delivered") & F.lit(not force), ALREADY_SENT)
        .when(F.col("total") == 0, NO_DATA)
        .otherwise(SEND)
    )
    planned = materialize(
        _with_attempts(recipients, delivery_log).withColumn("decision", decision)
    )
    should_send = F.col("decision") == SEND
    senders = (
        planned.filter(should_send)
        .groupBy(*_MAIL_KEY)
        .agg(F.min("subscription_id").alias("sender"))
    )
    is_duplicate = should_send & (F.col("subscription_id") != F.col("sender"))
    final_decision = F.when(is_duplicate, ALREADY_SENT).otherwise(F.col("decision"))
    return (
        join_aggregate(planned, senders, _MAIL_KEY)
        .withColumn("decision", final_decision)
        .drop("sender")
    )


def plan_manual_mails(recipients: DataFrame) -> DataFrame:
    """Add a manual-email ``decision`` to each recipient. A pause does not block manual emails."""
    reason = F.col("silent_reason")
    decision = (
        F.when(reason != "PAUSED", reason)
        .when(F.col("total") == 0, NO_DATA)
        .otherwise(SEND)
    )
    return recipients.withColumns(
        {"report_name": _report_name(MANUAL_PREFIX), "decision": decision}
    )


def find_unsent_reports(
    active_recipients: DataFrame, months: Sequence[int], delivery_log: DataFrame
) -> DataFrame:
    """Return the backlog: one row per active recipient and month with no successful delivery."""
    expected = active_recipients.filter("scope_label IS NOT NULL").withColumn(
        "month_key", F.explode(F.lit(list(months)).cast("array<int>"))
    )
    deliveries = delivery_log.filter(F.col("month_key").isin(list(months)))
    backlog = _with_attempts(expected, deliveries).filter("NOT delivered")
    return backlog.select("subscription_id", "month_key", "report_name", "attempts")


def drop_unaddressable_retries(mails: DataFrame, outbox: DataFrame) -> DataFrame:
    """Drop the ``mails`` that still have no address after a scheduled attempt without one."""
    unaddressed_attempts = outbox.filter(
        F.isnull("email") & F.col("report_name").startswith(SCHEDULED_PREFIX)
    )
    return anti_join(
        mails, unaddressed_attempts, ["subscription_id", "month_key", "email"]
    )


def count_decisions(plan: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return one row with the counts of sent, not due, skipped and failed emails in ``plan``."""
    failed = F.isnotnull("undeliverable").alias("failed")
    combined = plan.select("decision").unionByName(
        attempts.select(failed), allowMissingColumns=True
    )
    return combined.agg(
        F.count_if(~F.col("failed")).alias("sent"),
        F.count_if(F.col("decision") == NOT_DUE).alias("not_due"),
        (F.count_if(F.col("decision") != NOT_DUE) - F.count("failed")).alias("skipped"),
        F.count_if("failed").alias("failed"),
    )
