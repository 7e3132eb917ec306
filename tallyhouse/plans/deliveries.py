"""Plans that query the delivery log or apply corrections to a sandbox copy of it."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import administration
from tallyhouse.model import FAILED, SCHEDULED
from tallyhouse.operators import deliveries
from tallyhouse.operators.keyed import with_match_flag
from tallyhouse.operators.subscriptions import resolve_subscription_addresses
from tallyhouse.plans.defaults import NOW
from tallyhouse.sources.snapshot import Snapshot
from tallyhouse.sources.warehouse import Warehouse


def _resolve_subscription_recipients(tables: Snapshot) -> DataFrame:
    return resolve_subscription_addresses(tables["subscriptions"], tables["accounts"])


def delivery_detail(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the admin view of the delivery log, with flags for stuck and resettable rows."""
    tables = Snapshot(spark, data_dir)
    return deliveries.build_delivery_detail(
        tables["delivery_log"],
        _resolve_subscription_recipients(tables),
        tables["departments"],
        now,
    )


def delivery_search(
    spark: SparkSession,
    data_dir: str,
    month: int | None = None,
    status: str | None = FAILED,
    trigger_type: str | None = SCHEDULED,
    limit: int = deliveries.DEFAULT_LIMIT,
) -> DataFrame:
    """Return the latest deliveries to department report recipients (default: failed, scheduled)."""
    tables = Snapshot(spark, data_dir)
    allowed_recipients = _resolve_subscription_recipients(tables).filter(
        "array_size(department_codes) > 0"
    )
    return deliveries.search_deliveries(
        tables["delivery_log"], month, status, trigger_type, allowed_recipients, limit
    ).select(
        "delivery_id", "position", "month_key", "email", "error_message", "created_at"
    )


def delivery_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each month's delivery attempts by status and by trigger type."""
    return deliveries.compute_delivery_stats(
        Snapshot(spark, data_dir)["delivery_log"], "month_key"
    )


def delivery_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each subscription's recent attempts and last successful delivery."""
    tables = Snapshot(spark, data_dir)
    return deliveries.summarize_delivery_history(
        tables["delivery_log"], _resolve_subscription_recipients(tables)
    )


def backfill_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill trigger type, scope label and subscription on legacy rows; return the full log."""
    warehouse = Warehouse.sandbox(Snapshot(spark, data_dir), "delivery_log")
    updated_rows = administration.backfill_deliveries(warehouse)
    delivery_log = with_match_flag(
        warehouse["delivery_log"], updated_rows, ["delivery_id"], "changed"
    )
    return delivery_log.select(
        "delivery_id", "subscription_id", "trigger_type", "scope_label", "changed"
    )


def reset_report_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply requests to resend a month's reports and return each row's reset metadata."""
    warehouse = Warehouse.sandbox(Snapshot(spark, data_dir), "delivery_log")
    updated_rows = administration.reset_report_cycles(warehouse)
    delivery_log = with_match_flag(
        warehouse["delivery_log"], updated_rows, ["delivery_id"], "reset_now"
    )
    return delivery_log.select(
        "delivery_id", "superseded_at", "superseded_by", "reset_now"
    )
