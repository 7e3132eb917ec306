"""Plans for subscriptions, report generation and email delivery."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.periods import wall_clock
from tallyhouse.jobs import administration, downloads, reporting
from tallyhouse.jobs import mailing as mailing_jobs
from tallyhouse.jobs.months import get_latest_valid_month
from tallyhouse.operators import mailing, subscriptions
from tallyhouse.operators.months import filter_month, get_selectable_months
from tallyhouse.plans.defaults import MONTH_END, NOW
from tallyhouse.runtime import new_shared_path
from tallyhouse.sources.snapshot import Snapshot
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def active_subscriptions(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return active recipients with their email address, department scope and send schedule."""
    return reporting.get_active_recipients(Snapshot(spark, data_dir), now).select(
        "subscription_id",
        "email",
        "display_name",
        "company_wide",
        "scope_label",
        "slot",
        "is_due",
        "next_send_at",
    )


def subscription_health(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return all subscriptions with their scope and any suppression reason, and log the totals."""
    tables = Snapshot(spark, data_dir)
    health = subscriptions.compute_subscription_health(
        tables["subscriptions"], tables["accounts"], tables["departments"], now
    )
    log.info(
        "subscriptions: %s",
        subscriptions.summarize_subscription_health(health).first().asDict(),
    )
    return health


def merge_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate subscriptions by recipient and return the merged rows."""
    warehouse = Warehouse.sandbox(Snapshot(spark, data_dir), "subscriptions")
    return administration.deduplicate_subscriptions(warehouse).select(
        "subscription_id",
        "recipient_key",
        "merged_count",
        F.array_join("department_codes", ",").alias("department_codes"),
        "is_active",
        "send_day",
        "send_hour",
    )


def unsent_reports(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Find each active recipient's valid months with no sent, non-superseded scheduled delivery."""
    tables = Snapshot(spark, data_dir)
    months = get_selectable_months(tables["employee_facts"])
    recipients = reporting.get_active_recipients(tables, now)
    return mailing.find_unsent_reports(recipients, months, tables["delivery_log"])


def export_reports(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Write the report tables for all active recipients and return their rows."""
    warehouse = Warehouse.sandbox(Snapshot(spark, data_dir))
    reporting.export_reports(warehouse, now)
    return warehouse["report_rows"].select(
        "report_key",
        "section",
        "department_id",
        "kpi_id",
        "position",
        "first_of_department",
        "actual",
        "target",
        "status_flag",
    )


def render_report_documents(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Render every report as PDF and XLSX and return the documents with their recipient counts."""
    warehouse = Warehouse.sandbox(Snapshot(spark, data_dir))
    document_key = ["month_key", "report_key", "file_format"]
    attachments = reporting.render_documents(warehouse, now)
    recipient_counts = attachments.groupBy(*document_key).agg(
        F.count("*").alias("recipient_count")
    )
    return recipient_counts.join(warehouse["report_documents"], document_key)


def publish_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Write every report as PDF, XLSX, CSV and JSON and return the file listing.

    Files are written to ``output_dir``, which defaults to a new directory in shared storage.
    """
    warehouse = Warehouse.sandbox(Snapshot(spark, data_dir))
    output_dir = output_dir or new_shared_path(spark, "reports")
    log.info("publishing to %s", output_dir)
    formats = list(map(reporting.file_format, reporting.ALL_FORMATS))
    return reporting.publish_reports(warehouse, output_dir, now, formats)


def download_dashboards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Write one file per export request, limited to the user's access scope; return the requests.

    Files are written to ``output_dir``, which defaults to a new directory in shared storage.
    """
    warehouse = Warehouse.sandbox(Snapshot(spark, data_dir))
    output_dir = output_dir or new_shared_path(spark, "downloads")
    log.info("exporting to %s", output_dir)
    downloads.export_dashboards(warehouse, warehouse["audit_log"], output_dir, now)
    return warehouse["downloads"].drop("file_path")


def report_digest(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Write each report's cover email to an outbox table and return the drafts."""
    drafts = reporting.draft_cover_emails(
        Warehouse.sandbox(Snapshot(spark, data_dir)), now
    )
    return drafts.drop("report_key", "month_key")


def _select_decisions(result: mailing_jobs.MailingResult) -> DataFrame:
    return result.plan.selectExpr(
        "subscription_id",
        "month_key",
        "email",
        "report_name",
        "total AS kpi_rows",
        "decision",
    )


def send_scheduled_reports(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Run the hourly mailing job and return the send decision for each active recipient."""
    warehouse = Warehouse.sandbox(Snapshot(spark, data_dir), "delivery_log")
    return _select_decisions(mailing_jobs.send_scheduled_reports(warehouse, now))


def send_reports_now(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    requested_by: str = "operator",
) -> DataFrame:
    """Send the latest report on demand and return the send decision for each subscription."""
    warehouse = Warehouse.sandbox(Snapshot(spark, data_dir), "delivery_log")
    return _select_decisions(
        mailing_jobs.send_reports_now(warehouse, now, requested_by)
    )


def deliver_reports(
    spark: SparkSession,
    data_dir: str,
    first_poll: datetime = NOW,
    second_poll: datetime = MONTH_END,
    unreachable_suffix: str = ".test",
) -> DataFrame:
    """Simulate an email outage across two polls.

    Addresses ending in ``unreachable_suffix`` are rejected on the first poll. Returns the logged
    delivery attempts with their attachment metadata.
    """
    warehouse = Warehouse.sandbox(Snapshot(spark, data_dir), "delivery_log")
    failure_reason = F.when(
        F.lower("email").endswith(unreachable_suffix), "the domain cannot be reached"
    )
    outage_options = mailing_jobs.Dispatch(refusal=failure_reason)
    # No facts are loaded between the polls, so both report on the same month.
    month = get_latest_valid_month(warehouse)
    mailing_jobs.send_scheduled_reports(
        warehouse, first_poll, month, dispatch=outage_options
    )
    mailing_jobs.send_scheduled_reports(warehouse, second_poll, month)
    attachments = warehouse["outbox"].select("delivery_id", "report_key", "file_name")
    return (
        filter_month(warehouse["delivery_log"], month)
        .join(attachments, "delivery_id")
        .select(
            F.when(F.col("created_at") == wall_clock(first_poll), 1)
            .otherwise(2)
            .alias("poll"),
            *("subscription_id", "month_key", "email", "report_name"),
            *("report_key", "file_format", "file_name", "size_bytes"),
            *("status", "retry_count", "sent_at"),
        )
    )
