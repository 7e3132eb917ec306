"""Mailing jobs that write to an outbox table for a mail relay. They do not send email directly.

Attachments and report rows are written first. Each delivery is then logged as PENDING, added to the
outbox, and logged as SENT or FAILED. The outbox write is the commit point: after an interruption, a
pending delivery with an outbox row is finalized from that row instead of being queued again. The
relay must skip rows marked ``undeliverable``.
"""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.truetype import Font
from tallyhouse.jobs.reporting import (
    get_active_recipients,
    build_report_rows,
    file_format,
    resolve_month_and_recipients,
    render_files,
    warn_on_missing_glyphs,
)
from tallyhouse.model import MANUAL, PENDING, SCHEDULED
from tallyhouse.operators import mailing, reports
from tallyhouse.operators.deliveries import create_pending_attempts, finalize_attempts
from tallyhouse.operators.months import filter_month
from tallyhouse.operators.ordering import get_next_id, with_new_ids
from tallyhouse.operators.printouts import PDF
from tallyhouse.operators.subscriptions import build_recipients
from tallyhouse.runtime import materialize
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

NO_ADDRESS_ERROR = "the recipient has no address"


@dataclass(frozen=True)
class MailingResult:
    """Each recipient's ``decision``, and how many were sent, not due, skipped or failed."""

    plan: DataFrame
    counts: dict[str, int]


@dataclass(frozen=True)
class Dispatch:
    """Configuration for email dispatch.

    Attributes:
        file_format: The attachment format, PDF or XLSX.
        refusal: An expression over ``email`` that yields an error message if the relay would
            reject the email, and null otherwise.
        font: The PDF font for characters outside the Western European character set.
    """

    file_format: str = PDF
    refusal: Column | None = None
    font: Font | None = None

    def error(self) -> Column:
        """Return the reason an email is undeliverable, or null if it can be delivered."""
        return F.when(F.isnull("email"), NO_ADDRESS_ERROR).otherwise(self.refusal)


DEFAULT_DISPATCH_OPTIONS = Dispatch()


def send_scheduled_reports(
    warehouse: Warehouse,
    now: datetime,
    month: int | None = None,
    dry_run: bool = False,
    force: bool = False,
    ignore_schedule: bool = False,
    dispatch: Dispatch = DEFAULT_DISPATCH_OPTIONS,
) -> MailingResult:
    """Queue the report for each recipient who is due, once per month. Runs hourly.

    ``month`` defaults to the latest valid month. ``force`` resends reports that were already
    delivered. ``dry_run`` writes nothing and previews every recipient's delivery, regardless of
    schedule or delivery history. Failed deliveries are retried on the next poll, except that
    recipients without an address are attempted only once per month.
    """
    recipients = get_active_recipients(warehouse, now)
    month, recipients = resolve_month_and_recipients(
        warehouse, month, recipients, dry_run
    )
    if not dry_run:
        _recover_interrupted_deliveries(warehouse, month)
    plan = mailing.plan_scheduled_mails(
        _counted(warehouse, recipients, month),
        filter_month(warehouse["delivery_log"], month),
        force=force or dry_run,
        ignore_schedule=ignore_schedule or dry_run,
    )
    plan = materialize(create_pending_attempts(plan, now, SCHEDULED))
    to_send = plan.filter(F.col("decision") == mailing.SEND)
    if not force:
        to_send = mailing.drop_unaddressable_retries(
            to_send, filter_month(warehouse["outbox"], month)
        )
    return _execute_mailing_plan(
        warehouse, plan, to_send, month, now, dispatch, dry_run
    )


def send_reports_now(
    warehouse: Warehouse,
    now: datetime,
    requested_by: str,
    month: int | None = None,
    dispatch: Dispatch = DEFAULT_DISPATCH_OPTIONS,
) -> MailingResult:
    """Queue reports for all subscriptions on demand, without affecting scheduled deliveries."""
    recipients = build_recipients(
        warehouse["subscriptions"], warehouse["accounts"], warehouse["departments"], now
    )
    month, recipients = resolve_month_and_recipients(warehouse, month, recipients)
    plan = mailing.plan_manual_mails(_counted(warehouse, recipients, month))
    plan = materialize(create_pending_attempts(plan, now, MANUAL, requested_by))
    to_send = plan.filter(F.col("decision") == mailing.SEND)
    return _execute_mailing_plan(
        warehouse, plan, to_send, month, now, dispatch, dry_run=False
    )


def _counted(
    warehouse: Warehouse, recipients: DataFrame, month: int | None
) -> DataFrame:
    flag_counts = reports.count_department_status_flags(
        warehouse["department_facts"], warehouse["kpi_definitions"]
    )
    return reports.with_status_flag_counts(recipients, flag_counts, month)


def _recover_interrupted_deliveries(warehouse: Warehouse, month: int | None) -> None:
    if "outbox" in warehouse:
        queued = filter_month(warehouse["outbox"], month)
        pending = filter_month(warehouse["delivery_log"], month).filter(
            F.col("status") == PENDING
        )
        already_queued = pending.join(
            queued.select("delivery_id", "undeliverable", "queued_at"), "delivery_id"
        )
        finalized = finalize_attempts(
            already_queued, F.col("undeliverable"), F.col("queued_at")
        )
        warehouse.table("delivery_log").upsert(finalized)


def _execute_mailing_plan(
    warehouse: Warehouse,
    plan: DataFrame,
    to_send: DataFrame,
    month: int | None,
    now: datetime,
    dispatch: Dispatch,
    dry_run: bool,
) -> MailingResult:
    attempts = to_send.withColumn("undeliverable", dispatch.error())
    if not dry_run and not attempts.isEmpty():
        attempts = _queue_deliveries(warehouse, attempts, month, now, dispatch)
    counts = mailing.count_decisions(plan, attempts).first().asDict()
    log.info("mailing for %s%s: %s", month, " (dry run)" if dry_run else "", counts)
    return MailingResult(plan, counts)


def _queue_deliveries(
    warehouse: Warehouse,
    attempts: DataFrame,
    month: int,
    generated_at: datetime,
    dispatch: Dispatch,
) -> DataFrame:
    """Log, queue and return the ``attempts`` that have a report.

    A mailing is identified by its first delivery ID. Its reports are snapshotted once per scope so
    that later loads do not change a queued email.
    """
    delivery_log = warehouse.table("delivery_log")
    created_at = F.col("created_at")
    mailing_id = get_next_id(delivery_log.read(), "delivery_id")

    def write_snapshot(table_name: str, df: DataFrame) -> DataFrame:
        warehouse.table(table_name).replace_partition(mailing_id, df)
        return warehouse.table(table_name).read_partitions([mailing_id])

    report_rows = write_snapshot(
        "outbox_report_rows", build_report_rows(warehouse, attempts, month)
    )
    formats = [file_format(dispatch.file_format, dispatch.font)]
    files = write_snapshot(
        "outbox_attachments",
        render_files(report_rows, attempts, month, generated_at, formats),
    )
    warn_on_missing_glyphs(files)
    with_attachments = attempts.join(files.drop("content"), ["month_key", "report_key"])
    pending = with_new_ids(
        with_attachments, ["subscription_id"], "delivery_id", mailing_id
    )
    delivery_log.append(pending)
    try:
        warehouse.table("outbox").append(
            reports.with_email_content(pending.withColumn("queued_at", created_at))
        )
    except Exception as error:
        delivery_log.upsert(
            finalize_attempts(pending, F.lit(type(error).__name__), created_at)
        )
        raise
    delivery_log.upsert(finalize_attempts(pending, F.col("undeliverable"), created_at))
    return pending
