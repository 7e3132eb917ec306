"""Jobs that export monthly reports as tables, files and cover emails."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.truetype import Font
from tallyhouse.jobs.months import get_latest_valid_month
from tallyhouse.model import TableProvider
from tallyhouse.operators import reports
from tallyhouse.operators.assembly import FileFormat
from tallyhouse.operators.dashboards import compute_month_measures
from tallyhouse.operators.extracts import CSV, JSON, csv_format, json_format
from tallyhouse.operators.keyed import union_all
from tallyhouse.operators.printouts import PDF, pdf_format
from tallyhouse.operators.subscriptions import get_active_subscriptions
from tallyhouse.operators.workbooks import XLSX, xlsx_format
from tallyhouse.runtime import materialize, run_concurrently
from tallyhouse.sources.outfolder import save_files
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ATTACHMENT_FORMATS = (PDF, XLSX)
ALL_FORMATS = (*ATTACHMENT_FORMATS, CSV, JSON)


def file_format(name: str, font: Font | None = None) -> FileFormat:
    """Look up a file format by ``name``. PDF requires ``font`` for non-Western scripts."""
    formats = pdf_format(font), xlsx_format(), csv_format(), json_format()
    return {fmt.name: fmt for fmt in formats}[name]


def warn_on_missing_glyphs(files: DataFrame) -> None:
    """Log how many of the stored ``files`` render unsupported characters as question marks."""
    if num_affected := files.filter("lost_characters > 0").count():
        log.warning(
            "%d files cannot show all their characters; name a font that has them",
            num_affected,
        )


def get_active_recipients(tables: TableProvider, now: datetime) -> DataFrame:
    """Return the subscriptions that are active at ``now``."""
    return get_active_subscriptions(
        tables["subscriptions"], tables["accounts"], tables["departments"], now
    )


def resolve_month_and_recipients(
    warehouse: Warehouse,
    month: int | None,
    recipients: DataFrame,
    dry_run: bool = False,
) -> tuple[int | None, DataFrame]:
    """Return ``month`` (default: latest valid month) and ``recipients`` materialized for reuse."""
    month, recipients = run_concurrently(
        warehouse.spark,
        lambda: month or get_latest_valid_month(warehouse, remember=not dry_run),
        lambda: materialize(recipients),
    )
    return month, recipients


def build_report_rows(
    tables: TableProvider, recipients: DataFrame, month: int
) -> DataFrame:
    """Build the rows of the reports that ``recipients`` receive for ``month``."""
    measures = compute_month_measures(
        tables["department_facts"],
        tables["kpi_definitions"],
        tables["departments"],
        month,
    )
    return reports.report_rows(recipients, measures)


def export_reports(
    warehouse: Warehouse, now: datetime, month: int | None = None
) -> int | None:
    """Store a month's reports and the subscription-to-report mapping, and return the month."""
    return _export_month_reports(warehouse, now, month)[0]


def _export_month_reports(
    warehouse: Warehouse, now: datetime, month: int | None
) -> tuple[int | None, DataFrame]:
    month, recipients = resolve_month_and_recipients(
        warehouse, month, get_active_recipients(warehouse, now)
    )
    if month is not None:
        table = warehouse.table("report_rows")
        table.replace_partition(month, build_report_rows(warehouse, recipients, month))
        exported = table.read_partitions([month]).filter("position = 1")
        report_recipients = recipients.join(exported, "report_key", "left_semi")
        warehouse.table("report_recipients").replace_partition(month, report_recipients)
    return month, recipients


def render_files(
    rows: DataFrame,
    recipients: DataFrame,
    month: int,
    now: datetime,
    formats: Sequence[FileFormat],
) -> DataFrame:
    """Render one file per format for each report in the stored ``rows``."""
    covers = reports.build_recipient_covers(recipients, rows, month, now)
    return union_all([fmt.render(rows, covers) for fmt in formats])


def fetch_report(warehouse: Warehouse, month: int, report_key: str) -> DataFrame:
    """Read one exported report in print order, summary first, skipping other reports' files."""
    rows = warehouse.table("report_rows").read_partitions([month])
    summary_first = F.col("section") != reports.SUMMARY
    return rows.filter(F.col("report_key") == report_key).orderBy(
        summary_first, "position"
    )


def render_documents(
    warehouse: Warehouse,
    now: datetime,
    month: int | None = None,
    font: Font | None = None,
) -> DataFrame:
    """Export a month's reports, store each as PDF and XLSX, and return each recipient's files.

    Each file is stored once in ``report_documents``, even if several recipients share it.
    """
    (month, active_recipients), documents_table = _export_month_reports(
        warehouse, now, month
    ), warehouse.table("report_documents")
    if month is not None:
        rows = warehouse.table("report_rows").read_partitions([month])
        formats = [file_format(name, font) for name in ATTACHMENT_FORMATS]
        documents_table.replace_partition(
            month, render_files(rows, active_recipients, month, now, formats)
        )
        warn_on_missing_glyphs(documents_table.read_partitions([month]))
    recipients = warehouse.table("report_recipients").read_partitions([month])
    return recipients.join(
        documents_table.read().drop("content"), ["month_key", "report_key"]
    )


def publish_reports(
    warehouse: Warehouse,
    folder: str,
    now: datetime,
    formats: Sequence[FileFormat],
    month: int | None = None,
) -> DataFrame:
    """Export a month's reports as files to ``folder``, and return the file manifest.

    The manifest is stored in ``report_files``, and ``report_recipients`` maps reports to their
    recipients. Files from earlier runs are not removed from the folder.
    """
    (month, recipients), manifest = _export_month_reports(
        warehouse, now, month
    ), warehouse.table("report_files")
    if month is not None:
        rows = warehouse.table("report_rows").read_partitions([month])
        saved_files = save_files(
            render_files(rows, recipients, month, now, formats), folder
        )
        manifest.replace_partition(month, saved_files)
        warn_on_missing_glyphs(saved_files)
    return manifest.read_partitions([month])


def draft_cover_emails(
    warehouse: Warehouse, now: datetime, month: int | None = None
) -> DataFrame:
    """Store and return a draft cover email for every recipient with a report, due or not."""
    month, recipients = resolve_month_and_recipients(
        warehouse, month, get_active_recipients(warehouse, now)
    )
    drafts = warehouse.table("draft_outbox")
    if month is not None:
        facts = warehouse["department_facts"]
        kpis = warehouse["kpi_definitions"]
        reportable_facts = facts.join(
            warehouse["departments"], "department_id", "left_semi"
        )
        flag_counts = reports.count_department_status_flags(reportable_facts, kpis)
        report_recipients = reports.with_status_flag_counts(
            recipients, flag_counts, month
        ).filter("total > 0")
        drafts.replace_partition(month, reports.with_email_content(report_recipients))
    return drafts.read_partitions([month])
