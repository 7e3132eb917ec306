"""Tests for report rendering, idempotent email delivery and per-recipient department scoping."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tallyhouse.jobs import reporting
from tallyhouse.jobs.administration import reset_report_cycles
from tallyhouse.jobs.closing import close_month
from tallyhouse.jobs.mailing import (
    NO_ADDRESS_ERROR,
    Dispatch,
    send_reports_now,
    send_scheduled_reports,
)
from tallyhouse.jobs.months import get_latest_valid_month
from tallyhouse.operators import months, workbooks
from tallyhouse.plans import mailing, mailing_sql
from tallyhouse.plans.defaults import MONTH_END
from tallyhouse.sources.inbox import FolderInbox
from tallyhouse.sources.warehouse import Table
from tests import support
from tests.readers import count_report_rows, read_pdf, read_workbook
from tests.support import NOW, department, department_fact, subscription, values

# Synthetic name containing every character that needs HTML escaping.
HTML_UNSAFE_NAME = "<b>R&D \"x\" 'y'</b>"


@pytest.fixture
def warehouse(spark, tmp_path):
    department_actuals = [(-99, 100), (1, 95), (2, 10)]
    reset_event = {
        "audit_id": 1,
        "action_type": "REPORT_CYCLE_RESET",
        "detail": "202608",
    }
    return support.create_warehouse(
        spark,
        tmp_path,
        departments=[
            department(-99, "ALL"),
            department(1, "LINE-A"),
            department(2, "LINE-B", department_name=HTML_UNSAFE_NAME),
        ],
        employee_facts=[support.employee_fact(202608, 1, 1)],
        department_facts=[
            department_fact(202608, 1, *pair) for pair in department_actuals
        ],
        accounts=[],
        subscriptions=[
            subscription(1),
            subscription(2, "LINE-B", display_name=HTML_UNSAFE_NAME),
            subscription(3, "LINE-A", "LINE-B", send_day=16),
            subscription(4, "GONE"),
            subscription(5, email="S1@works.example"),
        ],
        audit_log=[
            reset_event | {"entity_key": "S2@works.example", "occurred_at": NOW}
        ],
    )


def get_queued_subscription_ids(warehouse):
    return values(warehouse["outbox"], "subscription_id")


def test_scheduled_report_is_sent_once_until_cycle_is_reset(warehouse):
    first_run = send_scheduled_reports(warehouse, NOW)
    assert first_run.counts == {"sent": 2, "not_due": 1, "skipped": 2, "failed": 0}
    assert values(warehouse["delivery_log"], "status", "sent_at") == [("SENT", NOW)] * 2
    join_keys = ["mailing_id", "report_key"]
    sent_rows_df = warehouse["outbox"].join(warehouse["outbox_report_rows"], join_keys)
    visible_departments = values(sent_rows_df, "subscription_id", "department_id")
    assert visible_departments == [(1, -99), (1, 1), (1, 2), (2, 2)]

    assert send_scheduled_reports(warehouse, NOW).counts["sent"] == 0
    reset_report_cycles(warehouse)
    send_scheduled_reports(warehouse, NOW + timedelta(days=1))
    assert get_queued_subscription_ids(warehouse) == [1, 2, 2, 3]
    assert values(warehouse["delivery_log"], "delivery_id") == [1, 2, 3, 4]

    forced_run = send_scheduled_reports(
        warehouse, NOW, force=True, ignore_schedule=True
    )
    assert forced_run.counts["sent"] == 3


def test_dry_run_writes_nothing(warehouse):
    assert send_scheduled_reports(warehouse, NOW, dry_run=True).counts["sent"] == 3
    assert not any(
        warehouse.table(name).is_stored() for name in ("outbox", "delivery_log")
    )


def test_manual_send_does_not_suppress_scheduled_send(spark, warehouse):
    no_email_df = support.create_df(
        spark, "subscriptions", [subscription(6, email=None)]
    )
    warehouse.table("subscriptions").append(no_email_df)
    assert send_reports_now(warehouse, NOW, "pat").counts["failed"] == 1
    log_df = warehouse["delivery_log"]
    log_rows = values(log_df, "status", "retry_count", "trigger_type", "triggered_by")
    assert (
        log_rows
        == [("FAILED", 1, "MANUAL", "pat")] + [("SENT", 0, "MANUAL", "pat")] * 4
    )
    assert send_scheduled_reports(warehouse, NOW).counts["sent"] == 2


def test_failed_deliveries_are_retried_unless_address_is_missing(spark, warehouse):
    no_email_df = support.create_df(
        spark, "subscriptions", [subscription(6, email=None)]
    )
    warehouse.table("subscriptions").append(no_email_df)
    failing_dispatch = Dispatch(
        refusal=F.when(F.col("email").startswith("s2"), "mailbox full")
    )
    polls = [
        send_scheduled_reports(warehouse, NOW, dispatch=options)
        for options in (failing_dispatch, *[Dispatch("XLSX")] * 2)
    ]
    assert [(poll.counts["sent"], poll.counts["failed"]) for poll in polls] == [
        (1, 2),
        (1, 0),
        (0, 0),
    ]

    file_columns = ["file_format", "size_bytes"]
    emails_df = (
        warehouse["delivery_log"]
        .drop("subscription_id")
        .join(warehouse["outbox"], ["delivery_id", *file_columns])
    )
    emails_df = emails_df.join(
        warehouse["outbox_attachments"],
        ["mailing_id", "file_hash", "file_name", *file_columns],
    )
    assert values(
        emails_df,
        "subscription_id",
        "status",
        "error_message",
        "undeliverable",
        "file_name",
    ) == [
        (1, "SENT", None, None, "KPI_Report_202608.pdf"),
        (2, "FAILED", "mailbox full", "mailbox full", "KPI_Report_202608.pdf"),
        (2, "SENT", None, None, "KPI_Report_202608.xlsx"),
        (6, "FAILED", NO_ADDRESS_ERROR, NO_ADDRESS_ERROR, "KPI_Report_202608.pdf"),
    ]
    assert all(
        size == len(content)
        for size, content in values(emails_df, "size_bytes", "content")
    )


def test_poll_recounts_only_months_written_since_last_poll(
    spark, warehouse, monkeypatch
):
    counted_months = []
    original_employee_counts = months.employee_counts
    monkeypatch.setattr(
        months,
        "employee_counts",
        lambda df: counted_months.append(values(df, "month_key"))
        or original_employee_counts(df),
    )
    assert [get_latest_valid_month(warehouse) for _ in range(2)] == [202608, 202608]
    september_df = support.create_df(
        spark, "employee_facts", [support.employee_fact(202609, 1, 1)]
    )
    warehouse.table("employee_facts").append(september_df)
    assert get_latest_valid_month(warehouse) == 202609
    warehouse.table("employee_facts").clear_partition(202609)
    assert [get_latest_valid_month(warehouse) for _ in range(2)] == [202608, 202608]
    assert counted_months == [[202608], [202609], []]


@pytest.mark.parametrize(
    ("broken_write", "table", "left_as", "attempts"),
    [("upsert", "delivery_log", "PENDING", 2), ("append", "outbox", "FAILED", 4)],
)
def test_restart_does_not_duplicate_emails(
    warehouse, monkeypatch, broken_write, table, left_as, attempts
):
    original_write = getattr(Table, broken_write)

    def failing_write(target, df):
        if target.name == table:
            raise OSError("storage is down")
        return original_write(target, df)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, broken_write, failing_write)
        send_scheduled_reports(warehouse, NOW)
    assert values(warehouse["delivery_log"], "status") == [left_as] * 2

    send_scheduled_reports(warehouse, NOW)
    assert get_queued_subscription_ids(warehouse) == [1, 2]
    assert warehouse["delivery_log"].filter("status = 'SENT'").count() == 2
    assert warehouse["delivery_log"].count() == attempts


def test_close_month_is_idempotent(spark, tmp_path, warehouse):
    records = [support.feed_record("E-3", "HOURS", 1)]
    support.write_feed_file(
        tmp_path / "inbox" / "employee" / "a.json", "2026-09", records
    )
    inbox = FolderInbox(spark, str(tmp_path / "inbox"))
    for expected in (1, 0):
        load_result, send_result = close_month(warehouse, inbox, NOW)
        assert (load_result.counts["rows_written"], send_result.counts["sent"]) == (
            expected,
            expected,
        )
    assert values(warehouse["outbox"], "subscription_id", "month_key") == [(2, 202609)]


def test_cover_emails_escape_names_and_warn_only_on_red_status(warehouse):
    drafts_df = reporting.draft_cover_emails(warehouse, NOW)
    emails = {row.subscription_id: row for row in drafts_df.collect()}
    assert sorted(emails) == [1, 2, 3, 5]
    assert "2026-08" in emails[2].subject and HTML_UNSAFE_NAME in emails[2].subject
    assert (
        emails[2].body_html.count(
            "&lt;b&gt;R&amp;D &quot;x&quot; &#39;y&#39;&lt;/b&gt;"
        )
        == 2
    )
    assert "Warning" in emails[2].body_html and "Warning" not in emails[1].body_html


def test_digest_counts_match_exported_reports(spark, tables_folder):
    digest_df = mailing.report_digest(spark, str(tables_folder)).drop(
        "subject", "body_html"
    )
    support.assert_matches_sql(
        digest_df, tables_folder, mailing_sql.REPORT_DIGEST_COUNTS_SQL
    )


def test_xlsx_content_matches_report(warehouse, monkeypatch):
    attachments_df = reporting.render_documents(warehouse, NOW).filter(
        "file_format = 'XLSX'"
    )
    assert values(attachments_df, "subscription_id", "report_key", "row_count") == [
        (1, "*", 3),
        (2, "LINE-B", 1),
        (3, "LINE-A,LINE-B", 4),
        (5, "*", 3),
    ]
    company_report_df = reporting.fetch_report(warehouse, 202608, "*")
    assert [row.department_id for row in company_report_df.collect()] == [-99, 2, 1]

    document_df = warehouse["report_documents"].filter(
        "report_key = '*' AND file_format = 'XLSX'"
    )
    sheets = read_workbook(*values(document_df, "content"))
    assert list(sheets) == ["Summary", "By Department", "About"]
    expected_about = [
        "All Departments",
        "2026-08",
        "2026-09-15 12:00",
        "1",
        "1",
        "0",
        "0",
    ]
    assert [value for _, value in sheets["About"]] == expected_about
    assert [row[1:] for row in sheets["By Department"][1:]] == [
        [
            HTML_UNSAFE_NAME,
            "HOURS",
            "Hours",
            "",
            "10.0000",
            "100.0000",
            "10.0%",
            "-",
            "Below Target",
        ],
        ["Line-A", "HOURS", "Hours", "", "95.0000", "100.0000", "95.0%", "-", "Watch"],
    ]

    monkeypatch.setattr(workbooks, "_PIECES_PER_SHEET", 1)
    monkeypatch.setattr(workbooks, "_ROWS_PER_PIECE", 1)
    recipients_df = reporting.get_active_recipients(warehouse, NOW)
    rendered_df = reporting.render_files(
        company_report_df, recipients_df, 202608, NOW, [workbooks.xlsx_format()]
    )
    split_sheets = read_workbook(*values(rendered_df, "content"))
    assert list(split_sheets) == [
        "Summary",
        "By Department",
        "By Department 2",
        "About",
    ]
    assert (
        split_sheets["By Department"] + split_sheets["By Department 2"][1:]
        == sheets["By Department"]
    )


def test_pdf_content_matches_report(warehouse):
    departments = warehouse.table("departments")
    new_name = F.lit("Café :) \\ ก\n" + "x" * 200)
    departments.upsert(
        departments.read()
        .filter("department_id = 1")
        .withColumn("department_name", new_name)
    )
    reporting.render_documents(warehouse, NOW)
    document_df = warehouse["report_documents"].filter(
        "report_key = '*' AND file_format = 'PDF'"
    )
    summary, breakdown = read_pdf(*values(document_df, "content"))
    assert summary[:3] == [
        "KPI report 2026-08: Summary, page 1",
        "Scope: All Departments",
        "KPIs: 1 (On Target: 1, Watch: 0, Below Target: 0)",
    ]
    assert [re.split("  +", line.strip()) for line in breakdown[2:]] == [
        [HTML_UNSAFE_NAME, "Hours", "10.0", "100.0", "10.0%", "-", "Below Target"],
        ["Café :) \\ ?", "Hours", "95.0", "100.0", "95.0%", "-", "Watch"],
        *[["x" * 43]] * 4,
        ["x" * 28],
        ["Generated 2026-09-15 12:00"],
    ]
    assert values(document_df, "lost_characters") == [1]


def test_failed_export_preserves_published_reports(warehouse, monkeypatch):
    reporting.export_reports(warehouse, NOW)
    published_rows = values(warehouse["report_rows"])
    original_build = reporting.build_report_rows
    failing_expr = F.when(F.col("position") > 1, F.raise_error("lost task"))
    monkeypatch.setattr(
        reporting,
        "build_report_rows",
        lambda *args: original_build(*args).withColumn("actual", failing_expr),
    )
    with pytest.raises(Exception, match="lost task"):
        reporting.export_reports(warehouse, NOW)
    assert values(warehouse["report_rows"]) == published_rows


def test_rendered_reports_have_expected_recipient_and_row_counts(spark, tables_folder):
    rendered_df = mailing.render_report_documents(spark, str(tables_folder))
    for file_format in reporting.ATTACHMENT_FORMATS:
        files_df = rendered_df.filter(F.col("file_format") == file_format)
        counts_df = files_df.select("report_key", "recipient_count", "row_count")
        support.assert_matches_sql(
            counts_df, tables_folder, mailing_sql.REPORT_SIZES_SQL
        )
        for row_count, content in values(files_df, "row_count", "content"):
            assert count_report_rows(file_format, content) == row_count


def test_two_polls_log_delivery_attempts_with_rendered_file_metadata(
    spark, tables_folder
):
    attempts_df = mailing.deliver_reports(spark, str(tables_folder))
    file_columns = ["file_format", "file_name", "size_bytes"]
    support.assert_matches_sql(
        attempts_df.drop(*file_columns),
        tables_folder,
        mailing_sql.DELIVERY_ATTEMPTS_SQL,
    )
    documents_df = mailing.render_report_documents(spark, str(tables_folder), MONTH_END)
    pdfs_df = documents_df.filter("file_format = 'PDF'")
    assert attempts_df.join(
        pdfs_df, ["report_key", *file_columns], "left_anti"
    ).isEmpty()
