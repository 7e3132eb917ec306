"""Tests that mailing jobs avoid redundant computation without changing their PDF output."""

from pyspark.sql import functions as F

from tallyhouse.functions import pdf
from tallyhouse.jobs import reporting
from tallyhouse.operators import months
from tallyhouse.operators.printouts import pdf_format
from tallyhouse.plans import mailing
from tallyhouse.runtime import materialize_as_table
from tests import support
from tests.support import NOW, department, department_fact, subscription, values


def test_department_markup_is_reused_across_reports(spark, tmp_path, spread_out):
    # Synthetic edge-case names. The last department has a duplicate row.
    names = {-99: "All", 1: "Press (old) \\ " * 5, 2: None, 3: "Café\tก"}
    facts = [
        department_fact(202608, kpi, n, 10**13 + n) for n in names for kpi in (1, 2)
    ]
    departments = [
        department(n, f"D{n}", department_name=name) for n, name in names.items()
    ]
    scopes = [[], ["D1"], ["D1", "D2"], ["D1", "D2", "D3"]]
    tables = support.SAMPLE_COMPANY_TABLES | {
        "departments": [*departments, departments[-1]],
        "department_facts": [*facts, department_fact(202608, 3, 2, None)],
        "subscriptions": [subscription(n, *codes) for n, codes in enumerate(scopes)],
        "accounts": [],
    }
    snapshot = support.create_snapshot(spark, tmp_path, tables)
    recipients_df = materialize_as_table(reporting.get_active_recipients(snapshot, NOW))
    report_df = materialize_as_table(
        reporting.build_report_rows(snapshot, recipients_df, 202608)
    )
    rendered_department_ids = []

    def spy_mark_up(df):
        rendered_department_ids.extend(values(df, "department_id"))
        return pdf_format().mark_up(df)

    def render_file_metadata(file_format):
        rendered_df = reporting.render_files(
            report_df, recipients_df, 202608, NOW, [file_format]
        )
        return values(rendered_df, "report_key", "row_count", "file_hash")

    files_with_reuse = render_file_metadata(pdf_format()._replace(mark_up=spy_mark_up))
    assert [rendered_department_ids.count(n) for n in (-99, 1, 2)] == [2, 2, 3]
    assert len(files_with_reuse) == 4 and files_with_reuse == render_file_metadata(
        pdf_format()._replace(reuses_departments=False)
    )

    first_row_df = report_df.filter("report_key = 'D1' AND position = 1")
    renamed_df = first_row_df.withColumn("department_name", F.lit("(\\\n"))
    [line] = values(pdf_format().mark_up(renamed_df), "markup")
    assert line == (
        f"T* /Bold 8 Tf (\\(\\\\{'':42}) Tj /Plain 8 Tf ({'Hours':44}) Tj /Plain 8 Tf ("
        f" 10,000,000,000,001.0{'100.0':>17} 10,000,000,000,001.0%{'-':>11}) Tj"
        " 0 .5 0 rg /Plain 8 Tf (  On Target) Tj 0 g\n"
    )


def test_only_non_ascii_text_is_rendered_per_character(monkeypatch):
    groupby_inputs, original_groupby = [], pdf.groupby
    monkeypatch.setattr(
        pdf,
        "groupby",
        lambda text, key: groupby_inputs.append(text) or original_groupby(text, key),
    )
    page = " ".join(map(pdf.shown, ["plain (text)", "éก"]))
    assert pdf.document([page], "", None)[1] == 1
    assert groupby_inputs == [["é", "?"]]


def test_two_polls_compute_employee_counts_once(spark, monkeypatch, tmp_path):
    tables = support.SAMPLE_COMPANY_TABLES | {
        "employee_facts": [support.employee_fact(202608, 1, 1)]
    }
    empty_tables = dict.fromkeys(
        ["accounts", "subscriptions", "delivery_log", "department_facts"], []
    )
    root = support.create_snapshot(spark, tmp_path, tables | empty_tables).root
    calls = []
    original_employee_counts = months.employee_counts
    monkeypatch.setattr(
        months,
        "employee_counts",
        lambda df: calls.append(1) or original_employee_counts(df),
    )
    assert mailing.deliver_reports(spark, root).isEmpty()
    assert len(calls) == 1
