"""Tests for dashboard export shuffles and the completeness and row order of exported files."""

import re
from pathlib import Path

import pytest

from tallyhouse.jobs.downloads import export_dashboard
from tallyhouse.operators import downloads, workbooks
from tallyhouse.runtime import materialize_as_table
from tallyhouse.sources import outfolder
from tests import support
from tests.readers import count_report_rows, read_workbook
from tests.support import NOW, department, department_fact, values


@pytest.fixture
def warehouse(spark, tmp_path):
    """Warehouse with duplicate and null department names, an inactive department and a duplicate fact."""
    names = {-99: "All", 1: "Press", 2: "Paint", 3: "Paint", 4: None}
    departments = [
        department(n, f"D{n}", department_name=name) for n, name in names.items()
    ]
    facts = [
        department_fact(202608, kpi, n, 10 * n + kpi)
        for n in [*names, 5]
        for kpi in (2, 1)
    ]
    return support.create_warehouse(
        spark,
        tmp_path,
        departments=[*departments, department(5, "OLD", is_active=False)],
        employee_facts=[support.employee_fact(202608, 1, 1)],
        department_facts=[*facts, facts[2], department_fact(202608, 1, None, 7)],
        accounts=[support.account("root", role_names=["Admin"])],
    )


@pytest.mark.parametrize("file_format", ["PDF", "XLSX"])
def test_export_shuffles_report_rows_only_to_assemble_file(
    warehouse, tmp_path, capsys, monkeypatch, spread_out, file_format
):
    def explain_and_materialize(df):
        df.explain("formatted")
        return materialize_as_table(df)

    for module in (downloads, outfolder):
        monkeypatch.setattr(module, "materialize_as_table", explain_and_materialize)
    path = export_dashboard(warehouse, "root", file_format, str(tmp_path / "out"), NOW)
    exchanges = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert exchanges and "previous_value" not in "".join(exchanges)
    assert not [
        columns for columns in exchanges if "buf#" in columns and "section" in columns
    ]
    assert count_report_rows(file_format, Path(path).read_bytes()) == 2 + 9


def test_breakdown_preserves_order_when_department_spans_sheets(
    warehouse, tmp_path, monkeypatch, spread_out
):
    monkeypatch.setattr(workbooks, "_PIECES_PER_SHEET", 1)
    monkeypatch.setattr(workbooks, "_ROWS_PER_PIECE", 5)
    output_dir = str(tmp_path / "out")
    path = export_dashboard(
        warehouse, "root", "XLSX", output_dir, NOW, department_code="D3"
    )
    *sheets, _ = read_workbook(Path(path).read_bytes()).values()
    actuals = [[float(row[5]) for row in rows[1:]] for rows in sheets]
    assert actuals == [[31, 32], [41, 42, 21, 22, 31], [32, 11, 12, 12]]
    assert values(warehouse["downloads"], "summary_rows", "department_rows") == [(2, 9)]
