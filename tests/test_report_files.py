"""Tests for report files, both published for all scopes and exported on request."""

import csv
import json
import re
import struct
from pathlib import Path

import pytest

from tallyhouse.functions import pdf, truetype
from tallyhouse.jobs import downloads, reporting
from tallyhouse.operators.extracts import csv_format
from tallyhouse.plans import mailing, mailing_sql
from tests import support
from tests.readers import count_report_rows, read_pdf, read_workbook
from tests.support import NOW, account, department, department_fact, values

THAI_NAME = "ฝ่ายผลิตชิ้นส่วน" * 4


def build_thai_font() -> truetype.Font:
    """Build a synthetic font without outlines that maps the Thai block to glyphs 1 to 127."""
    tables = {
        b"cmap": struct.pack(">2xHHHIH10xI3I", 1, 3, 10, 12, 12, 1, 0xE01, 0xE7F, 1),
        b"head": struct.pack(">18xH16x4h", 2000, 0, -400, 2000, 1600),
        b"hhea": struct.pack(">34xH", 1),
        b"hmtx": struct.pack(">H2x", 2400),
        b"glyf": b"",
    }
    directory = struct.pack(">IH6x", 0x10000, len(tables))
    body = b""
    for tag, content in tables.items():
        directory += struct.pack(
            ">4s4xII", tag, 12 + 16 * len(tables) + len(body), len(content)
        )
        body += content
    return truetype.read_font(directory + body)


@pytest.fixture
def warehouse(spark, tmp_path):
    line_departments = [
        department(1, "LINE-A", department_name=THAI_NAME),
        department(2, "LINE-B"),
    ]
    return support.create_warehouse(
        spark,
        tmp_path,
        departments=[
            department(-99, "ALL"),
            *line_departments,
            department(3, "C", department_name=' "C",\n'),
        ],
        employee_facts=[support.employee_fact(202608, 1, 1)],
        department_facts=[
            department_fact(202608, 1, department_id, 95)
            for department_id in (-99, 1, 2, 3)
        ],
        accounts=[account("ann", "LINE-A"), account("root", role_names=["Admin"])],
        subscriptions=[support.subscription(1)],
    )


def read_extract(path: Path) -> list[dict]:
    with path.open(encoding="utf-8-sig", newline="") as file:
        return json.load(file) if path.suffix == ".json" else list(csv.DictReader(file))


def test_published_files_contain_report_rows_in_print_order(spark, awkward, tmp_path):
    order_by = "report_key, section DESC, position"
    columns = "report_key, section, department_id, kpi_id, actual::DOUBLE"
    sql = (
        f"SELECT {columns} FROM ({mailing_sql.EXPORT_REPORTS_SQL}) ORDER BY {order_by}"
    )
    _, expected = support.run_sql(Path(awkward.root), sql)
    manifest_df = mailing.publish_reports(spark, awkward.root, str(tmp_path)).orderBy(
        "report_key"
    )
    rows_by_format = {"CSV": [], "JSON": []}
    for file in manifest_df.collect():
        path = tmp_path / file.file_path
        assert path.stat().st_size == file.size_bytes
        if file.file_format not in rows_by_format:
            assert (
                count_report_rows(file.file_format, path.read_bytes()) == file.row_count
            )
            continue
        for row in read_extract(path):
            actual = None if row["actual"] in ("", None) else float(row["actual"])
            ids = int(row["department_id"]), int(row["kpi_id"])
            rows_by_format[file.file_format].append(
                (file.report_key, row["section"], *ids, actual)
            )
    assert expected and rows_by_format["CSV"] == rows_by_format["JSON"] == list(
        map(pytest.approx, expected)
    )


def test_long_report_is_split_across_files_and_not_rewritten(warehouse, tmp_path):
    output_dir = tmp_path / "out"
    small_format = csv_format()._replace(rows_per_piece=1, pieces_per_volume=2)
    mtimes = []
    for _ in range(2):
        manifest_df = reporting.publish_reports(
            warehouse, str(output_dir), NOW, [small_format]
        )
        mtimes.append(
            {path: path.stat().st_mtime_ns for path in output_dir.glob("*/*/*")}
        )
    paths = [
        output_dir / path for _, path in values(manifest_df, "volume", "file_path")
    ]
    assert mtimes[0] == mtimes[1] and set(mtimes[0]) == set(paths)
    assert {
        path.name: [row["department_name"] for row in read_extract(path)]
        for path in paths
    } == {
        "KPI_Report_202608.csv": ["All", ' "C",\n', "Line-B"],
        "KPI_Report_202608_2.csv": [THAI_NAME],
    }


def test_each_export_request_writes_file_with_expected_row_count(
    spark, data_root, tmp_path
):
    data_dir = data_root / "sf0.01"
    exports_df = mailing.download_dashboards(spark, str(data_dir), str(tmp_path))
    counts_df = exports_df.drop("file_name", "size_bytes")
    support.assert_matches_sql(counts_df, data_dir, mailing_sql.DOWNLOAD_COUNTS_SQL)
    written_files = {
        (
            path.name,
            path.stat().st_size,
            count_report_rows(path.suffix[1:].upper(), path.read_bytes()),
        )
        for path in tmp_path.glob("*/*/*")
    }
    expected_df = exports_df.selectExpr(
        "file_name", "size_bytes", "summary_rows + department_rows"
    )
    assert (
        set(values(expected_df)) == written_files
        and exports_df.filter("department_rows > 0").count()
    )


def test_denied_export_falls_back_to_own_department_and_renders_thai(
    warehouse, tmp_path
):
    output_dir = str(tmp_path / "out")
    path = downloads.export_dashboard(
        warehouse,
        "ann",
        "PDF",
        output_dir,
        NOW,
        department_code="LINE-B",
        font=build_thai_font(),
    )
    [[_, scope, totals, _, first_line, second_line, _]] = read_pdf(
        Path(path).read_bytes()
    )
    assert scope == f"Scope: {THAI_NAME}" and "Watch: 1" in totals
    assert first_line.split()[0] + second_line.strip() == THAI_NAME

    path = downloads.export_dashboard(
        warehouse, "root", "XLSX", output_dir, NOW, month=202501
    )
    assert [len(rows) for rows in read_workbook(Path(path).read_bytes()).values()] == [
        1,
        7,
    ]
    assert values(
        warehouse["export_log"], "user_id", "action_type", "month_key", "row_count"
    ) == [
        ("ann", "ACCESS_DENIED", 202608, 1),
        ("ann", "EXPORT_PDF", 202608, 1),
        ("root", "EXPORT_EXCEL", 202501, 0),
    ]


def test_font_is_embedded_only_when_needed_and_scaled_to_fixed_width():
    latin_pdf, missing_glyphs = pdf.document(
        [pdf.shown("Café?")], "", build_thai_font()
    )
    assert b"FontFile2" not in latin_pdf and missing_glyphs == 0
    mixed_pdf, missing_glyphs = pdf.document(
        [""], pdf.shown("(กข) 漢"), build_thai_font()
    )
    assert read_pdf(mixed_pdf) == [["(กข) ?"]] and missing_glyphs == 1
    assert re.search(
        rb"50\.00 Tz \[<00010002> 0\].*/W\[1\[1200\] 2\[1200\]\]", mixed_pdf, re.S
    )
    with pytest.raises(ValueError, match="no TrueType font"):
        truetype.read_font(b"not a font")


def test_bmp_and_full_unicode_cmaps_agree_for_installed_font(monkeypatch):
    if not (font_paths := sorted(Path("/usr/share/fonts").rglob("DejaVuSansMono.ttf"))):
        pytest.skip("the font is not installed")
    all_glyphs = truetype.read_font(font_paths[0].read_bytes()).glyphs
    monkeypatch.setattr(truetype, "_UNICODE_MAPS", [(3, 1)])
    bmp_glyphs = truetype.read_font(font_paths[0].read_bytes()).glyphs
    assert bmp_glyphs == {
        character: glyph for character, glyph in all_glyphs.items() if character <= "￿"
    }
    assert all_glyphs["Ж"][1] == 602
