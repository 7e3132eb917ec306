"""Render reports as XLSX workbooks (Office Open XML).

Spark generates and sorts the row XML; Python only zips it with the static package parts.
"""

import io
import re
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby
from xml.sax.saxutils import escape

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.formatting import MAX_DECIMAL_PLACES, STATUS_LABELS
from tallyhouse.functions.measures import clamp
from tallyhouse.functions.text import escape_markup
from tallyhouse.operators.assembly import (
    ReportCover,
    RenderedDocument,
    FileFormat,
    SectionChunk,
    add_partitioned_optimizer_barrier,
)
from tallyhouse.operators.dashboards import with_formatted_values
from tallyhouse.operators.reports import BY_DEPARTMENT, SUMMARY

XLSX = "XLSX"

# A sheet is limited to 1,048,576 rows: one header row plus 1,025 chunks of 1,023 rows.
_PIECES_PER_SHEET, _ROWS_PER_PIECE = 1025, 1023

SHEET_NAMES = {SUMMARY: "Summary", BY_DEPARTMENT: "By Department"}
HEADINGS = (
    "Period Department Code KPI Unit Actual Target Achievement Change Status".split()
)

_SCHEMAS = "http://schemas.openxmlformats.org"
_MAIN = f'xmlns="{_SCHEMAS}/spreadsheetml/2006/main"'
_RELATION = f"{_SCHEMAS}/officeDocument/2006/relationships"
_MEDIA = "application/vnd.openxmlformats-"
_NOT_IN_XML = r"[\x00-\x08\x0B\x0C\x0E-\x1F￾￿]"

# Cell style indexes: plain, bold, one per number of decimal places, then one per status flag.
_PLAIN, _BOLD, _FIRST_NUMBER_STYLE = 0, 1, 2
_FIRST_LIGHT_STYLE = _FIRST_NUMBER_STYLE + MAX_DECIMAL_PLACES + 1
_NUMBER_FORMATS = ["#,##0", "#,##0.0", "#,##0.00", "#,##0.000", "#,##0.0000"]
_LIGHT_COLOURS = ["FFC6EFCE", "FFFFEB9C", "FFFFC7CE"]


def xlsx_format() -> FileFormat:
    """Return the XLSX format: a sheet per section (more on overflow) and a final About sheet."""
    writer = partial(_build_workbook, _PIECES_PER_SHEET * _ROWS_PER_PIECE)
    return FileFormat(XLSX, _add_row_xml, writer, _ROWS_PER_PIECE)


def _add_row_xml(report_rows: DataFrame) -> DataFrame:
    # The optimizer barrier splits the generated code into methods small enough for the JVM to
    # compile.
    formatted = add_partitioned_optimizer_barrier(
        with_formatted_values(report_rows).drop("actual_text", "target_text")
    )
    return formatted.withColumn("markup", _kpi_row_xml())


def _text_cell(markup: Column | str, style: Column | None = None) -> Column:
    open_tag = (
        ['<c t="inlineStr"'] if style is None else ['<c t="inlineStr" s="', style, '"']
    )
    parts = [*open_tag, '><is><t xml:space="preserve">']
    return F.concat_ws("", *map(F.lit, parts), markup, F.lit("</t></is></c>"))


def _escape_xml(name: str) -> Column:
    """Escape a column of user input, replacing characters that are invalid in XML with spaces."""
    return escape_markup(F.regexp_replace(name, _NOT_IN_XML, " "))


def _number_cell(value: str) -> Column:
    style = clamp("decimal_places", 0, MAX_DECIMAL_PLACES) + _FIRST_NUMBER_STYLE
    cell = F.concat(F.lit('<c s="'), style, F.lit('"><v>'), value, F.lit("</v></c>"))
    return F.coalesce(cell, F.lit("<c/>"))


def _kpi_row_xml() -> Column:
    status_pos = F.array_position(F.lit(list(STATUS_LABELS)), F.col("status_flag"))
    status_style = F.when(
        status_pos > 0, status_pos - 1 + _FIRST_LIGHT_STYLE
    ).otherwise(_PLAIN)
    department_style = F.when(F.col("first_of_department"), _BOLD).otherwise(_PLAIN)
    return F.concat(
        F.lit("<row>"),
        _text_cell("month_text"),
        _text_cell(_escape_xml("department_name"), department_style),
        *[_text_cell(_escape_xml(name)) for name in ("kpi_code", "kpi_name", "unit")],
        _number_cell("actual"),
        _number_cell("target"),
        _text_cell("achievement_text"),
        _text_cell("mom_text"),
        _text_cell("status_text", status_style),
        F.lit("</row>"),
    )


def _split_into_sheets(
    rows_per_sheet: int, pieces: Iterable[SectionChunk]
) -> Iterator[tuple[str, int, str]]:
    """Yield ``(section, sheet index, markup)``, splitting chunks that overflow a sheet by row."""
    for section, section_chunks in groupby(pieces, key=lambda chunk: chunk.section):
        rows_written = 0
        for chunk in section_chunks:
            if rows_written % rows_per_sheet + chunk.rows <= rows_per_sheet:
                yield section, rows_written // rows_per_sheet, chunk.markup
            else:
                for row_idx, row in enumerate(
                    re.findall("(?s)<row>.*?</row>", chunk.markup), rows_written
                ):
                    yield section, row_idx // rows_per_sheet, row
            rows_written += chunk.rows


def _build_workbook(
    rows_per_sheet: int, cover: ReportCover, pieces: Iterable[SectionChunk]
) -> RenderedDocument:
    """Build the XLSX archive. ZIP entries use a fixed timestamp, so output is byte-reproducible."""
    header_cells = "".join(
        f'<c t="inlineStr" s="{_BOLD}"><is><t>{text}</t></is></c>' for text in HEADINGS
    )
    col_widths = (
        f'<cols><col min="1" max="{len(HEADINGS)}" width="20" customWidth="1"/></cols>'
    )
    # Prepend an empty chunk so that a report with no rows still gets a summary sheet.
    pieces = chain([SectionChunk(cover.month_key, "", 0, SUMMARY, 0, 0, "")], pieces)
    sheets = groupby(
        _split_into_sheets(rows_per_sheet, pieces), key=lambda part: part[:2]
    )
    buffer, sheet_names = io.BytesIO(), []
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for (section, sheet_idx), sheet_parts in sheets:
            sheet_names.append(
                SHEET_NAMES[section] + (f" {sheet_idx + 1}" if sheet_idx else "")
            )
            with archive.open(
                f"xl/worksheets/sheet{len(sheet_names)}.xml", "w"
            ) as sheet:
                sheet.write(
                    f"<worksheet {_MAIN}>{col_widths}<sheetData><row>{header_cells}</row>".encode()
                )
                sheet.writelines(markup.encode() for _, _, markup in sheet_parts)
                sheet.write(b"</sheetData></worksheet>")
        sheet_names.append("About")
        archive.writestr(
            zipfile.ZipInfo(f"xl/worksheets/sheet{len(sheet_names)}.xml"),
            _about_sheet_xml(cover),
        )
        for name, xml in _build_package_parts(sheet_names).items():
            archive.writestr(zipfile.ZipInfo(name), xml, zipfile.ZIP_DEFLATED)
    return RenderedDocument(buffer.getvalue())


def _about_sheet_xml(cover: ReportCover) -> str:
    def render_cell(value: str | int) -> str:
        if isinstance(value, int):
            return f"<c><v>{value}</v></c>"
        return f'<c t="inlineStr"><is><t>{escape(re.sub(_NOT_IN_XML, " ", value))}</t></is></c>'

    period = "{}-{:02}".format(*divmod(cover.month_key, 100))
    metadata = {
        "Scope": cover.scope_label,
        "Period": period,
        "Generated": cover.made_at,
    }
    counts = cover.total, cover.green, cover.yellow, cover.red
    metadata |= zip(["KPIs", *STATUS_LABELS.values()], counts, strict=True)
    rows = "".join(
        f"<row>{render_cell(name)}{render_cell(value)}</row>"
        for name, value in metadata.items()
    )
    return f"<worksheet {_MAIN}><sheetData>{rows}</sheetData></worksheet>"


def _build_package_parts(sheet_names: Sequence[str]) -> dict[str, str]:
    """Return the XML of every package part except the worksheets, keyed by archive path."""
    sheet_numbers = range(1, len(sheet_names) + 1)
    workbook_parts = [("worksheet", f"worksheets/sheet{n}.xml") for n in sheet_numbers]
    workbook_parts.append(("styles", "styles.xml"))
    overrides = "".join(
        f'<Override PartName="/xl/{path}" '
        f'ContentType="{_MEDIA}officedocument.spreadsheetml.{kind}+xml"/>'
        for kind, path in [("sheet.main", "workbook.xml"), *workbook_parts]
    )
    sheets = "".join(
        f'<sheet name="{name}" sheetId="{n}" r:id="rId{n}"/>'
        for n, name in enumerate(sheet_names, 1)
    )
    return {
        "[Content_Types].xml": (
            f'<Types xmlns="{_SCHEMAS}/package/2006/content-types"><Default Extension="rels" '
            f'ContentType="{_MEDIA}package.relationships+xml"/>{overrides}</Types>'
        ),
        "_rels/.rels": _relationships_xml([("officeDocument", "xl/workbook.xml")]),
        "xl/workbook.xml": (
            f'<workbook {_MAIN} xmlns:r="{_RELATION}"><sheets>{sheets}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _relationships_xml(workbook_parts),
        "xl/styles.xml": _styles_xml(),
    }


def _relationships_xml(targets: Sequence[tuple[str, str]]) -> str:
    relationships = "".join(
        f'<Relationship Id="rId{n}" Type="{_RELATION}/{kind}" Target="{path}"/>'
        for n, (kind, path) in enumerate(targets, 1)
    )
    return f'<Relationships xmlns="{_SCHEMAS}/package/2006/relationships">{relationships}</Relationships>'


def _styles_xml() -> str:
    # XLSX reserves number format IDs below 164 and the first two fills.
    formats = dict(enumerate(_NUMBER_FORMATS, 164))
    colours = dict(enumerate(_LIGHT_COLOURS, 2))
    fill_template = '<fill><patternFill patternType="{}">{}</patternFill></fill>'
    solid_fills = [
        fill_template.format("solid", f'<fgColor rgb="{colour}"/>')
        for colour in colours.values()
    ]
    sections = {
        "numFmts": [
            f'<numFmt numFmtId="{n}" formatCode="{code}"/>'
            for n, code in formats.items()
        ],
        "fonts": ['<font><sz val="11"/></font>', '<font><b/><sz val="11"/></font>'],
        "fills": [
            fill_template.format("none", ""),
            fill_template.format("gray125", ""),
            *solid_fills,
        ],
        "borders": ["<border/>"],
        "cellStyleXfs": ["<xf/>"],
        "cellXfs": [
            "<xf/>",
            '<xf fontId="1" applyFont="1"/>',
            *[f'<xf numFmtId="{n}" applyNumberFormat="1"/>' for n in formats],
            *[f'<xf fillId="{n}" applyFill="1"/>' for n in colours],
        ],
    }
    body = "".join(
        f"<{tag}>{''.join(items)}</{tag}>" for tag, items in sections.items()
    )
    return f"<styleSheet {_MAIN}>{body}</styleSheet>"
