"""Render reports as PDF files: the scope and totals, followed by a table in a fixed-width font.

Spark renders the table lines and wraps long names. Pagination is done in Python.
"""

import textwrap
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, chain, groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import pdf
from tallyhouse.functions.formatting import STATUS_LABELS
from tallyhouse.functions.truetype import Font
from tallyhouse.model import GREEN, RED, YELLOW
from tallyhouse.operators.assembly import (
    ReportCover,
    RenderedDocument,
    FileFormat,
    SectionChunk,
    add_partitioned_optimizer_barrier,
)
from tallyhouse.operators.dashboards import with_formatted_values
from tallyhouse.operators.reports import PRINT_COLUMNS, SUMMARY
from tallyhouse.operators.workbooks import SHEET_NAMES

PDF = "PDF"
LINES_PER_PAGE = 43

# Each column's heading and width in characters.
_NAME_COLUMNS = {
    "department_name": ("Department", 44),
    "kpi_name": ("KPI", 36),
    "unit": ("Unit", 8),
}
_VALUE_COLUMNS = {
    "actual_text": ("Actual", 17),
    "target_text": ("Target", 17),
    "achievement_text": ("Achievement", 13),
    "mom_text": ("Change", 11),
}
_LINE_CHARS = 158
_STATUS_COLOURS = {GREEN: "0 .5 0", YELLOW: ".7 .5 0", RED: ".8 0 0"}


def pdf_format(font: Font | None = None) -> FileFormat:
    """Return the PDF file format. Each section starts a new page, and output is deterministic.

    Characters outside the Western European set require a ``font``, which is embedded only in
    files that contain them. Characters missing from the font are rendered as ``?`` and counted
    in ``lost_characters``.
    """
    return FileFormat(PDF, _with_markup, partial(_write, font), reuses_departments=True)


def _with_markup(report_rows: DataFrame) -> DataFrame:
    base_cols = [
        *report_rows.drop(*PRINT_COLUMNS).columns,
        "month_key",
        *map(_replace_control_chars, _NAME_COLUMNS),
    ]
    formatted = with_formatted_values(report_rows).select(
        *base_cols, *_VALUE_COLUMNS, "status_flag", "status_text"
    )
    max_overflow = F.greatest(
        *(F.length(name) - width for name, (_, width) in _NAME_COLUMNS.items())
    )
    single_line = _render_line(list(map(F.col, _NAME_COLUMNS)), _format_values())
    # Higher-order functions do not support codegen, so only rows with a long name use one.
    markup = F.when(max_overflow < 0, single_line).otherwise(_render_wrapped_lines())
    return add_partitioned_optimizer_barrier(formatted).withColumn("markup", markup)


def _replace_control_chars(name: str) -> Column:
    return F.regexp_replace(F.coalesce(name, F.lit("")), r"\p{Cntrl}", " ").alias(name)


def _render_wrapped_lines() -> Column:
    def render_cells(cells: Column, line_index: Column) -> Column:
        names = [F.coalesce(cells[name], F.lit("")) for name in _NAME_COLUMNS]
        return _render_line(names, F.when(line_index == 0, _format_values()))

    wrapped = [
        _wrap_text(name, width - 1).alias(name)
        for name, (_, width) in _NAME_COLUMNS.items()
    ]
    return F.array_join(F.transform(F.arrays_zip(*wrapped), render_cells), "")


def _wrap_text(name: str, width: int) -> Column:
    """Wrap text into lines, preferring breaks at spaces and avoiding those before combining marks."""
    span = f".{{1,{width}}}"
    lines = F.regexp_extract_all(
        name, F.lit(rf"(?s){span}(?: |\z)|{span}(?!\p{{M}})|{span}"), 0
    )
    return F.when(F.length(name) > width, lines).otherwise(F.array(name))


def _render_line(names: Sequence[Column], values_markup: Column) -> Column:
    department, *other_cells = (
        F.concat(_escape_text(name), _padding(name, width))
        for name, (_, width) in zip(names, _NAME_COLUMNS.values(), strict=True)
    )
    style = F.when(F.col("first_of_department"), "Bold").otherwise("Plain")
    parts = ["T* /", style, " 8 Tf (", department, ") Tj /Plain 8 Tf (", *other_cells]
    return F.concat_ws("", *map(F.lit, [*parts, ") Tj", values_markup, "\n"]))


def _format_values() -> Column:
    """Render right-aligned values and the colour-coded status.

    Padding is manual because ``format_string`` re-parses its pattern for every row.
    """
    parts = [" /Plain 8 Tf ("]
    for name, (_, width) in _VALUE_COLUMNS.items():
        parts += [" ", _padding(F.col(name), width - 1), F.col(name)]
    colours = [
        F.when(F.col("status_flag") == status, rgb)
        for status, rgb in _STATUS_COLOURS.items()
    ]
    parts += [") Tj ", F.coalesce(*colours, F.lit("0 0 0")), " rg /Plain 8 Tf (  "]
    return F.concat(*map(F.lit, [*parts, F.col("status_text"), ") Tj 0 g"]))


def _padding(text: Column, width: int) -> Column:
    return F.repeat(F.lit(" "), width - F.length(text))


def _escape_text(text: Column) -> Column:
    for character in "\\()":
        text = F.replace(text, F.lit(character), F.lit(f"\\{character}"))
    return text


def _write(
    font: Font | None, cover: ReportCover, pieces: Iterable[SectionChunk]
) -> RenderedDocument:
    footer = f"BT 36 24 Td {pdf.shown(f'Generated {cover.made_at}')} ET"
    return RenderedDocument(*pdf.document(_paginate(cover, pieces), footer, font))


def _paginate(cover: ReportCover, pieces: Iterable[SectionChunk]) -> Iterator[str]:
    year, month = divmod(cover.month_key, 100)
    headings = [text.ljust(width) for text, width in _NAME_COLUMNS.values()]
    headings += [text.rjust(width) for text, width in _VALUE_COLUMNS.values()]
    table_header = f"T* {pdf.shown(''.join(headings) + '  Status', 'Bold')}"
    cover_lines = _render_cover_lines(cover)
    chunks = ((piece.section, piece.markup.split("\n")[:-1]) for piece in pieces)
    header_offset = len(cover_lines)
    for section, section_chunks in groupby(
        chain([(SUMMARY, cover_lines)], chunks), key=lambda chunk: chunk[0]
    ):
        lines = (line for _, chunk_lines in section_chunks for line in chunk_lines)
        for page_number, page in enumerate(batched(lines, LINES_PER_PAGE), 1):
            title = f"KPI report {year}-{month:02}: {SHEET_NAMES[section]}, page {page_number}"
            page_header = f"BT 11 TL 36 550 Td {pdf.shown(title, 'Bold', 12)} T*"
            yield "\n".join(
                [
                    page_header,
                    *page[:header_offset],
                    table_header,
                    *page[header_offset:],
                    "ET\n",
                ]
            )
            header_offset = max(header_offset - len(page), 0)


def _render_cover_lines(cover: ReportCover) -> list[str]:
    status_counts = zip((GREEN, YELLOW, RED), (cover.green, cover.yellow, cover.red))
    breakdown = ", ".join(
        f"{STATUS_LABELS[status]}: {count}" for status, count in status_counts
    )
    totals = (
        f"KPIs: {cover.total} ({breakdown})"
        if cover.total
        else "No figures for this month."
    )
    lines = [*textwrap.wrap(f"Scope: {cover.scope_label}", _LINE_CHARS), totals, ""]
    return [f"T* {pdf.shown(line)}" for line in lines]
