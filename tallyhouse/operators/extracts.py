"""Export reports as CSV and JSON in print order, splitting long reports across multiple files."""

import codecs
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.assembly import (
    ReportCover,
    RenderedDocument,
    FileFormat,
    SectionChunk,
)

CSV, JSON = "CSV", "JSON"

EXTRACT_COLUMNS = """month_key section position department_id department_name kpi_id kpi_code kpi_name unit
    actual target previous_value status_flag""".split()

# 500,000 rows per file: small enough to open in a spreadsheet and to fit in a task's memory.
_CHUNKS_PER_FILE = 500

# Escape quotes by doubling them and preserve whitespace, per RFC 4180.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def csv_format() -> FileFormat:
    """Return the CSV format: UTF-8 with a BOM, so spreadsheets decode non-ASCII text correctly."""

    def serialize_rows(df: DataFrame) -> DataFrame:
        line = F.concat(
            F.to_csv(F.struct(*EXTRACT_COLUMNS), _CSV_OPTIONS), F.lit("\r\n")
        )
        return df.withColumn("markup", line)

    def render_document(
        _cover: ReportCover | None, chunks: Iterable[SectionChunk]
    ) -> RenderedDocument:
        return RenderedDocument(
            codecs.BOM_UTF8
            + f"{','.join(EXTRACT_COLUMNS)}\r\n".encode()
            + _concat_chunks(chunks)
        )

    return FileFormat(
        CSV, serialize_rows, render_document, pieces_per_volume=_CHUNKS_PER_FILE
    )


def json_format() -> FileFormat:
    """Return the JSON format: an array with one object per line."""

    def serialize_rows(df: DataFrame) -> DataFrame:
        row_json = F.to_json(F.struct(*EXTRACT_COLUMNS), {"ignoreNullFields": "false"})
        return df.withColumn("markup", F.concat(row_json, F.lit(",\n")))

    def render_document(
        _cover: ReportCover | None, chunks: Iterable[SectionChunk]
    ) -> RenderedDocument:
        return RenderedDocument(
            b"[\n%b\n]\n" % _concat_chunks(chunks).removesuffix(b",\n")
        )

    return FileFormat(
        JSON, serialize_rows, render_document, pieces_per_volume=_CHUNKS_PER_FILE
    )


def _concat_chunks(chunks: Iterable[SectionChunk]) -> bytes:
    return b"".join(chunk.markup.encode() for chunk in chunks)
