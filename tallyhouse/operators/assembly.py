"""Assemble the chunks rendered by Spark into one file per report."""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.operators.keyed import join_aggregate
from tallyhouse.operators.reports import BY_DEPARTMENT, SUMMARY
from tallyhouse.runtime import materialize_as_table, ship_library

_FILES_SCHEMA = """month_key int, report_key string, volume bigint, row_count bigint, content binary,
    lost_characters bigint"""
_BATCH_BYTES = 4 << 20
_COVER_SECTION = "COVER"


class ReportCover(NamedTuple):
    """Report metadata: scope, generation time and the summary's traffic-light status counts."""

    month_key: int
    scope_label: str
    made_at: str
    total: int
    green: int
    yellow: int
    red: int


class SectionChunk(NamedTuple):
    """Consecutive rows of one section, rendered in the output format's markup."""

    month_key: int
    report_key: str
    volume: int
    section: str
    number: int
    rows: int
    markup: str


class RenderedDocument(NamedTuple):
    """A file's content and the number of characters that could not be rendered."""

    content: bytes
    lost_characters: int = 0


class FileFormat(NamedTuple):
    """An output format: how Spark adds ``markup`` to report rows and how chunks are written to a file.

    With ``pieces_per_volume``, a long report is split into several files, written by several tasks.
    Only the first has the cover. Set ``reuses_departments`` if a row's markup does not depend
    on its report, section or position.
    """

    name: str
    mark_up: Callable[[DataFrame], DataFrame]
    write: Callable[[ReportCover | None, Iterable[SectionChunk]], RenderedDocument]
    rows_per_piece: int = 1000
    pieces_per_volume: int | None = None
    reuses_departments: bool = False

    def render(self, report_rows: DataFrame, covers: DataFrame) -> DataFrame:
        """Render the :meth:`files` of every report in ``covers``, including reports with no rows."""
        if self.reuses_departments:
            return self.files(
                self._reused_pieces(report_rows), covers, ["start", "number"]
            )
        return self.files(self.pieces(report_rows), covers)

    def _reused_pieces(self, report_rows: DataFrame) -> DataFrame:
        """Render chunks once per department and copy them to each ``start`` position it appears at.

        All reports for a month show the same rows for a department. They differ only in ``length``,
        when a scope includes the department more than once.
        """
        rows = report_rows.withColumn(
            "department", F.struct("department_id", "department_name")
        )
        content_key = ["month_key", "department"]
        section_key = ["report_key", "section"]
        range_aggs = F.min("position").alias("start"), F.count("*").alias("length")
        occurrences = materialize_as_table(
            rows.groupBy(*content_key, *section_key).agg(*range_aggs)
        )
        deduplicated = materialize_as_table(
            occurrences.drop("start").dropDuplicates([*content_key, "length"])
        )
        chunks = self.pieces(
            rows.join(deduplicated, [*content_key, *section_key]),
            "department",
            "length",
        )
        return join_aggregate(
            occurrences, chunks.drop(*section_key), [*content_key, "length"], "inner"
        )

    def pieces(self, report_rows: DataFrame, *extra_keys: str) -> DataFrame:
        """Concatenate the markup of report rows into chunks, also grouping by ``extra_keys``.

        Chunks are built in parallel, with no shuffle if the rows are partitioned by ``report_key``.
        """
        chunk_number = F.expr(f"(position - 1) div {self.rows_per_piece}").alias(
            "number"
        )
        sorted_markup = F.sort_array(F.collect_list(F.struct("position", "markup")))[
            "markup"
        ]
        chunk_key = ["month_key", "report_key", "section", chunk_number, *extra_keys]
        grouped = self.mark_up(report_rows).groupBy(*chunk_key)
        return grouped.agg(
            F.count("*").alias("rows"), F.array_join(sorted_markup, "").alias("markup")
        )

    def files(
        self,
        chunks: DataFrame,
        covers: DataFrame,
        order_by: Sequence[str] = ("number",),
        balanced: bool = False,
    ) -> DataFrame:
        """Build one row per file, with its content, name, size and hash.

        Each file's chunks are sorted by section and ``order_by``, then streamed through ``write``.
        ``balanced`` range-partitions to keep large files in separate tasks, but reads the chunks twice.
        """
        cover_chunks = covers.selectExpr(
            *(
                "month_key",
                "report_key",
                f"'{_COVER_SECTION}' AS section",
                "0L AS number",
                "0L AS rows",
            ),
            f"to_json(struct({', '.join(ReportCover._fields)})) AS markup",
        )
        volume_sql = (
            f"number div {self.pieces_per_volume}" if self.pieces_per_volume else "0L"
        )
        file_key = ["month_key", "report_key", "volume"]
        section_order = F.array_position(
            F.lit([_COVER_SECTION, SUMMARY, BY_DEPARTMENT]), F.col("section")
        )
        all_chunks = chunks.unionByName(
            cover_chunks, allowMissingColumns=True
        ).withColumn(
            "volume", F.expr(f"if(section = '{BY_DEPARTMENT}', {volume_sql}, 0)")
        )
        partitioned = (
            all_chunks.repartitionByRange(*file_key)
            if balanced
            else all_chunks.repartition(*file_key)
        )
        ordered = partitioned.sortWithinPartitions(
            *file_key, section_order, *order_by
        ).select(*SectionChunk._fields)
        ship_library(chunks.sparkSession)
        schema = to_arrow_schema(StructType.fromDDL(_FILES_SCHEMA))
        write = self.write
        files = ordered.mapInArrow(
            lambda batches: _render_batches(write, schema, batches), _FILES_SCHEMA
        )
        suffix = F.expr("if(volume > 0, concat('_', volume + 1), '')")
        file_name = F.format_string(
            f"KPI_Report_%06d%s.{self.name.lower()}", "month_key", suffix
        )
        return files.withColumns(
            {
                "file_format": F.lit(self.name),
                "file_name": file_name,
                "size_bytes": F.length("content").cast("bigint"),
                "file_hash": F.sha2("content", 256),
            }
        )


def add_partitioned_optimizer_barrier(report_rows: DataFrame) -> DataFrame:
    """Like :func:`keyed.add_optimizer_barrier`, but preserve the partitioning by ``report_key``."""
    non_key_struct = F.struct(*report_rows.drop("report_key").columns)
    return report_rows.select("report_key", F.inline(F.array(non_key_struct)))


def _render_batches(
    write: Callable, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def track_row_counts(
        chunks: Iterable[SectionChunk], row_counts: list[int]
    ) -> Iterator[SectionChunk]:
        for chunk in chunks:
            row_counts.append(chunk.rows)
            yield chunk

    chunk_stream = (
        chunk
        for batch in batches
        for chunk in map(SectionChunk, *batch.to_pydict().values())
    )
    buffer, buffered_bytes = [], 0
    for file_key, file_chunks in groupby(chunk_stream, key=lambda chunk: chunk[:3]):
        first = next(file_chunks)
        cover = (
            ReportCover(**json.loads(first.markup))
            if first.section == _COVER_SECTION
            else None
        )
        document = write(
            cover,
            track_row_counts(
                file_chunks if cover else chain([first], file_chunks), row_counts := []
            ),
        )
        buffer.append((*file_key, sum(row_counts), *document))
        if (buffered_bytes := buffered_bytes + len(document.content)) > _BATCH_BYTES:
            yield pa.record_batch(list(map(list, zip(*buffer))), schema=schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(map(list, zip(*buffer))), schema=schema)
