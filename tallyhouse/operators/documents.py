"""Parse JSON feed files into all-string records, so that invalid values cannot fail a load."""

import hashlib
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.functions.feed_json import (
    CHUNK_BYTES,
    FeedFileMetadata,
    scan_file_metadata,
    iter_record_batches,
)
from tallyhouse.operators.keyed import latest_per_key, join_aggregate
from tallyhouse.operators.ordering import with_running_total
from tallyhouse.runtime import ship_library, get_shuffle_partitions
from tallyhouse.sources.files import resolve_arrow_path

LOADED, SKIPPED, UNREADABLE = OUTCOMES = ("LOADED", "SKIPPED", "UNREADABLE")
NEW = "NEW"
CHANGED = "CHANGED"
UNCHANGED = "UNCHANGED"

# Metadata collected in a single scan of a file.
FILE_METADATA_COLUMNS = ["file_hash", *FeedFileMetadata._fields]

# Sort keys that determine which of two files is more recent.
FILE_NAME_ORDER = ("file_path",)
ARRIVAL_ORDER = ("modified_at", "file_path")

# Size of the Bloom filter that skips parsing of known files: 128 KB, regardless of file count.
_BLOOM_FILTER_WORDS = 1 << 14

# Multiple tasks per core keep the other cores busy while one reads a large file.
_TASKS_PER_CORE = 2


@dataclass(frozen=True)
class FeedSpec:
    """A feed definition: its inbox folder, staging table and column-to-JSON-field mapping."""

    name: str
    staging_table: str
    members: Mapping[str, str]

    @property
    def job_name(self) -> str:
        """The job name recorded in the run log for this feed's loads."""
        return f"{self.name.upper()}_FEED"

    @property
    def fact_table(self) -> str:
        """The target fact table for this feed's records."""
        return f"{self.name}_facts"


EMPLOYEE_FEED = FeedSpec(
    "employee",
    "employee_feed",
    {
        "employee_code_text": "employeeCode",
        "employee_name_text": "employeeName",
        "department_text": "department",
        "kpi_code_text": "metricCode",
        "target_text": "target",
        "actual_text": "actual",
        "status_text": "status",
        "completed_date_text": "completedDate",
    },
)
DEPARTMENT_FEED = FeedSpec(
    "department",
    "staged_department_records",
    {
        "kpi_code_text": "metricCode",
        "department_text": "department",
        "actual_text": "actual",
        "target_text": "target",
        "numerator_text": "numerator",
        "denominator_text": "denominator",
    },
)


def compare_with_index(files: DataFrame, index: DataFrame) -> DataFrame:
    """Add each file's ``state`` by comparing its path, size and modification time to ``index``.

    The ``FILE_METADATA_COLUMNS`` come from the index and are valid for unchanged files.
    """
    latest_entries = latest_per_key(index, ["file_path"], ["run_id"]).select(
        "file_path",
        F.struct("size_bytes", "modified_at").alias("seen"),
        *FILE_METADATA_COLUMNS,
    )
    state = (
        F.when(F.isnull("seen"), NEW)
        .when(F.col("seen") == F.struct("size_bytes", "modified_at"), UNCHANGED)
        .otherwise(CHANGED)
    )
    joined = files.drop("content").join(latest_entries, "file_path", "left")
    return joined.withColumn("state", state).drop("seen")


def scan_changed_files(files: DataFrame, index: DataFrame) -> DataFrame:
    """Return all files with their ``state`` and metadata, opening only new and changed ones."""
    compared = compare_with_index(files, index)
    is_unchanged = F.col("state") == UNCHANGED
    scanned = read_selected_files(
        files, compared.where(~is_unchanged).drop(*FILE_METADATA_COLUMNS), examine_files
    )
    return scanned.unionByName(compared.where(is_unchanged))


def read_selected_files(
    files: DataFrame, selected: DataFrame, read_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``read_fn`` to the ``selected`` inbox ``files`` without shuffling their content."""
    if "content" not in files.columns:
        return read_fn(
            selected.repartition(_get_read_parallelism(files.sparkSession), "file_path")
        )
    candidates = files.where(build_path_bloom_filter(selected)).select(
        "file_path", "content"
    )
    return read_fn(candidates).join(selected, "file_path")


def _get_read_parallelism(spark: SparkSession) -> int:
    """Return the number of read tasks, capped at what keeps the cores busy.

    Files are streamed in chunks, so extra tasks save no memory. Each would only add a Python call
    and another small file for every downstream step.
    """
    return min(
        get_shuffle_partitions(spark),
        _TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
    )


def build_path_bloom_filter(files: DataFrame) -> Column:
    """Build a Bloom filter on ``file_path`` that matches all ``files`` with few false positives."""
    path_hash = F.xxhash64("file_path")
    word = F.pmod(F.shiftright(path_hash, 6), F.lit(_BLOOM_FILTER_WORDS))
    bit = F.pmod(path_hash, F.lit(64))
    word_masks = files.groupBy(word).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    )
    bitmap = bytearray(8 * _BLOOM_FILTER_WORDS)
    for word_index, mask in word_masks.collect():
        bitmap[8 * word_index : 8 * word_index + 8] = mask.to_bytes(
            8, "little", signed=True
        )
    if not any(bitmap):
        return F.lit(False)
    byte = F.substring(
        F.lit(bytes(bitmap)), 8 * word + F.shiftright(bit, 3) + 1, F.lit(1)
    )
    return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), bit % 8) == 1


class _HashingReader:
    """Stream one file of a batch from its ``content`` or ``location``, hashing it while reading."""

    def __init__(self, batch: pa.RecordBatch, row: int) -> None:
        self._hash = hashlib.sha256()
        if "content" in batch.schema.names:
            self._stream = pa.BufferReader(batch["content"][row].as_buffer())
        else:
            file_system, path = resolve_arrow_path(batch["location"][row].as_py())
            self._stream = file_system.open_input_stream(path, compression=None)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._stream.close()

    def read(self, size: int) -> bytes:
        self._hash.update(data := self._stream.read(size))
        return data

    def whole_hash(self) -> str:
        while self.read(CHUNK_BYTES):
            continue
        return self._hash.hexdigest()


def examine_files(files: DataFrame) -> DataFrame:
    """Scan each file once, adding the ``FILE_METADATA_COLUMNS`` and dropping any ``content``.

    The SHA-256 hash identifies the content regardless of file name. Unreadable files have a null
    ``record_count``.
    """
    added_ddl = (
        "file_hash string, record_count bigint, records_at bigint, period string"
    )
    passthrough_cols = files.drop("content").columns

    def scan_batch(batch: pa.RecordBatch) -> Iterator[list]:
        metadata_rows = []
        for row in range(batch.num_rows):
            with _HashingReader(batch, row) as reader:
                metadata = scan_file_metadata(reader.read) or [None] * len(
                    FeedFileMetadata._fields
                )
                metadata_rows.append((reader.whole_hash(), *metadata))
        yield [*batch.select(passthrough_cols).columns, *map(list, zip(*metadata_rows))]

    return _map_files(files, passthrough_cols, added_ddl, scan_batch)


def file_records(files: DataFrame, feed: FeedSpec) -> DataFrame:
    """Parse readable files into one row per record: ``line_no``, raw values and file columns.

    Files are streamed in chunks. A file that already has its ``FILE_METADATA_COLUMNS`` is read
    only once, and raises an error if it has changed since it was scanned.
    """
    text_cols = ["month_text", *feed.members]
    json_fields = list(feed.members.values())
    passthrough_cols = files.drop("content", "location", *FILE_METADATA_COLUMNS).columns
    has_metadata = set(FILE_METADATA_COLUMNS) <= set(files.columns)

    def get_metadata(batch: pa.RecordBatch, row: int) -> FeedFileMetadata | None:
        if has_metadata:
            return FeedFileMetadata(
                *(batch[name][row].as_py() for name in FeedFileMetadata._fields)
            )
        with _HashingReader(batch, row) as reader:
            return scan_file_metadata(reader.read)

    def parse_batch(batch: pa.RecordBatch) -> Iterator[list]:
        for row in range(batch.num_rows):
            if not (metadata := get_metadata(batch, row)) or not metadata.record_count:
                continue
            with _HashingReader(batch, row) as reader:
                line_no = 1
                for values in iter_record_batches(reader.read, metadata, json_fields):
                    count = len(values[0])
                    repeated = [
                        pa.repeat(batch[name][row], count) for name in passthrough_cols
                    ]
                    yield [*repeated, pa.arange(line_no, line_no + count), *values]
                    line_no += count
                if (
                    has_metadata
                    and reader.whole_hash() != batch["file_hash"][row].as_py()
                ):
                    raise OSError(
                        f"{batch['file_path'][row]} changed while it was being loaded"
                    )

    added_ddl = ", ".join(["line_no bigint", *(f"{name} string" for name in text_cols)])
    records = _map_files(files, passthrough_cols, added_ddl, parse_batch)
    return records.withColumn("line_no", F.col("line_no").cast("int"))


def _map_files(
    files: DataFrame,
    passthrough_cols: Sequence[str],
    added_ddl: str,
    transform_batch: Callable[[pa.RecordBatch], Iterable[list]],
) -> DataFrame:
    """Map files to rows of the passthrough and added columns, coalescing small Arrow batches."""
    spark_schema = StructType(
        [*files.select(*passthrough_cols).schema, *StructType.fromDDL(added_ddl)]
    )
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in filter(len, batches):
            for columns in transform_batch(batch):
                buffer.append(pa.record_batch(columns, schema=arrow_schema))
                if (
                    buffered_bytes := buffered_bytes + buffer[-1].nbytes
                ) >= CHUNK_BYTES:
                    yield pa.concat_batches(buffer)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    ship_library(files.sparkSession)
    return files.mapInArrow(map_partition, spark_schema)


def read_distinct_file_records(files: DataFrame, feed: FeedSpec) -> DataFrame:
    """Read the records of ``files``, deduplicating files by ``content``; the first path is kept."""
    first_paths = files.groupBy(F.sha2("content", 256)).agg(
        F.min("file_path").alias("file_path")
    )
    return file_records(files.drop("size_bytes"), feed).join(
        first_paths, "file_path", "left_semi"
    )


def read_file_records(
    files: DataFrame, selected: DataFrame, feed: FeedSpec, *extra_cols: str
) -> DataFrame:
    """Read the records of the already scanned ``selected`` files, keeping their ``extra_cols``."""
    required_cols = {
        "file_path",
        "modified_at",
        "location",
        *FILE_METADATA_COLUMNS,
        *extra_cols,
    }
    projected = selected.select(
        *(name for name in selected.columns if name in required_cols)
    )
    return read_selected_files(files, projected, partial(file_records, feed=feed))


def read_numbered_records(
    files: DataFrame,
    selected: DataFrame,
    feed: FeedSpec,
    order_by: Sequence[str],
    first_id: int,
) -> DataFrame:
    """Like :func:`read_file_records`, with a sequential ``stg_id`` by ``order_by``, then by line.

    Only the files are sorted, since their record counts are already known.
    """
    totals = with_running_total(selected, order_by, F.col("record_count"), "total")
    offsets = totals.withColumn(
        "before", F.expr(f"total - record_count + {first_id - 1}L")
    )
    records = read_file_records(files, offsets, feed, "before")
    return records.withColumn("stg_id", F.expr("before + line_no"))


def classify_files(
    scanned: DataFrame, ledger: DataFrame, order_by: Sequence[str] = FILE_NAME_ORDER
) -> DataFrame:
    """Add each file's ``outcome``. Only the first file of each hash not in ``ledger`` is loaded."""
    is_readable = F.isnotnull("record_count")
    new_files = scanned.where(is_readable).join(ledger, "file_hash", "left_anti")
    first_paths = new_files.groupBy("file_hash").agg(
        F.min_by("file_path", F.struct(*order_by)).alias("first")
    )
    outcome = (
        F.when(~is_readable, UNREADABLE)
        .when(F.col("file_path") == F.col("first"), LOADED)
        .otherwise(SKIPPED)
    )
    return (
        join_aggregate(scanned, first_paths, "file_hash")
        .withColumn("outcome", outcome)
        .drop("first")
    )


def outcome_counts() -> dict[str, Column]:
    """Return aggregates that count the files per outcome and the records in loaded files."""
    outcome = F.col("outcome")
    file_counts = {
        f"files_{name.lower()}": F.count_if(outcome == name) for name in OUTCOMES
    }
    record_count = F.sum(F.when(outcome == LOADED, F.col("record_count")))
    return file_counts | {"rows_read": F.coalesce(record_count, F.lit(0))}
