"""Landing zones for incoming feed files.

An inbox returns one row per JSON file, with ``file_path`` relative to the inbox root,
``modified_at`` in UTC and ``size_bytes``. Each row also has either a ``location`` from which an
executor can stream the file, or the raw bytes in ``content``.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tallyhouse.sources.files import exists, qualify_path
from tallyhouse.sources.snapshot import stream_options
from tallyhouse.sources.walk import walk


class FileStream(NamedTuple):
    """A streaming source and the function that converts its micro-batches to inbox rows.

    ``left_out`` lists the files that exist at startup but that the source never emits.
    """

    source: DataFrame
    files_of: Callable[[DataFrame], DataFrame]
    left_out: DataFrame | None = None


@dataclass(frozen=True, kw_only=True)
class Inbox(ABC):
    """Base class for feed file sources. Subclass it to load from another kind of storage."""

    since: datetime | None = None
    before: datetime | None = None

    def modified(
        self, since: datetime | None = None, before: datetime | None = None
    ) -> Self:
        """Return a copy of this inbox limited to files modified within a UTC time range.

        ``since`` prevents a new warehouse from loading years of old files, and ``before`` defers
        files that may still be uploading to the next poll.
        """
        return replace(self, since=since, before=before)

    @abstractmethod
    def files(self, folder: str = "", month: int | None = None) -> DataFrame:
        """List the files under ``folder``, optionally only those with ``month`` in their name."""

    @abstractmethod
    def stream(self, folder: str, files_per_batch: int | None = None) -> FileStream:
        """Stream the files under ``folder`` as they arrive."""

    def _in_span(
        self, df: DataFrame, time_col: str, to_literal: Callable[[datetime], Column]
    ) -> DataFrame:
        if self.since is not None:
            df = df.filter(F.col(time_col) >= to_literal(self.since))
        if self.before is not None:
            df = df.filter(F.col(time_col) < to_literal(self.before))
        return df


@dataclass(frozen=True)
class FolderInbox(Inbox):
    """A landing folder that source systems write their files to, with one subfolder per feed.

    Names that start with ``_`` or ``.`` are ignored, so senders can use them while uploading.
    Executors list the folder and stream its files with PyArrow. Set ``through_hadoop`` for a file
    system that only Hadoop supports. Spark then lists the folder on the driver, skips zero-byte
    files, and reads every file in full on each poll that finds a new one.
    """

    spark: SparkSession
    root: str
    through_hadoop: bool = False

    def files(self, folder: str = "", month: int | None = None) -> DataFrame:
        """List the files under ``folder`` without opening them."""
        pattern = "*.json" if month is None else f"*{month}*.json"
        if self.through_hadoop:
            return self._as_files(self._scan(self.spark.read, folder, pattern))
        return self._as_files(walk(self.spark, self._existing(folder), pattern))

    def stream(self, folder: str, files_per_batch: int | None = None) -> FileStream:
        """Stream the files under ``folder``, oldest first. A path is read once, even if it changes.

        ``files_per_batch`` can split the backlog between files with the same modification time.
        The other backlog files with that timestamp are added to such a batch, so that tie-breaking
        between two simultaneous copies does not depend on the batch boundary.
        """
        backlog_df = self._scan(self.spark.read, folder) if files_per_batch else None

        def get_batch_files(batch_df: DataFrame) -> DataFrame:
            if backlog_df is not None:
                max_mtime = F.unix_micros(F.max("modificationTime"))
                max_micros, paths = batch_df.agg(
                    max_mtime, F.collect_list("path")
                ).first()
                is_tied = F.col("modificationTime") == F.timestamp_micros(
                    F.lit(max_micros or 0)
                )
                batch_df = batch_df.unionByName(
                    backlog_df.filter(is_tied & ~F.col("path").isin(paths))
                )
            return self._as_files(batch_df)

        reader = self.spark.readStream.options(**stream_options(files_per_batch))
        empty_files_df = (
            None if self.through_hadoop else self.files(folder).filter("size_bytes = 0")
        )
        return FileStream(self._scan(reader, folder), get_batch_files, empty_files_df)

    def _existing(self, folder: str) -> str:
        if not exists(self.spark, path := f"{self.root}/{folder}"):
            raise FileNotFoundError(f"the feed folder {path} does not exist")
        return path

    def _scan(
        self,
        reader: DataFrameReader | DataStreamReader,
        folder: str,
        pattern: str = "*.json",
    ) -> DataFrame:
        files_df = (
            reader.format("binaryFile")
            .schema(
                "path string, modificationTime timestamp, length bigint, content binary"
            )
            .option("pathGlobFilter", pattern)
            .option("recursiveFileLookup", "true")
            .load(self._existing(folder))
        )
        return files_df if self.through_hadoop else files_df.drop("content")

    def _as_files(self, listing_df: DataFrame) -> DataFrame:
        return self._described(
            self._in_span(
                listing_df, "modificationTime", lambda ts: F.lit(ts.replace(tzinfo=UTC))
            )
        )

    def _described(self, listing_df: DataFrame) -> DataFrame:
        root = qualify_path(self.spark, self.root).rstrip("/")
        since_epoch = "make_dt_interval(0, 0, 0, unix_millis(modificationTime) * 0.001)"
        return listing_df.selectExpr(
            f"substr(path, {len(root) + 2}) AS file_path",
            f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + {since_epoch} AS modified_at",
            "length AS size_bytes",
            "content" if self.through_hadoop else "path AS location",
        )
