"""Feed files archived as table rows, from which a load can be replayed."""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import LocalFileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.periods import wall_clock
from tallyhouse.runtime import new_shared_path, ship_library
from tallyhouse.sources.files import make_folder, resolve_arrow_path, qualify_path
from tallyhouse.sources.inbox import FileStream, FolderInbox, Inbox
from tallyhouse.sources.snapshot import Snapshot

# Stay below 255 bytes, the lowest file name limit among file systems.
_NAME_CHARS = 200


@dataclass(frozen=True)
class ArchiveInbox(Inbox):
    """An inbox backed by a snapshot's ``feed_files`` table."""

    snapshot: Snapshot

    def files(self, folder: str = "", month: int | None = None) -> DataFrame:
        """Return the archived files under ``folder``."""
        return _filter_by_month(
            self._as_files(self.snapshot["feed_files"], folder), month
        )

    def stream(self, folder: str, files_per_batch: int | None = None) -> FileStream:
        """Stream the files under ``folder`` as they are added to the archive."""
        archive_df = self.snapshot.stream("feed_files", files_per_batch)
        return FileStream(archive_df, lambda batch_df: self._as_files(batch_df, folder))

    def restored(self, folder: str = "") -> "RestoredInbox":
        """Restore the files under ``folder`` to shared storage, writing them on the executors.

        Raises ``FileNotFoundError`` if any are missing afterwards, for example because the storage
        is not actually shared.
        """
        spark = self.snapshot.spark
        inbox = RestoredInbox(spark, new_shared_path(spark, "inbox"))
        written = inbox.receive(self.files(folder), folder)
        found = inbox.files(folder).count()
        if found != written:
            raise FileNotFoundError(
                f"{written} files were written, but {inbox.root} has {found}"
            )
        return inbox

    def _below(self, archive_df: DataFrame, folder: str) -> DataFrame:
        folder_df = archive_df.filter(
            F.col("file_path").startswith(f"{folder}/" if folder else "")
        )
        return self._in_span(folder_df, "modified_at", wall_clock)

    def _as_files(self, archive_df: DataFrame, folder: str) -> DataFrame:
        files = self._below(archive_df, folder).filter(
            F.col("file_path").endswith(".json")
        )
        size = F.octet_length("content").cast("bigint")
        return files.withColumns(
            {"size_bytes": size, "content": F.col("content").cast("binary")}
        )


@dataclass(frozen=True)
class RestoredInbox(FolderInbox):
    """A folder of restored files whose names encode their original modification time and path.

    Object stores cannot set a modification time, and every file system restricts file names. Each
    name therefore consists of the timestamp in microseconds, ``_`` and the percent-encoded path
    with ``%`` replaced by ``=``. Long names are split into nested folders. A stream sees all of
    these files as equally recent and processes them in a single batch.
    """

    def files(self, folder: str = "", month: int | None = None) -> DataFrame:
        """List the files under ``folder`` without opening them."""
        return _filter_by_month(super().files(folder), month)

    def receive(
        self, files: DataFrame, folder: str = "", in_place: bool = False
    ) -> int:
        """Write archived ``files`` under ``folder`` on the executors and return the file count.

        With ``in_place``, the timestamp is omitted from the name, so a file overwrites its earlier
        version. Its modification time is then preserved only on file systems that can set it.
        """
        target = qualify_path(self.spark, f"{self.root}/{folder}")
        make_folder(self.spark, target)
        ship_library(self.spark)
        flagged_df = files.withColumn("in_place", F.lit(in_place))
        counts_df = flagged_df.mapInArrow(partial(_write_files, target), "files long")
        return counts_df.agg(F.sum("files")).first()[0] or 0

    def stream(self, folder: str, files_per_batch: int | None = None) -> FileStream:
        """Stream the files under ``folder``. ``files_per_batch`` is not supported."""
        if files_per_batch is not None:
            raise ValueError("restored files do not arrive in their original order")
        return super().stream(folder)

    def _as_files(self, listing_df: DataFrame) -> DataFrame:
        name = F.replace(F.concat(F.lit("/"), "file_path"), F.lit("/-"))
        micros, path = (
            F.regexp_extract(name, r"/t(-?\d*)_([^/]*)\.json$", n) for n in (1, 2)
        )
        epoch = F.lit("1970-01-01").cast("timestamp_ntz")
        parsed_time = F.timestamp_add("MICROSECOND", micros.try_cast("long"), epoch)
        original_metadata = {
            "file_path": F.url_decode(F.translate(path, "=", "%")),
            "modified_at": F.coalesce(parsed_time, "modified_at"),
        }
        files = self._described(listing_df).withColumns(original_metadata)
        return self._in_span(files, "modified_at", wall_clock)


def _filter_by_month(files: DataFrame, month: int | None) -> DataFrame:
    if month is None:
        return files
    return files.filter(F.substring_index("file_path", "/", -1).contains(str(month)))


def _write_files(
    target: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, folder = resolve_arrow_path(target)
    for batch in batches:
        mtimes = batch["modified_at"].cast(pa.int64()).to_pylist()
        metadata = zip(
            batch["file_path"].to_pylist(), mtimes, batch["in_place"].to_pylist()
        )
        for (file_path, mtime, in_place), content in zip(
            metadata, batch["content"], strict=True
        ):
            name = f"t{'' if in_place else mtime}_{quote(file_path, safe='').replace('%', '=')}"
            segments = [
                name[i : i + _NAME_CHARS] for i in range(0, len(name), _NAME_CHARS)
            ]
            path = f"{folder}/{'/-'.join(segments)}.json"
            if len(segments) > 1:
                file_system.create_dir(path.rpartition("/")[0])
            with file_system.open_output_stream(path, compression=None) as file:
                file.write(content.as_buffer())
            if in_place and isinstance(file_system, LocalFileSystem):
                os.utime(path, ns=(1000 * mtime, 1000 * mtime))
        yield pa.record_batch({"files": [batch.num_rows]})
