"""Recursive file listing on the executors. Paths are never collected to the driver."""

from collections import deque
from collections.abc import Iterator
from fnmatch import fnmatchcase
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.keyed import union_all
from tallyhouse.runtime import (
    materialize_with_metrics,
    ship_library,
    get_shuffle_partitions,
)
from tallyhouse.sources.files import resolve_arrow_path, qualify_path

# Maximum folders a task lists per input folder. The rest are redistributed in the next round.
FOLDERS_PER_TURN = 32

_ENTRIES = pa.schema({"path": pa.string(), "length": pa.int64(), "millis": pa.int64()})


def walk(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Return the ``path``, ``modificationTime`` and ``length`` of files matching ``pattern``.

    No file is opened, and each folder is listed once. Names that start with ``_`` or ``.`` are
    skipped. The listing is materialized, so it does not change as more files arrive.
    """
    ship_library(spark)
    top, file_dfs = qualify_path(spark, folder), []
    pending_df = spark.range(1, numPartitions=1).select(F.lit(top).alias("path"))
    list_fn = partial(_list_files, top, pattern, FOLDERS_PER_TURN)
    while True:
        listing_df = pending_df.mapInArrow(
            list_fn, "path string, length bigint, millis bigint"
        )
        listing_df, counts = materialize_with_metrics(
            listing_df, folders=F.count_if(F.isnull("length"))
        )
        file_dfs.append(listing_df.filter(F.isnotnull("length")))
        if not counts["folders"]:
            mtime = F.timestamp_millis("millis").alias("modificationTime")
            return union_all(file_dfs).select("path", mtime, "length")
        num_tasks = min(counts["folders"], get_shuffle_partitions(spark))
        pending_df = listing_df.filter(F.isnull("length")).repartition(
            num_tasks, "path"
        )


def _list_files(
    top: str, pattern: str, budget: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List matching files breadth-first. Folders beyond ``budget`` are emitted with null length."""
    file_system, arrow_root = resolve_arrow_path(top)

    def iter_entries(folder: str) -> Iterator[tuple]:
        queue = deque([folder])
        for _ in range(budget):
            selector = FileSelector(arrow_root + queue.popleft().removeprefix(top))
            for entry in file_system.get_file_info(selector):
                path = top + entry.path.removeprefix(arrow_root)
                if entry.base_name.startswith(("_", ".")):
                    continue
                if entry.type == FileType.Directory:
                    queue.append(path)
                elif entry.is_file and fnmatchcase(entry.base_name, pattern):
                    yield path, entry.size, entry.mtime_ns // 1_000_000
            if not queue:
                return
        yield from ((path, None, None) for path in queue)

    folders = (folder for batch in batches for folder in batch["path"].to_pylist())
    for chunk in batched(
        (entry for folder in folders for entry in iter_entries(folder)), 10_000
    ):
        yield pa.record_batch(list(map(list, zip(*chunk))), schema=_ENTRIES)
