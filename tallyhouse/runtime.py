"""Spark session utilities: configuration, shared storage and concurrent actions."""

import io
import math
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from importlib import resources
from importlib.resources.abc import Traversable
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.files import qualify_path, get_temp_dir, write_bytes

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# By default, a file stream launches one listing task per new file.
LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# These settings save time, memory and storage; they do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    LISTING_TASKS_SETTING: "256",
}

# A sort or aggregation uses about 200 bytes per narrow row, so this is about 100 MB per task.
ROWS_PER_TASK = 500_000

# Partition counts: the scan minimum, the initial shuffle count and the minimum after AQE coalescing.
_TASK_COUNT_SETTINGS = (
    "spark.sql.files.minPartitionNum",
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.minPartitionNum",
)

# Cap concurrent writers because each open Parquet file allocates its own buffers.
_MOST_OPEN_FILES = 24

_ship_lock = threading.Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("tallyhouse")
        .config(map=merged_settings)
        .getOrCreate()
    )


@contextmanager
def temporary_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session setting and restore its previous value on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable concurrent output writers, so each task keeps one file open per table partition.

    By default, a task first sorts all its rows, uncompressed, even if they belong to a single
    partition. With this setting, it sorts only the rows remaining after it reaches the open file
    limit. All writes must complete inside the ``with`` block.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    return temporary_setting(spark, setting, str(_MOST_OPEN_FILES))


@contextmanager
def tasks_for(spark: SparkSession, row_count: int) -> Iterator[None]:
    """Temporarily increase scan and shuffle parallelism to handle ``row_count`` rows.

    By default, Spark sizes scans by compressed bytes and shuffles by a fixed partition count.
    Those defaults still apply where they yield more partitions.
    """
    required_partitions = math.ceil(row_count / ROWS_PER_TASK)
    with ExitStack() as stack:
        for name in _TASK_COUNT_SETTINGS:
            current_partitions = int(
                spark.conf.get(name) or spark.sparkContext.defaultParallelism
            )
            if required_partitions > current_partitions:
                stack.enter_context(
                    temporary_setting(spark, name, str(required_partitions))
                )
        yield


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured in ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to the temporary directory of the
    default file system.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or qualify_path(spark, get_temp_dir(spark)))
    return configured_dir or sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a new unique path in the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def ship_library(spark: SparkSession) -> None:
    """Zip this package and distribute it to the executors' Python workers, once per application."""
    zip_name = f"{__package__}.zip"
    with _ship_lock:
        if any(path.endswith(f"/{zip_name}") for path in spark.sparkContext.listFiles):
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for path, module in _iter_modules(
                resources.files(__package__), __package__
            ):
                archive.writestr(path, module.read_bytes())
        zip_path = qualify_path(
            spark, f"{new_shared_path(spark, 'library')}/{zip_name}"
        )
        write_bytes(spark, zip_path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)


def _iter_modules(folder: Traversable, path: str) -> Iterator[tuple[str, Traversable]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_modules(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, giving Spark accurate size statistics.

    Use this instead of :func:`materialize` in loops. A checkpoint retains its estimated size, and
    joins multiply their inputs' estimates, so after a dozen iterations the estimates have so many
    digits that query planning takes minutes.
    """
    spark = rows.sparkSession
    folder = new_shared_path(spark, "table")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def measured[T](
    rows: DataFrame, write_fn: Callable[[DataFrame], T], **metrics: Column
) -> tuple[T, dict[str, Any]]:
    """Call ``write_fn`` on ``rows``; return its result and the metrics observed during the write."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return write_fn(rows.observe(observation, *metric_exprs)), observation.get


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize_as_table` and collect aggregate metrics in the same pass."""
    return measured(rows, materialize_as_table, **metrics)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame from in-memory rows (e.g. log entries); missing fields are null."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for every action to finish before returning or raising, so no write is left running.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
