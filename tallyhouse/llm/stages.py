"""Run a pipeline of stages over a corpus, checkpointing each so an interrupted run can resume.

Each stage attempt writes to a new directory and adds a completion marker when it succeeds. The path
includes a fingerprint of the stage's input, so a checkpoint is never reused for different input.
Nothing is overwritten.
"""

import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.files import exists, iter_visible_names, write_bytes
from tallyhouse.sources.snapshot import Snapshot

log = logging.getLogger(__name__)

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

_FINISHED = "_FINISHED"


def run_stages(
    spark: SparkSession,
    stages: Sequence[Stage],
    input_dir: str,
    output_dir: str,
    side_tables: Sequence[str] = (),
) -> DataFrame:
    """Run ``stages`` on the ``documents`` table in ``input_dir``, checkpointing to ``output_dir``.

    A stage with a completed checkpoint is skipped, unless the previous stage was rerun or a file in
    the documents or ``side_tables`` has changed. Changes to a stage's code or configuration are not
    detected; rename the stage or use a new ``output_dir``.
    """
    paths = [
        Snapshot(spark, input_dir).path(name) for name in ("documents", *side_tables)
    ]
    docs = spark.read.parquet(paths[0])
    input_version = _fingerprint_files(spark, paths)
    for stage_number, (name, stage) in enumerate(stages, 1):
        stage_dir = (
            f"{output_dir.rstrip('/')}/{stage_number}-{name}/from-{input_version}"
        )
        if (attempt_id := _find_completed_attempt(spark, stage_dir)) is None:
            attempt_id = uuid.uuid4().hex
            stage(spark, docs, input_dir).write.parquet(f"{stage_dir}/{attempt_id}")
            write_bytes(spark, f"{stage_dir}/{attempt_id}/{_FINISHED}", name.encode())
        docs = spark.read.parquet(f"{stage_dir}/{attempt_id}")
        input_version = attempt_id
        log.info("%s: %d rows in %s/%s", name, docs.count(), stage_dir, attempt_id)
    return docs


def _fingerprint_files(spark: SparkSession, paths: list[str]) -> str:
    """Hash the path, size and modification time of the files under ``paths`` without opening them."""
    files = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return files.agg(
        F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
    ).first()[0]


def _find_completed_attempt(spark: SparkSession, stage_dir: str) -> str | None:
    attempts = sorted(iter_visible_names(spark, stage_dir))
    return next(
        (
            attempt
            for attempt in attempts
            if exists(spark, f"{stage_dir}/{attempt}/{_FINISHED}")
        ),
        None,
    )
