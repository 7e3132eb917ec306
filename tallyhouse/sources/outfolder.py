"""Export rendered reports as files, written by the executors."""

import re
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.runtime import materialize_as_table, ship_library
from tallyhouse.sources.files import exists, resolve_arrow_path, qualify_path

_LABEL_CHARS = 60


def save_files(files: DataFrame, folder: str) -> DataFrame:
    """Write each ``content`` under ``folder`` and return the rows with ``file_path`` in its place.

    Paths have the form ``<month>/<report>-<hash>/<file_name>``. They are content-addressed, so no
    file is ever overwritten and task or job retries are idempotent. Each file is written
    atomically. Raises ``FileNotFoundError`` if the driver cannot see the output, for example
    because the folder is not on shared storage.
    """
    spark = files.sparkSession
    ship_library(spark)
    target = qualify_path(spark, folder)
    output_schema = files.drop("content").withColumn("file_path", F.lit("")).schema
    saved_df = materialize_as_table(
        files.mapInArrow(partial(_save, target), output_schema)
    )
    if (sample_row := saved_df.first()) and not exists(
        spark, f"{target}/{sample_row.file_path}"
    ):
        raise FileNotFoundError(f"the executors' files have not arrived in {target}")
    return saved_df


def _save(target: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    file_system, root = resolve_arrow_path(target)
    for batch in batches:
        metadata = batch.drop_columns("content")
        paths = []
        for file, content in zip(metadata.to_pylist(), batch["content"], strict=True):
            label = (
                "-".join(re.findall("[A-Za-z0-9]+", file["report_key"]))[:_LABEL_CHARS]
                or "all"
            )
            folder = f"{file['month_key']}/{label}-{file['file_hash'][:16]}"
            paths.append(path := f"{folder}/{file['file_name']}")
            if not file_system.get_file_info(f"{root}/{path}").is_file:
                file_system.create_dir(f"{root}/{folder}")
                temp_path = f"{root}/{folder}/.{uuid.uuid4().hex}"
                with file_system.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(content.as_buffer())
                file_system.move(temp_path, f"{root}/{path}")
        yield metadata.append_column("file_path", pa.array(paths, pa.string()))
