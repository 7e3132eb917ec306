"""Shared Spark helpers for the text operators: input cleaning, Arrow batching and ID filters."""

import json
import pickle
import string
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.runtime import materialize_as_table, ship_library

# Python worker memory scales with batch size, so limit batches by bytes rather than rows.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

# A broadcast hash table with this many IDs takes about 100 MB.
MAX_BROADCAST_IDS = 2_000_000


def whole_text(column: str = "text") -> Column:
    """Return ``column`` as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace in ``text`` with a single space."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and keep the first row per ID, ordered by text.

    The duplicate check reads only the IDs, which avoids shuffling the texts when IDs are unique.
    """
    valid_df = docs.where(F.col("doc_id").isNotNull())
    if not valid_df.groupBy("doc_id").count().where("count > 1").count():
        return valid_df
    rank_col = temp_column_name()
    window = Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("text"))
    return (
        valid_df.withColumn(rank_col, F.row_number().over(window))
        .where(F.col(rank_col) == 1)
        .drop(rank_col)
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the sanitized ``text``, so other columns cannot conflict."""
    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))


def filter_by_ids(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Keep ``docs`` whose ``doc_id`` is in ``ids_df``. Materialize the IDs: they are read twice."""
    return _join_on_ids(docs, ids_df, "left_semi")


def exclude_ids(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Drop ``docs`` whose ``doc_id`` is in ``ids_df``; the complement of :func:`filter_by_ids`."""
    return _join_on_ids(docs, ids_df, "left_anti")


def _join_on_ids(docs: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    join_key = temp_column_name()
    ids_df = ids_df.select(F.col("doc_id").alias(join_key))
    return docs.join(
        broadcast_if_small(ids_df, MAX_BROADCAST_IDS),
        F.col("doc_id") == F.col(join_key),
        how,
    )


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow ``df`` of at most ``max_rows``; larger ones are shuffled."""
    return F.broadcast(df) if df.count() <= max_rows else df


def top_by_count(df: DataFrame, count_col: str, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the highest ``count_col``, keeping all ties or none.

    A top-k would send ``max_rows`` rows from every partition to one task, so the threshold is
    computed from a much smaller histogram instead.
    """
    materialized_df = materialize_as_table(df)
    histogram = (
        materialized_df.groupBy(count_col)
        .agg(F.count("*"))
        .orderBy(F.desc(count_col))
        .limit(max_rows)
    )
    counts, bin_sizes = np.array(histogram.collect(), np.int64).reshape(-1, 2).T
    threshold = counts[np.cumsum(bin_sizes) <= max_rows].min(
        initial=np.iinfo(np.int64).max
    )
    return materialized_df.where(F.col(count_col) >= int(threshold))


def collect_top_by_count(df: DataFrame, count_col: str, max_rows: int) -> pa.Table:
    """Collect the result of :func:`top_by_count` to the driver as an Arrow table."""
    return top_by_count(df, count_col, max_rows).toArrow()


def fit_on_executor[T](bounded: DataFrame, fit: Callable[[pa.Table], T]) -> T:
    """Fit a small model on ``bounded``, whose size the caller must limit, and return the model.

    ``fit`` runs in a single task, so the driver needs no memory for the rows or for training.
    """

    def fit_and_serialize(table: pa.Table) -> pa.Table:
        return pa.table({"model": [pickle.dumps(fit(table))]})

    prepare_workers(bounded.sparkSession)
    if (
        model_rows := bounded.groupBy()
        .applyInArrow(fit_and_serialize, "model binary")
        .collect()
    ):
        return pickle.loads(model_rows[0].model)
    return fit(to_arrow_schema(bounded.schema).empty_table())


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame from a SQL literal, without using Arrow or a Python worker."""
    parsed = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{ddl}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing any with the same names."""
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to executors and set the Arrow batch size limit if it is not yet set."""
    ship_library(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``func``, which operates on Arrow arrays, in a UDF that is evaluated once per row."""
    prepare_workers(spark)
    # The optimizer would inline a deterministic UDF into every expression that uses its result.
    return F.arrow_udf(lambda *arrays: func(*arrays), return_type).asNondeterministic()


def map_batches(df: DataFrame, func: Callable[..., Sequence], ddl: str) -> DataFrame:
    """Apply ``func`` to each Arrow batch's columns; it must return columns matching ``ddl``."""
    prepare_workers(df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.record_batch(list(func(*batch.columns)), schema=schema)

    return df.mapInArrow(map_partition, ddl)
