"""Scalable row numbers and running totals.

An unpartitioned window, or a window over a skewed key, would send all its rows through one task.
These operators range-partition the rows instead. Each partition is processed independently, then
offset by the totals of the preceding partitions, which takes only one value per partition.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.keyed import join_aggregate
from tallyhouse.runtime import materialize

SortOrder = Sequence[Column | str]

# monotonically_increasing_id stores a row's index within its partition in the lower 33 bits.
_ROW_INDEX_RANGE = 1 << 33


def with_row_number(
    df: DataFrame,
    order_by: SortOrder,
    output_col: str = "position",
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number sorted by ``order_by``, restarting for each ``within`` group.

    ``order_by`` must have no ties, and the columns in ``within`` must not be null.
    """
    sort_cols = [*within, *order_by]
    row_index = F.monotonically_increasing_id() % _ROW_INDEX_RANGE
    partitioned = materialize(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns({"_slice": F.spark_partition_id(), output_col: row_index + 1})
    )
    global_row_number = F.col(output_col) + _partition_offset(partitioned, F.lit(1))
    numbered = partitioned.withColumn(output_col, global_row_number).drop("_slice")
    if not within:
        return numbered
    group_starts = numbered.groupBy(*within).agg(F.min(output_col).alias("_start"))
    group_row_number = (F.col(output_col) - F.col("_start") + 1).alias(output_col)
    return join_aggregate(numbered, group_starts, list(within), "inner").select(
        *df.columns, group_row_number
    )


def with_running_total(
    df: DataFrame, order_by: SortOrder, weight: Column, output_col: str
) -> DataFrame:
    """Add the inclusive cumulative sum of the integer ``weight``, sorted by ``order_by``."""
    repartitioned = df.repartitionByRange(*order_by)
    partitioned = materialize(
        repartitioned.withColumn("_slice", F.spark_partition_id())
    )
    window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = F.sum(weight).over(window) + _partition_offset(partitioned, weight)
    return partitioned.withColumn(output_col, running_total).drop("_slice")


def _partition_offset(partitioned: DataFrame, weight: Column) -> Column:
    totals = dict(partitioned.groupBy("_slice").agg(F.sum(weight)).collect())
    offsets = accumulate(
        (totals.get(i, 0) for i in range(max(totals, default=0))), initial=0
    )
    return F.get(F.lit(list(offsets)).cast("array<bigint>"), "_slice")


def get_next_id(existing: DataFrame, id_column: str) -> int:
    """Return the smallest positive id greater than every id in ``existing``."""
    return max(existing.agg(F.max(id_column)).first()[0] or 0, 0) + 1


def with_new_ids(
    df: DataFrame, order_by: SortOrder, id_column: str, first_id: int
) -> DataFrame:
    """Assign consecutive ids starting at ``first_id``, sorted by ``order_by``."""
    numbered = with_row_number(df.drop(id_column), order_by, id_column)
    return numbered.withColumn(id_column, F.col(id_column) + (first_id - 1))


def get_top_n(df: DataFrame, order_by: SortOrder, limit: int) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by``, with a ``position`` column.

    Each task selects its local top rows first, so the window only sees ``limit`` rows.
    """
    position = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.orderBy(*order_by).limit(limit).withColumn("position", position)
