"""Skew-tolerant lookups, deduplication and upserts by key."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)


def add_optimizer_barrier(df: DataFrame) -> DataFrame:
    """Return the same rows, with columns that are opaque to the optimizer.

    A downstream filter then reuses an expensive column instead of recomputing it, and a
    downstream join does not inherit the upstream partitioning.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def join_aggregate(
    df: DataFrame, aggregated: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``aggregated``, which was just grouped by the join key.

    Spark broadcasts the aggregate only if it is small enough. Otherwise it shuffles, and it can
    split a skewed key across tasks only if each side has its own shuffle, which the optimizer
    barrier guarantees.
    """
    return df.join(add_optimizer_barrier(aggregated), on, how)


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``, with the key's row count in ``versions``.

    Uses an aggregate instead of a window, so hot keys are partially aggregated before the shuffle.
    No sort is needed if ``order_by`` is a single integer column and all values are fixed-width.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    grouped = df.groupBy(*key_cols)
    types = {field.name: field.dataType for field in df.schema}
    versions = F.count("*").alias("versions")
    has_integer_order = len(order_by) == 1 and isinstance(
        types[order_by[0]], IntegralType
    )
    if has_integer_order and all(_has_fixed_width(types[name]) for name in value_cols):
        # max_by would ignore rows with a null sort key.
        sort_key = F.coalesce(order_by[0], F.lit(-(2**63)))
        return grouped.agg(
            *(F.max_by(name, sort_key).alias(name) for name in value_cols), versions
        )
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("latest")
    return grouped.agg(latest, versions).select(*key_cols, "latest.*", "versions")


def _has_fixed_width(data_type: DataType) -> bool:
    """Return whether Spark can hash-aggregate this type. Strings and structs require a sort."""
    temporal_types = DateType | TimestampType | TimestampNTZType
    return isinstance(data_type, NumericType | BooleanType | temporal_types)


def anti_join(df: DataFrame, other: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``other``, using null-safe equality."""
    return _join_null_safe(df, other.select(*key_cols), key_cols, "left_anti")


def semi_join(df: DataFrame, other: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key is in ``other``; the complement of :func:`anti_join`."""
    return _join_null_safe(df, other.select(*key_cols), key_cols, "left_semi")


def with_lookup_column(
    df: DataFrame, lookup: DataFrame, key_cols: Sequence[str], column: str
) -> DataFrame:
    """Add ``column`` from ``lookup``, whose keys must be unique."""
    joined = _join_null_safe(df, lookup.select(*key_cols, column), key_cols, "left")
    return joined.select(*df.columns, column)


def with_match_flag(
    df: DataFrame, other: DataFrame, key_cols: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether each row's key is in ``other``."""
    return with_lookup_column(
        df, other.withColumn(flag_col, F.lit(True)), key_cols, flag_col
    ).fillna({flag_col: False})


def _join_null_safe(
    df: DataFrame, other: DataFrame, key_cols: Sequence[str], how: str
) -> DataFrame:
    aliases = {name: f"_other_{name}" for name in key_cols}
    conditions = [F.equal_null(name, alias) for name, alias in aliases.items()]
    return df.join(other.withColumnsRenamed(aliases), conditions, how)


def replace_keys(
    existing: DataFrame, updates: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Upsert ``updates`` into ``existing``, replacing all rows with a matching key (null-safe)."""
    return anti_join(existing, updates, key_cols).unionByName(
        updates, allowMissingColumns=True
    )


def filter_changed_rows(
    updates: DataFrame,
    existing: DataFrame,
    key_cols: list[str],
    compare_cols: Sequence[str],
    keep_existing: Callable[[Column, Column], Column],
    bulk: bool = False,
) -> DataFrame:
    """Drop the ``updates`` whose key has an existing row satisfying ``keep_existing(old, new)``.

    ``old`` and ``new`` are structs of ``compare_cols``. ``updates`` is read twice. It is
    inner-joined to ``existing``, so a small batch is broadcast and ``existing`` is not shuffled.

    Set ``bulk`` if ``updates`` is too large to broadcast; its keys must then be unique. Both
    sides are read once and compared in a single join.
    """
    if bulk:
        old = existing.select(
            *(F.col(name).alias(f"_old_{name}") for name in key_cols), *compare_cols
        )
        old = old.withColumn("_old", F.struct(*compare_cols)).drop(*compare_cols)
        key_conditions = [F.col(name) == F.col(f"_old_{name}") for name in key_cols]
        return updates.join(
            old,
            [*key_conditions, keep_existing(F.col("_old"), F.struct(*compare_cols))],
            "left_anti",
        )
    old, new = (F.struct(*compare_cols).alias(side) for side in ("old", "new"))
    matched = updates.select(*key_cols, new).join(
        existing.select(*key_cols, old), key_cols
    )
    return updates.join(
        matched.filter(keep_existing(F.col("old"), F.col("new"))), key_cols, "left_anti"
    )


def is_same(old: Column, new: Column) -> Column:
    """Test equality without adding an equi-join key, which would prevent a bucketed join."""
    return (old <= new) & (old >= new)


def upsert_with_change_type(
    existing: DataFrame,
    updates: DataFrame,
    key_cols: list[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Upsert ``updates`` into ``existing`` and label each row with its change type.

    ``change`` is INSERTED for a new key, UPDATED or UNCHANGED for a matched key depending on
    ``compare_cols``, and KEPT for a key that is not in ``updates``.
    """
    old, new = (
        F.struct(*[f"{side}.{name}" for name in compare_cols])
        for side in ("old", "new")
    )
    change_type = (
        F.when(F.isnull("new"), "KEPT")
        .when(F.isnull("old"), "INSERTED")
        .when(old == new, "UNCHANGED")
        .otherwise("UPDATED")
    )
    result_cols = {"row": F.coalesce("new", "old"), "change": change_type}
    return (
        _align_old_and_new(existing, updates, key_cols)
        .withColumns(result_cols)
        .select(*key_cols, "row.*", "change")
    )


def _align_old_and_new(
    existing: DataFrame, updates: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Full outer join on non-null keys, with each side's values in an ``old`` or ``new`` struct."""
    values = F.struct(*[name for name in existing.columns if name not in key_cols])
    old = existing.select(*key_cols, values.alias("old"))
    new = updates.select(*key_cols, values.alias("new"))
    return old.join(new, key_cols, "full")


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union all ``dfs``, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
