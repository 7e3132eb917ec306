"""Warehouse tables, stored as partitioned Parquet folders under one root.

Data changes only through Spark's writers, at partition granularity. With dynamic partition
overwrite, new files replace the old ones only after the whole write has succeeded, so a job may
read the table it writes, and a lost executor or failed job leaves the table unchanged.
There are no cross-table transactions. Instead, every job is idempotent, and a warehouse has a
single writer at a time.

Large tables also support upserts and deletes by key (:mod:`tallyhouse.sources.changes`), and fact
tables can be bucketed (:mod:`tallyhouse.sources.buckets`).
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.model import (
    JOB_OUTPUT_TABLES,
    TABLE_SPECS,
    REGISTRY_TABLES,
    TableSpec,
    column_types,
)
from tallyhouse.operators.keyed import anti_join, join_aggregate, replace_keys
from tallyhouse.runtime import (
    new_shared_path,
    create_literal_df,
    materialize,
    measured,
    materialize_with_metrics,
    run_concurrently,
)
from tallyhouse.sources.buckets import BucketLayout
from tallyhouse.sources.changes import (
    HIDDEN_NAME,
    HIDDEN_VALUE,
    list_change_sets,
    apply_change_sets,
)
from tallyhouse.sources.files import (
    exists,
    get_folder_version,
    make_folder,
    iter_visible_names,
)
from tallyhouse.sources.snapshot import Snapshot

# Synthetic partition column that stores an unpartitioned table as a single partition.
WHOLE_TABLE = "whole_table"

# A write compacts any partition that reaches this many change sets, to bound read amplification.
MOST_CHANGE_SETS = 64


class WriteStats(NamedTuple):
    """The row count and partitions of a write, as observed by its own tasks."""

    rows: int
    partitions: list[int]


@dataclass(frozen=True)
class Warehouse:
    """Writable tables under ``root``. Tables that are not stored there are read from ``linked``."""

    spark: SparkSession
    root: str
    linked: Snapshot | None = None

    @classmethod
    def sandbox(
        cls, snapshot: Snapshot, *copied: str, empty: Collection[str] = ()
    ) -> Warehouse:
        """Create a warehouse in shared storage for running jobs without modifying ``snapshot``.

        It starts with its own copy of the ``copied`` tables, the calendar and the aliases. Its logs
        and the tables in ``empty`` have no rows.
        """
        warehouse = cls(
            snapshot.spark, new_shared_path(snapshot.spark, "warehouse"), snapshot
        )
        lookups = [
            name for name in ("calendar", "department_aliases") if name in snapshot
        ]
        warehouse.import_tables(snapshot, [*copied, *lookups])
        for name in empty:
            make_folder(snapshot.spark, warehouse.table(name).path)
        return warehouse

    def import_tables(self, snapshot: Snapshot, names: Collection[str]) -> None:
        """Copy tables from ``snapshot``. Raises ``FileExistsError`` if any is already stored."""
        if existing := [name for name in names if self.table(name).is_stored()]:
            raise FileExistsError(f"the warehouse already holds {', '.join(existing)}")
        copy_tasks = [
            partial(self.table(name).create, snapshot[name]) for name in names
        ]
        run_concurrently(self.spark, *copy_tasks)

    def table(self, name: str) -> Table:
        """Return a writable handle to the table ``name``. Use ``warehouse[name]`` to read it."""
        return Table(self, name)

    def __contains__(self, name: str) -> bool:
        return self.table(name).is_stored()

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name).read()


class Table:
    """A warehouse table. A DataFrame returned by :meth:`read` is valid until the next write."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.spark = warehouse.spark
        self.name = name
        self.layout: TableSpec = TABLE_SPECS[name]
        self.path = Snapshot(warehouse.spark, warehouse.root).path(name)
        self._linked = warehouse.linked if name not in JOB_OUTPUT_TABLES else None
        self._partition = self.layout.partition or WHOLE_TABLE

    def is_stored(self) -> bool:
        """Return whether the warehouse has its own copy of the table."""
        return exists(self.spark, self.path)

    def is_present(self) -> bool:
        """Return whether the table exists in the warehouse or in the linked snapshot."""
        return self.is_stored() or bool(self._linked and self.name in self._linked)

    def read(self) -> DataFrame:
        """Return the current rows. Except for registries, an unwritten table reads as empty."""
        if self.is_stored():
            return apply_change_sets(self._scan(F.lit(True)), self.path, self.layout)
        if self._linked:
            return self.conform(self._linked[self.name])
        if self.name in REGISTRY_TABLES:
            raise FileNotFoundError(f"the warehouse has no registry at {self.path}")
        return self.no_rows()

    def no_rows(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return self.spark.read.schema(self.layout.ddl).parquet().limit(0)

    def read_partitions(self, values: Collection[Any]) -> DataFrame:
        """Return the current rows of the given partitions, pruning the others.

        If the table is bucketed, a join on its key does not shuffle these rows.
        """
        predicate = self._partition_value().isin(list(values))
        if not self.is_stored():
            return self.read().filter(predicate)
        if buckets := self._buckets():
            return apply_change_sets(
                buckets.scan(predicate), self.path, self.layout, values, buckets.count
            )
        return apply_change_sets(self._scan(predicate), self.path, self.layout, values)

    def partitions(self) -> list[int]:
        """List every partition that was ever written or opened, without reading any data."""
        return sorted(
            int(name.partition("=")[2])
            for name in iter_visible_names(self.spark, self.path)
        )

    def versions(self) -> dict[int, str | None]:
        """Map each stored partition to a token that changes on every write. No data is read."""
        return {
            value: get_folder_version(self.spark, self._folder_of(value))
            for value in self.partitions()
        }

    def partitions_of(self, rows: DataFrame) -> list[Any]:
        """Return the distinct partition values of ``rows``, such as months."""
        return [
            row[0] for row in rows.select(self._partition_value()).distinct().collect()
        ]

    def conform(self, rows: DataFrame, *extra_cols: str) -> DataFrame:
        """Select and cast ``rows`` to the declared schema, followed by ``extra_cols``."""
        missing_optional = column_types(self.layout.optional).keys() - set(rows.columns)
        cast_exprs = [
            f"CAST({'NULL' if name in missing_optional else name} AS {data_type}) AS {name}"
            for name, data_type in column_types(self.layout.ddl).items()
        ]
        return rows.selectExpr(*cast_exprs, *extra_cols)

    def create(self, rows: DataFrame, buckets: int | None = None) -> WriteStats:
        """Create the table from ``rows``, without repartitioning unless ``buckets`` is set.

        The bucket count also applies to all later writes. One task handles each bucket in a join,
        so choose about one bucket per 200 MB of a partition.
        """
        if self.is_stored():
            raise FileExistsError(f"the warehouse already holds {self.name}")
        if buckets is None:
            return self._counted(
                self._with_partition(rows), partial(self._save, "append")
            )
        BucketLayout(self.spark, self.path, self.layout, buckets).declare()
        return self._write(rows, "append")

    def append(self, rows: DataFrame) -> WriteStats:
        """Append ``rows`` with new keys, without checking them against the stored data."""
        # An earlier change set could contain a tombstone for one of these keys.
        if self.layout.by_key and list_change_sets(self.spark, self.path):
            return self.write_changes(rows)
        return self._write(rows, "append")

    def append_entries(self, entries: Sequence[Mapping[str, Any]]) -> None:
        """Append a few driver-side records, such as log entries, as a single file."""
        if entries:
            rows = self._with_partition(
                create_literal_df(self.spark, entries, self.layout.ddl)
            )
            self._save("append", rows.coalesce(1))

    def write_changes(
        self, rows: DataFrame, removed: Column | bool = False
    ) -> WriteStats:
        """Upsert ``rows`` as a change set, without reading stored data. Keys must be unique.

        Rows flagged as ``removed`` are tombstones that delete their key. Only the given rows are
        written, however large their partitions are.
        """
        if not self.layout.by_key:
            raise ValueError(f"{self.name} is not written by key")
        self._check_writable()
        if not self.partitions():
            return self._write(rows.filter(~F.lit(removed)), "append")
        pending = list_change_sets(self.spark, self.path)
        change_no = 1 + max((max(sets) for sets in pending.values()), default=0)
        subpartition_cols = {
            HIDDEN_NAME: F.lit(HIDDEN_VALUE),
            "change_no": F.lit(change_no),
        }
        flagged_df = self._with_partition(
            rows.withColumn("removed", F.lit(removed)), "removed"
        )

        def save_change_set(changes_df: DataFrame) -> None:
            self._save(
                "append", changes_df.withColumns(subpartition_cols), *subpartition_cols
            )

        stats = self._counted(self._rebalanced(flagged_df), save_change_set)
        self.compact(
            [
                value
                for value, sets in pending.items()
                if len(sets) + 1 >= MOST_CHANGE_SETS
            ]
        )
        return stats

    def compact(self, partitions: Collection[int] | None = None) -> WriteStats:
        """Merge the change sets of ``partitions`` (default: all) into their base files.

        The table's logical content does not change.
        """
        to_compact = set(
            list_change_sets(self.spark, self.path)
            if partitions is None
            else partitions
        )
        if not to_compact:
            return WriteStats(0, [])
        stats = self.replace_partitions(self.read_partitions(to_compact))
        for empty_partition in to_compact.difference(stats.partitions):
            self.clear_partition(empty_partition)
        return stats

    def replace_partitions(self, rows: DataFrame) -> WriteStats:
        """Overwrite the partitions present in ``rows`` (dynamic partition overwrite)."""
        return self._write(rows, "overwrite")

    def replace_partition(self, value: int, rows: DataFrame) -> WriteStats:
        """Overwrite one partition with ``rows``, which may be empty.

        The old rows remain until the new ones are fully written.
        """
        partition_df = rows.withColumn(self._partition, F.lit(value))
        stats = self._write(partition_df, "overwrite", rebalance=False)
        # A dynamic overwrite with no rows leaves every partition unchanged.
        if not stats.rows:
            self.clear_partition(value)
        return stats

    def replace(self, rows: DataFrame) -> WriteStats:
        """Overwrite an unpartitioned table with ``rows``, which may be empty."""
        return self.replace_partition(0, rows.hint("rebalance"))

    def open_partition(self, value: int) -> None:
        """Create the folder for ``value``, so :meth:`partitions` lists it even when it is empty."""
        make_folder(self.spark, self._folder_of(value))

    def clear_partition(self, value: int) -> None:
        """Truncate one partition, leaving the others unchanged."""
        self._check_writable()
        if exists(self.spark, self._folder_of(value)):
            empty_writer = self._with_partition(self.no_rows()).write.partitionBy(
                self._partition
            )
            empty_writer.mode("overwrite").parquet(self._folder_of(value))

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Update or insert ``rows`` by key, writing only to the affected partitions.

        ``rows`` may be derived from this table. They are materialized before the write and
        returned in that state.
        """
        rows = materialize(rows)
        if self.layout.by_key:
            self.write_changes(rows)
        elif affected_partitions := self.partitions_of(rows):
            self._rewrite_with(rows, affected_partitions)
        return rows

    def merge(self, rows: DataFrame) -> WriteStats:
        """Like :meth:`upsert`, but return write statistics, collected without a second pass."""
        metrics = {
            "count": F.count("*"),
            "values": F.collect_set(self._partition_value()),
        }
        rows, observed = materialize_with_metrics(self.conform(rows), **metrics)
        if observed["count"] and self.layout.by_key:
            self.write_changes(rows)
        elif observed["count"]:
            self._rewrite_with(rows, observed["values"])
        return WriteStats(observed["count"], sorted(observed["values"]))

    def insert_missing(self, rows: DataFrame) -> WriteStats:
        """Insert the ``rows`` whose key is not in the table yet."""
        return self.append(anti_join(rows, self.read(), self.layout.key))

    def delete(
        self, match_df: DataFrame, partitions: Collection[int] | None = None
    ) -> int:
        """Delete rows that match a row of ``match_df`` on all its columns, and return the count.

        Pass the ``partitions`` that can contain matches to avoid a full table scan.
        """
        stored_df = (
            self.read() if partitions is None else self.read_partitions(partitions)
        )
        delete_keys_df = match_df.distinct().withColumn("_doomed", F.lit(True))
        flagged_df = join_aggregate(stored_df, delete_keys_df, match_df.columns)
        partition_counts = (
            flagged_df.groupBy(self._partition_value().alias("partition"))
            .agg(
                F.count("_doomed").alias("doomed"),
                F.count_if(F.isnull("_doomed")).alias("kept"),
            )
            .filter("doomed > 0")
            .collect()
        )
        if to_rewrite := [row.partition for row in partition_counts if row.kept]:
            needs_rewrite = self._partition_value().isin(to_rewrite)
            self.replace_partitions(
                flagged_df.filter(needs_rewrite & F.isnull("_doomed"))
            )
        for empty_partition in (
            row.partition for row in partition_counts if not row.kept
        ):
            self.clear_partition(empty_partition)
        return sum(row.doomed for row in partition_counts)

    def _rewrite_with(self, rows: DataFrame, partitions: Collection[int]) -> None:
        stored_df = self.read_partitions(partitions)
        self.replace_partitions(
            replace_keys(stored_df, self.conform(rows), self.layout.key)
        )

    def _scan(self, predicate: Column) -> DataFrame:
        stored_df = self.spark.read.schema(self.layout.ddl).parquet(self.path)
        return stored_df.filter(predicate).selectExpr(*column_types(self.layout.ddl))

    def _buckets(self) -> BucketLayout | None:
        return BucketLayout.of(self.spark, self.path, self.layout)

    def _write(self, rows: DataFrame, mode: str, rebalance: bool = True) -> WriteStats:
        self._check_writable()
        rows = self._with_partition(rows)
        if buckets := self._buckets():
            return self._counted(
                buckets.arranged(rows), partial(buckets.write, mode=mode)
            )
        if self.layout.clustered_by:
            rows = rows.orderBy(self._partition, *self.layout.clustered_by)
        elif rebalance:
            rows = self._rebalanced(rows)
        return self._counted(rows, partial(self._save, mode))

    def _rebalanced(self, rows: DataFrame) -> DataFrame:
        """Coalesce each small partition into one file and split large ones across tasks."""
        return rows.hint("rebalance", *filter(None, [self.layout.partition]))

    def _save(self, mode: str, rows: DataFrame, *subpartition_cols: str) -> None:
        writer = rows.write.mode(mode).option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(self._partition, *subpartition_cols).parquet(self.path)

    def _counted(
        self, rows: DataFrame, save: Callable[[DataFrame], None]
    ) -> WriteStats:
        _, observed = measured(
            rows, save, count=F.count("*"), values=F.collect_set(self._partition)
        )
        return WriteStats(observed["count"], sorted(observed["values"]))

    def _check_writable(self) -> None:
        if self._linked and not self.is_stored():
            raise PermissionError(
                f"{self.name} is linked read-only; copy it into the warehouse"
            )

    def _folder_of(self, value: int) -> str:
        return f"{self.path}/{self._partition}={int(value)}"

    def _with_partition(self, rows: DataFrame, *extra_cols: str) -> DataFrame:
        return self.conform(rows, *extra_cols).withColumn(
            self._partition, self._partition_value()
        )

    def _partition_value(self) -> Column:
        return F.expr(self.layout.partition or "0")
