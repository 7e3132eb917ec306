"""Bucketed tables: every partition has the same number of buckets, each sorted by the key.

A join on the key reads the stored side bucket by bucket and shuffles only the other side. Spark
supports bucketing only through its catalog, so the folder is registered as an external table. A
marker in the folder records the bucket count, and the data remains readable as plain Parquet.
"""

import hashlib
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.model import TableSpec, column_types
from tallyhouse.sources.files import make_folder, glob_paths, qualify_path

_BUCKET_MARKER_PREFIX = "_buckets_"

# A partition column cannot be a bucket column, and Spark uses buckets only if they cover the whole
# join key. The data files therefore store a copy of the partition value.
_PARTITION_COPY = "partition_copy"


@dataclass(frozen=True)
class BucketLayout:
    """The layout of the partitioned table at ``path``, with ``count`` buckets per partition."""

    spark: SparkSession
    path: str
    layout: TableSpec
    count: int

    @classmethod
    def of(cls, spark: SparkSession, path: str, spec: TableSpec) -> Self | None:
        """Return the table's bucket layout, or ``None`` if it is not bucketed."""
        markers = (
            glob_paths(spark, f"{path}/{_BUCKET_MARKER_PREFIX}*") if spec.by_key else []
        )
        return (
            cls(spark, path, spec, int(markers[0].rpartition(_BUCKET_MARKER_PREFIX)[2]))
            if markers
            else None
        )

    def declare(self) -> None:
        """Create the bucket count marker for a table that has not been written yet."""
        if (
            not (self.layout.by_key and self.layout.partition in self.layout.key)
            or self.count < 1
        ):
            raise ValueError(f"{self.path} cannot be cut into {self.count} buckets")
        make_folder(self.spark, f"{self.path}/{_BUCKET_MARKER_PREFIX}{self.count}")

    def scan(self, partition_filter: Column) -> DataFrame:
        """Read the matching partitions through the catalog, so Spark can use their bucketing."""
        table_name = self._catalog_name()
        self.spark.sql(f"MSCK REPAIR TABLE {table_name} SYNC PARTITIONS")
        columns = [
            F.col(self._in_files(col)).alias(col)
            for col in column_types(self.layout.ddl)
        ]
        return self.spark.table(table_name).filter(partition_filter).select(*columns)

    def arranged(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` to one task per bucket, giving one file per bucket and partition."""
        with_copy_df = df.withColumn(_PARTITION_COPY, F.col(self.layout.partition))
        columns = self.spark.table(self._catalog_name()).columns
        return with_copy_df.repartition(self.count, *self.layout.key).select(*columns)

    def write(self, bucketed_df: DataFrame, mode: str) -> None:
        """Write the output of :meth:`arranged`, appending to or overwriting its partitions."""
        bucketed_df.write.insertInto(
            self._catalog_name(), overwrite=mode == "overwrite"
        )

    def _in_files(self, column: str) -> str:
        return _PARTITION_COPY if column == self.layout.partition else column

    def _catalog_name(self) -> str:
        location = qualify_path(self.spark, self.path)
        name = f"tallyhouse_{hashlib.sha256(location.encode()).hexdigest()[:24]}_{self.count}"
        key = ", ".join(map(self._in_files, self.layout.key))
        escaped = location.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {name} ({self.layout.ddl}, {_PARTITION_COPY} int) USING parquet
            OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({self.layout.partition})
            CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.count} BUCKETS LOCATION '{escaped}'"""
        )
        return name
