"""Merge-on-read for tables that support upserts and deletes by key.

Each keyed write appends a numbered *change set* to every affected partition, without rewriting
existing files::

    employee_facts.parquet/month_key=202608/part-....parquet
    employee_facts.parquet/month_key=202608/.pending=changes/change_no=7/part-....parquet

A read merges the latest change for each key with the partition's base files. Change sets are stored
inside their partition, so any overwrite of it, such as a compaction, drops them in the same step.
Other tools ignore the hidden folder and see the table as of its last compaction.
"""

import re
from collections import defaultdict
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.model import TableSpec
from tallyhouse.operators.keyed import latest_per_key, union_all
from tallyhouse.sources.files import glob_paths

HIDDEN_NAME, HIDDEN_VALUE = ".pending", "changes"


def list_change_sets(spark: SparkSession, path: str) -> dict[int, dict[int, str]]:
    """Return the table's pending change sets as ``{partition: {change_no: folder}}``."""
    change_sets = defaultdict(dict)
    for folder in glob_paths(
        spark, f"{path}/*=*/{HIDDEN_NAME}={HIDDEN_VALUE}/change_no=*"
    ):
        partition, change_no = re.search(
            r"=(-?\d+)/[^/]+/change_no=(\d+)$", folder
        ).groups()
        change_sets[int(partition)][int(change_no)] = folder
    return dict(change_sets)


def apply_change_sets(
    rows: DataFrame,
    path: str,
    spec: TableSpec,
    partitions: Collection[int] | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Merge pending change sets into the base ``rows`` read from ``partitions`` (default: all).

    Spark broadcasts the changed keys when there are few of them, which avoids shuffling ``rows``.
    Partitions without changes bypass the join. Pass the number of ``buckets`` to preserve the
    bucketing of a bucketed scan.
    """
    pending = list_change_sets(rows.sparkSession, path) if spec.by_key else {}
    if partitions is not None:
        pending = {
            value: sets for value, sets in pending.items() if value in partitions
        }
    if not pending:
        return rows
    key = list(spec.key)
    folders = [folder for sets in pending.values() for folder in sets.values()]
    reader = rows.sparkSession.read.schema(
        f"{spec.ddl}, change_no bigint, removed boolean"
    )
    changes = reader.option("basePath", path).parquet(*folders)
    changes = latest = changes.select(*rows.columns, "change_no", "removed")
    partition = F.expr(spec.partition or "0")
    # Keys are unique within a change set, so only partitions with several need deduplication.
    if to_dedupe := [value for value, sets in pending.items() if len(sets) > 1]:
        latest = latest_per_key(
            changes.filter(partition.isin(to_dedupe)), key, ["change_no"]
        )
        if len(to_dedupe) < len(pending):
            latest = latest.drop("versions").unionByName(
                changes.filter(~partition.isin(to_dedupe))
            )
    latest = latest.filter("NOT removed").select(*rows.columns)
    affected = partition.isin(list(pending))
    unchanged = rows.filter(affected).join(changes, key, "left_anti")
    return union_all(
        [
            rows.filter(~affected),
            unchanged,
            latest.repartition(buckets, *key) if buckets else latest,
        ]
    )
