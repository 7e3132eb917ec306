"""Exact deduplication using an extendible hash index on shared storage (Fagin et al., TODS 1979).

The index is a folder with two Parquet tables. ``directory`` maps the leading bits of a text's hash
(its *key*) to a bucket. ``pages`` stores the bucket entries, one file per page, sorted by key.
Each page is written by a single task, which groups entries with the same key into a *chain* and
compares their bytes, so hash collisions never merge different texts.

Splitting a bucket cannot shrink the chain of a heavily duplicated text. Such hot keys are salted
across overflow pages, and only the entries each page keeps are compared again. The implementation
uses only Spark SQL.
"""

from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.frames import create_literal_df, collapse_whitespace, whole_text
from tallyhouse.runtime import new_shared_path, materialize, get_shuffle_partitions

# Bounds the broadcast directory to 2 ** MAX_DEPTH slots of six numeric columns each.
MAX_DEPTH = 21

_ENTRY_BYTES = 64
_MIN_PAGE_BYTES = 64 << 10


class Bucket(NamedTuple):
    """A bucket of keys sharing a ``depth``-bit ``prefix``; ``hot_key`` has the largest chain."""

    prefix: int
    depth: int
    hot_key: int
    overflow_pages: int


@dataclass(frozen=True)
class HashIndex:
    """A hash index written to ``folder`` by :func:`build_index`.

    Texts are compared after collapsing each run of ASCII whitespace to one space, with null treated
    as empty. Among duplicates, the row with the smallest ``doc_id`` is kept (nulls sort last).
    Every row gets its own entry, so exactly one of several identical rows is kept.
    """

    spark: SparkSession
    folder: str
    key_bits: int = 63

    def directory(self) -> DataFrame:
        """Read each used ``slot`` with its bucket's ``depth``, first ``page`` and overflow info."""
        return self.spark.read.parquet(f"{self.folder}/directory")

    def pages(self) -> DataFrame:
        """Read all entries with their per-page deduplication results."""
        return self.spark.read.parquet(f"{self.folder}/pages")

    def verdicts(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per row."""
        return _resolve_overflow_pages(self.pages()).select(
            "doc_id", "keep_id", "group_size", "kept", "text_sha256"
        )

    def documents(self) -> DataFrame:
        """Return the deduplicated rows, preserving all input columns regardless of their names."""
        return _resolve_overflow_pages(self.pages()).filter("kept").select("document.*")

    def look_up(self, docs: DataFrame) -> DataFrame:
        """Return each ``doc_id`` in ``docs`` with the ``keep_id`` of its text, or null if unseen.

        Only the pages that the directory lists for the queried keys are read.
        """
        text = _normalize_text("text")
        directory = self.directory()
        query_df = docs.select(
            "doc_id", _key(text, self.key_bits).alias("key"), text.alias("text")
        )
        depth = directory.agg(F.max("global_depth")).first()[0] or 0
        slots = query_df.select(
            F.shiftright("key", self.key_bits - depth).alias("slot")
        ).distinct()
        buckets = (
            directory.join(slots, "slot").select("page", "overflow_pages").distinct()
        )
        page_ids = [
            page + offset
            for page, overflow in buckets.collect()
            for offset in range(1 + overflow)
        ]
        deduped_df = _resolve_overflow_pages(
            self.pages().filter(F.col("page").isin(page_ids))
        ).filter("kept")
        lookup_df = deduped_df.select(
            "key", _normalize_text("document.text").alias("text"), "keep_id"
        )
        return query_df.join(lookup_df, ["key", "text"], "left").select(
            "doc_id", "keep_id"
        )


def build_index(
    docs: DataFrame,
    folder: str | None = None,
    page_bytes: int = 128 << 20,
    key_bits: int = 63,
) -> HashIndex:
    """Build an index of ``docs`` in a new ``folder``, by default on the cluster's shared storage.

    The texts are read twice and shuffled once. Pages hold at most about twice ``page_bytes``, and
    are made smaller if needed to give every shuffle partition a page. Reducing ``key_bits``
    lengthens chains but does not change the results. Empty input produces an empty index.
    """
    spark = docs.sparkSession
    index = HashIndex(spark, folder or new_shared_path(spark, "hash-index"), key_bits)
    keyed_df = docs.select(
        F.struct("*").alias("document"), _normalize_text("text").alias("text")
    )
    keyed_df = keyed_df.withColumn("key", _key(F.col("text"), key_bits))
    load = F.sum(F.octet_length("text") + _ENTRY_BYTES).alias("load")
    buckets = _split_overfull_buckets(
        materialize(keyed_df.groupBy("key").agg(load)), page_bytes, key_bits
    )

    depth = max((bucket.depth for bucket in buckets), default=0)
    _build_directory(spark, buckets, depth).write.parquet(f"{index.folder}/directory")
    slotted_df = keyed_df.select(
        "document", "key", F.shiftright("key", key_bits - depth).alias("slot")
    )
    is_overflow = (F.col("key") == F.col("hot_key")) & (F.col("overflow_pages") > 0)
    salt = F.pmod(
        F.xxhash64("document.doc_id", F.spark_partition_id()), "overflow_pages"
    )
    page = F.col("page") + F.when(is_overflow, salt + 1).otherwise(0)
    routed_df = slotted_df.join(F.broadcast(index.directory()), "slot").select(
        page.cast("int").alias("page"), is_overflow.alias("overflow"), "key", "document"
    )
    num_pages = sum(1 + bucket.overflow_pages for bucket in buckets)
    entries_df = _deduplicate_pages(
        routed_df.repartitionById(max(num_pages, 1), "page")
    )
    entries_df.write.parquet(f"{index.folder}/pages", compression="zstd")
    return index


def _normalize_text(column: str) -> Column:
    return collapse_whitespace(whole_text(column))


def _key(text: Column, key_bits: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(text), 64 - key_bits)


def _split_overfull_buckets(
    key_loads_df: DataFrame, page_bytes: int, key_bits: int
) -> list[Bucket]:
    """Double the directory and split overfull buckets until none remain or depth is exhausted.

    A bucket is overfull if it exceeds the page capacity even without its largest chain. Doubling
    starts at the last depth where the average bucket is too large. Each pass collects one row per
    slot to the driver.
    """
    total_bytes = key_loads_df.agg(F.sum("load")).first()[0] or 0
    partition_bytes = max(
        total_bytes // get_shuffle_partitions(key_loads_df.sparkSession),
        _MIN_PAGE_BYTES,
    )
    capacity = min(page_bytes, partition_bytes)
    max_depth = min(MAX_DEPTH, key_bits)
    depth = min(max(total_bytes // capacity, 1).bit_length() - 1, max_depth)
    buckets = []
    pending_prefixes = set(range(1 << depth))
    while pending_prefixes:
        slots = key_loads_df.groupBy(F.shiftright("key", key_bits - depth))
        slot_loads = slots.agg(F.sum("load"), F.max(F.struct("load", "key"))).collect()
        child_prefixes = set()
        for prefix, load, hot_chain in slot_loads:
            if prefix not in pending_prefixes:
                continue
            if load - hot_chain.load > capacity and depth < max_depth:
                child_prefixes |= {2 * prefix, 2 * prefix + 1}
            else:
                overflow_pages = (
                    -(-hot_chain.load // capacity) if hot_chain.load > capacity else 0
                )
                buckets.append(Bucket(prefix, depth, hot_chain.key, overflow_pages))
        pending_prefixes = child_prefixes
        depth = depth + 1
    return sorted(
        buckets, key=lambda bucket: bucket.prefix << (key_bits - bucket.depth)
    )


def _build_directory(
    spark: SparkSession, buckets: list[Bucket], depth: int
) -> DataFrame:
    """Map slots to buckets. A bucket shallower than the global ``depth`` spans multiple slots."""
    first_pages = accumulate(
        (1 + bucket.overflow_pages for bucket in buckets), initial=0
    )
    records = [
        bucket._asdict() | {"page": page} for bucket, page in zip(buckets, first_pages)
    ]
    schema = "prefix long, depth int, hot_key long, overflow_pages long, page int"
    slots_expr = f"sequence(prefix << ({depth} - depth), ((prefix + 1) << ({depth} - depth)) - 1)"
    buckets_df = create_literal_df(spark, records, schema)
    slots_df = buckets_df.withColumn("slot", F.explode(F.expr(slots_expr))).drop(
        "prefix"
    )
    return slots_df.withColumn("global_depth", F.lit(depth))


def _deduplicate_pages(routed_df: DataFrame) -> DataFrame:
    """Sort each page by key and normalized text, and keep one document per distinct text."""
    entries_df = routed_df.select(
        "*",
        "document.doc_id",
        _normalize_text("document.text").alias("text"),
        F.xxhash64("document.text").alias("spacing"),
    )
    return (
        entries_df.withColumns(
            _dedup_columns(["page", "key", "text"], "spacing", F.lit(1))
        )
        .withColumn("text_sha256", F.sha2("text", 256))
        .withColumn("document", F.when(F.col("kept"), F.col("document")))
        .drop("text", "spacing")
    )


def _resolve_overflow_pages(pages_df: DataFrame) -> DataFrame:
    """Deduplicate across overflow pages and return all entries with their final results."""
    overflow_df = pages_df.filter("overflow")
    join_keys = ["page", "key", "text_sha256"]
    candidates_df = overflow_df.filter("kept").withColumn(
        "text", _normalize_text("document.text")
    )
    candidates_df = candidates_df.withColumns(
        _dedup_columns(["key", "text"], "page", F.col("group_size"))
    )
    candidates_df = candidates_df.select(
        *join_keys, "keep_id", "group_size", F.col("kept").alias("page_wins")
    )
    resolved_df = overflow_df.drop("keep_id", "group_size").join(
        candidates_df, join_keys
    )
    resolved_df = resolved_df.withColumn(
        "kept", F.col("kept") & F.col("page_wins")
    ).drop("page_wins")
    return pages_df.filter("NOT overflow").unionByName(resolved_df)


def _dedup_columns(
    partition_cols: list[str], tiebreaker: str, row_count: Column
) -> dict[str, Column]:
    ordered_window = Window.partitionBy(*partition_cols).orderBy(
        F.asc_nulls_last("doc_id"), tiebreaker
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        "keep_id": F.min("doc_id").over(full_window),
        "group_size": F.sum(row_count).over(full_window),
        "kept": F.row_number().over(ordered_window) == 1,
    }
