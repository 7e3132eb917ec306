"""Find benchmark items inside documents by size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is tiny between a short item and a long document. Items
are therefore partitioned by size, as in LSH Ensemble (Zhu et al., VLDB 2016), and each partition
searches sliding windows of twice its size with 50% overlap. A quoted item falls entirely within one
window, where containment implies a lower bound on similarity. That bound determines the number of
hash functions (see :mod:`tallyhouse.llm.sketches`). Every candidate is then verified on its text.

Items are sketched on the executors. A single corpus scan then sketches each window and keeps the
few documents that pass a Bloom filter of the item sketches. Only those are joined to the items.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import sketches
from tallyhouse.llm.expressions import let
from tallyhouse.llm.frames import (
    select_id_and_text,
    map_batches,
    whole_text,
    exclude_ids,
)
from tallyhouse.operators.keyed import join_aggregate, add_optimizer_barrier
from tallyhouse.runtime import materialize, materialize_as_table


def find_benchmark_items(
    docs: DataFrame,
    items: DataFrame,
    shingle_size: int = 5,
    min_percent: int = 80,
    miss_rate: float = 1e-6,
    filter_bytes: int = 64 << 20,
) -> DataFrame:
    """Find documents that contain at least ``min_percent`` of an item's distinct word shingles.

    ``items`` has ``item_id`` and ``text`` columns. Case and ASCII punctuation are ignored. An item
    with fewer than ``shingle_size`` words is a single shingle and must appear in full. There are no
    false positives, and a contiguously quoted item is missed with probability at most ``miss_rate``.
    The only broadcast is a Bloom filter of at most ``filter_bytes``; its size never affects results.

    Returns one row per matching ``docs`` row and distinct item: ``doc_id``, ``item_id``,
    ``shared_shingles``, ``item_shingles`` and their ratio, ``containment``. Null ids are preserved,
    and other columns are ignored. Documents and items with no words never match.
    """
    if not (0 < min_percent <= 100 and 0 < miss_rate < 1):
        raise ValueError(
            "percent must lie between 1 and 100, and miss_rate between 0 and 1"
        )
    num_hashes = sketches.required_hash_count(min_percent, miss_rate)
    sketched_items = map_batches(
        items.select(
            F.col("item_id").cast("long"), whole_text().alias("text")
        ).distinct(),
        partial(sketches.sketch_items, shingle_size, min_percent, num_hashes),
        f"item_id long, words string, width int, marks {sketches.MARKS_SCHEMA}",
    )
    sketched_items = _numbered(sketched_items, "item")
    item_hashes = sketched_items.select("item", "width", F.inline("marks"))
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _wanted(item_hashes, filter_bytes)
    )

    def scan_batch(ids: pa.Array, texts: pa.Array) -> tuple:
        return sketches.sketch_windows(
            shingle_size, num_hashes, bloom_filter.value, ids, texts
        )

    schema = f"doc_id long, text string, marks {sketches.MARKS_SCHEMA}"
    candidate_docs = _numbered(
        map_batches(select_id_and_text(docs), scan_batch, schema), "suspect"
    )
    collisions = (
        candidate_docs.select(
            "suspect", F.inline("marks").alias("stride", "shingle", "lowest_under")
        )
        .join(item_hashes, ["stride", "shingle"])
        .filter("lowest_under & functions != 0")
    )
    pairs = collisions.select("suspect", "item").distinct()
    return _verify_candidates(
        pairs.join(sketched_items, "item").join(
            candidate_docs.hint("merge"), "suspect"
        ),
        min_percent,
    )


def build_contamination_report(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Flag each row of ``docs`` as ``contaminated`` if its id is in ``matches``, with details.

    ``n_items`` is the number of distinct items found. ``item_id`` and ``containment`` describe the
    item with the highest containment, with ties broken by smallest id. Rows with a null id are
    never flagged.
    """
    best_match = F.min(F.struct((-F.col("containment")).alias("rank"), "item_id"))
    match_stats = matches.groupBy("doc_id").agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"),
        best_match["item_id"].alias("item_id"),
        F.max("containment").alias("containment"),
    )
    report = join_aggregate(docs.select("doc_id"), match_stats, "doc_id").fillna(
        0, ["n_items", "containment"]
    )
    return report.selectExpr(
        "doc_id", "n_items > 0 AS contaminated", *match_stats.columns[1:]
    )


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose id is null or appears in ``matches``."""
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    return exclude_ids(docs_with_id, materialize(matches.select("doc_id")))


def _numbered(rows: DataFrame, name: str) -> DataFrame:
    """Materialize ``rows`` with a surrogate key, since source ids may be null or duplicated."""
    return materialize_as_table(rows.withColumn(name, F.monotonically_increasing_id()))


def _wanted(item_hashes: DataFrame, filter_bytes: int) -> sketches.SketchFilter:
    """Build the Bloom filter on the executors, with 64 bits per hash up to ``filter_bytes``."""
    group_counts = item_hashes.groupBy("width", "stride").count().collect()
    bits = np.zeros(
        max(min(sum(row[2] for row in group_counts), filter_bytes // 8), 1), np.int64
    )
    num_words = len(bits)

    def compute_positions(shingles: pa.Array) -> np.ndarray:
        probes = range(sketches.FILTER_PROBES)
        return np.hstack(
            [
                sketches.bloom_filter_positions(shingles.to_numpy(), n, num_words)
                for n in probes
            ]
        )

    positions_df = map_batches(
        item_hashes.select("shingle"), compute_positions, "word int, bit long"
    )
    word_indices, bitmasks = (
        positions_df.groupBy("word").agg(F.bit_or("bit")).toArrow().columns
    )
    bits[word_indices.to_numpy()] = bitmasks.to_numpy()
    return sketches.SketchFilter([row[:2] for row in group_counts], bits)


def _verify_candidates(pairs: DataFrame, min_percent: int) -> DataFrame:
    def build_shingles(words: Column) -> Column:
        def build_shingle(start: Column) -> Column:
            return F.format_string(
                " %s ", F.array_join(F.slice(words, start, "width"), " ")
            )

        return F.transform(
            F.sequence(F.lit(1), F.size(words) - F.col("width") + 1), build_shingle
        )

    def count_shared_shingles(text: Column) -> Column:
        return F.size(F.filter("shingles", lambda shingle: text.contains(shingle)))

    shingled_df = pairs.withColumn(
        "shingles", F.array_distinct(let(F.split("words", " "), build_shingles))
    )
    counts_df = shingled_df.select(
        *("doc_id", "item_id"),
        let(F.concat(F.lit(" "), "text", F.lit(" ")), count_shared_shingles)
        .cast("long")
        .alias("shared_shingles"),
        F.size("shingles").cast("long").alias("item_shingles"),
    )
    matches = add_optimizer_barrier(counts_df).filter(
        f"100 * shared_shingles >= {min_percent} * item_shingles"
    )
    return matches.withColumn(
        "containment", F.col("shared_shingles") / F.col("item_shingles")
    )
