"""Exact Jaccard self-join of word shingles, as a blocked sparse matrix product.

If A is the document-by-shingle incidence matrix, A times its transpose holds every pairwise
overlap. Only the tiles of that product whose set sizes allow a match are computed.

1. Identical shingle sets are deduplicated into one row.
2. Prefix filtering: each row sorts its shingles from rare to common. A match must share one of the
   first few, the *prefix*, or the overlap cannot meet the threshold (Xiao et al., WWW 2008). Rows
   with no shared prefix shingle are dropped, which removes nearly all rows that only quote a
   common passage.
3. The remaining rows are partitioned into blocks by ``family``, the first document to share most
   of their prefix, so that similar rows are co-located. Pages built from one template all have the
   same family, although few of them match, so rows that share their rarer shingles are subgrouped
   by ``clan`` and kept in one block.
4. A tile is multiplied if its two blocks share a prefix shingle and pass the size filter.

To find connected components, the diagonal tiles are computed first, each with one pivot row from
its family. Rows connected to the pivot form the family's ``core``, and tiles within a core are
skipped. The cost of a large group of near-duplicates is therefore linear in its size.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm import arrays
from tallyhouse.llm.frames import (
    filter_by_ids,
    select_id_and_text,
    map_batches,
    deduplicate_by_id,
    exclude_ids,
)
from tallyhouse.llm.incidence import compute_shared_patterns, shingle_sets
from tallyhouse.llm.tiles import link_tiles
from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.keyed import join_aggregate, add_optimizer_barrier
from tallyhouse.runtime import materialize, materialize_as_table

_LINKS = "doc_id long, root long, partners long"

# When sizing blocks, a row's weight is its shingle count divided by this value, with a minimum of 1.
_SHINGLES_PER_ROW = 1024

# A clan is considered small if this many clans of its size fit in one block.
_CLANS_PER_BLOCK = 8

# Approximate number of a pattern's blocks that one task pairs with all the other blocks.
_BLOCKS_PER_LANE = 64


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    count_links: bool = False,
    block_rows: int = 512,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Text is split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit
    hash. A text with fewer than ``shingle_words`` words yields one shingle. A null or blank text
    has no shingles and is never linked.

    Returns one row per document with ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    id in its connected component. ``count_links`` adds ``n_links``, the number of matching
    documents. This requires every tile in a group of near-duplicates, so runtime is quadratic in
    the group's block count. Other columns are ignored. Rows with a null id are dropped, and
    duplicate ids are resolved by keeping the first row ordered by text.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must lie between 1 and 100")
    texts = select_id_and_text(deduplicate_by_id(docs))
    return _run_similarity_join(texts, shingle_words, percent, count_links, block_rows)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, block_rows: int = 512
) -> DataFrame:
    """Keep the lowest-id document of each :func:`jaccard_join` component, with all its columns."""
    docs = deduplicate_by_id(docs)
    components = _run_similarity_join(
        select_id_and_text(docs), shingle_words, percent, False, block_rows
    )
    return exclude_ids(
        docs, materialize(components.filter("doc_id != component_id").select("doc_id"))
    )


def _run_similarity_join(
    texts: DataFrame, width: int, percent: int, count_links: bool, block_rows: int
) -> DataFrame:
    members = materialize_as_table(_group_identical_sets(texts, width))
    representatives = members.filter("doc_id = representative").drop("representative")
    distinct_texts = exclude_ids(texts, members.filter("doc_id != representative"))
    patterns = compute_shared_patterns(
        distinct_texts, width, representatives.agg(F.sum("size")).first()[0] or 0
    )
    candidates = _assign_block_keys(
        materialize_as_table(_candidates(patterns, representatives, percent)),
        block_rows,
    )
    shingles_df = materialize(
        map_batches(
            filter_by_ids(texts, candidates),
            partial(_build_shingle_sets, width),
            "doc_id long, shingles binary",
        )
    )
    if count_links:
        non_core_candidates = candidates.withColumn("core", F.lit(False))
        links = materialize_as_table(
            _join_all_tiles(non_core_candidates, shingles_df, percent, block_rows)
        )
    else:
        diagonal_links, flagged_candidates = _join_diagonal_tiles(
            candidates, shingles_df, percent, block_rows
        )
        links = diagonal_links.unionByName(
            _join_all_tiles(flagged_candidates, shingles_df, percent, block_rows)
        )

    roots = find_connected_components(links.selectExpr("doc_id AS a", "root AS b"))
    result = members.join(
        roots.withColumnRenamed("node", "representative"), "representative", "left"
    )
    columns = [
        "doc_id",
        "size AS n_shingles",
        "coalesce(root, representative) AS component_id",
    ]
    if count_links:
        grouped_links = links.groupBy(F.col("doc_id").alias("representative"))
        result = join_aggregate(
            result,
            grouped_links.agg(F.sum("partners").alias("partners")),
            "representative",
        )
        columns.append("coalesce(partners, 0) + copies - 1 AS n_links")
    return result.selectExpr(*columns)


def _build_shingle_sets(
    width: int, ids: pa.Array, texts: pa.Array
) -> tuple[pa.Array, pa.Array]:
    sizes, hashes = shingle_sets(texts, width)
    return ids, arrays.to_binary_array(
        arrays.counts_to_offsets(sizes) * 8, hashes.view(np.uint8)
    )


def _group_identical_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return each document's set ``size``, and the lowest id and count of documents with that set."""

    def compute_digests(ids: pa.Array, batch: pa.Array):
        packed_sets = _build_shingle_sets(width, ids, batch)[1].to_pylist()
        return (
            ids,
            [len(packed) // 8 for packed in packed_sets],
            [xxhash.xxh3_128_digest(packed) for packed in packed_sets],
        )

    hashed = map_batches(
        texts, compute_digests, "doc_id long, size long, digest binary"
    )
    empty_set_key = F.when(F.col("size") == 0, F.col("doc_id")).otherwise(0)
    hashed = materialize(hashed.withColumn("own", empty_set_key))
    representatives = hashed.groupBy("digest", "own").agg(
        F.min("doc_id").alias("representative"), F.count("*").alias("copies")
    )
    return join_aggregate(hashed, representatives, ["digest", "own"], "inner").drop(
        "digest", "own"
    )


def _candidates(patterns: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """Return the rows that share a ``prefix`` shingle, with their ``family`` and ``clan`` keys.

    If a pattern is the first that two rows share, their overlap is bounded by the shingles
    remaining in either row from that pattern on. ``reach`` is ``percent`` times the largest
    partner size this bound allows. A row gets a ``clan`` only if its common patterns alone cannot
    match a row of the same size. The clan is the leader of its highest-weight rare pattern, where
    rare means at most half as frequent as the row's most common pattern.
    """
    frequency_desc_window = Window.partitionBy("doc_id").orderBy(
        F.desc("frequency"), F.desc("pattern")
    )
    remaining = F.sum("weight").over(
        frequency_desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    reach = (100 + percent) * F.col("remaining") - percent * F.col("size")
    leader_weight = F.sum("weight").over(Window.partitionBy("doc_id", "leader"))
    is_rare = 2 * F.col("frequency") <= F.max("frequency").over(
        Window.partitionBy("doc_id")
    )
    needs_rare_pattern = F.bool_and(
        F.col("is_rare") | (F.col("reach") < percent * F.col("size"))
    )
    top_rare_pattern = F.max(F.when(F.col("is_rare"), F.struct("weight", "leader")))
    return (
        patterns.withColumn("remaining", remaining)
        .join(rows, "doc_id")
        .filter(100 * F.col("remaining") >= percent * F.col("size"))
        .withColumns({"reach": reach, "led": leader_weight, "is_rare": is_rare})
        .groupBy("doc_id", "size", "copies")
        .agg(
            F.max(F.struct("led", "leader"))["leader"].alias("family"),
            F.when(needs_rare_pattern, top_rare_pattern["leader"]).alias("clan"),
            F.max("remaining").alias("shared"),
            F.collect_list(F.struct("pattern", "reach")).alias("prefix"),
        )
    )


def _assign_block_keys(candidates: DataFrame, block_rows: int) -> DataFrame:
    """Add the block hash key ``seat``, shared within a small clan. Large clans become families."""
    clan_weights = candidates.groupBy("clan").agg(_total_row_weight().alias("weight"))
    large_clans = clan_weights.filter(
        F.col("weight") > max(block_rows / _CLANS_PER_BLOCK, 2)
    )
    is_small = F.isnull("weight")
    key_columns = {
        "family": F.when(is_small, F.col("family")).otherwise(F.col("clan")),
        "seat": F.coalesce(F.when(is_small, F.col("clan")), "doc_id"),
    }
    keyed = join_aggregate(candidates, large_clans, "clan").withColumns(key_columns)
    return materialize_as_table(keyed.drop("clan", "weight"))


def _total_row_weight() -> Column:
    return F.sum(F.greatest(F.col("size") / _SHINGLES_PER_ROW, F.lit(1)))


def _num_blocks(block_rows: int) -> Column:
    """Return the number of blocks to split a group of rows into."""
    return F.ceil(_total_row_weight() / block_rows).alias("parts")


def _block_index() -> Column:
    return F.pmod(F.xxhash64("seat"), "parts")


def _build_blocks(
    placed: DataFrame, shingles_df: DataFrame, first: Column
) -> DataFrame:
    """Collect the ``rows`` of each ``block``, starting with those where ``first`` is true."""
    row = F.struct((~first).alias("later"), "doc_id", "copies", "shingles")
    with_shingles = placed.join(shingles_df.hint("merge"), "doc_id")
    return with_shingles.groupBy("block").agg(
        F.sort_array(F.collect_list(row)).alias("rows")
    )


def _join_diagonal_tiles(
    candidates: DataFrame, shingles_df: DataFrame, percent: int, block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return the links within each block, and ``candidates`` with a ``core`` membership flag."""
    best_pivot = F.min(F.struct(-F.col("shared") / F.col("size"), "doc_id"))
    families = candidates.groupBy("family").agg(
        best_pivot["doc_id"].alias("pivot"), _num_blocks(block_rows)
    )
    with_pivots = join_aggregate(candidates, families, "family", "inner")
    is_pivot = F.col("doc_id") == F.col("pivot")
    all_block_indices = F.sequence(F.lit(0), F.col("parts") - 1)
    block_indices = F.when(is_pivot, all_block_indices).otherwise(
        F.array(_block_index())
    )
    assignments = with_pivots.withColumn("part", F.explode(block_indices))
    blocks = _build_blocks(
        assignments.withColumn("block", F.xxhash64("family", "part")),
        shingles_df,
        is_pivot,
    )
    links = materialize(
        map_batches(blocks.select("rows"), partial(link_tiles, percent), _LINKS)
    )
    with_roots = with_pivots.join(links.filter("doc_id != root"), "doc_id", "left")
    is_core = is_pivot | F.col("root").eqNullSafe(F.col("pivot"))
    return links, with_roots.select(*candidates.columns, is_core.alias("core"))


def _join_all_tiles(
    candidates: DataFrame, shingles_df: DataFrame, percent: int, block_rows: int
) -> DataFrame:
    """Return the links from every tile that may contain a match, skipping tiles within a core."""
    grouped = candidates.withColumn("group", F.xxhash64("family", "core"))
    with_block_counts = join_aggregate(
        grouped, grouped.groupBy("group").agg(_num_blocks(block_rows)), "group", "inner"
    )
    assignments = materialize_as_table(
        with_block_counts.withColumn("block", F.xxhash64("group", _block_index()))
    )
    tiles = materialize_as_table(_tiles_within_bounds(assignments, percent))
    used_blocks = tiles.select(
        F.explode(F.array("block", "other_block")).alias("block")
    ).distinct()
    blocks = _build_blocks(
        assignments.join(used_blocks, "block"), shingles_df, F.lit(True)
    ).hint("merge")
    other_blocks = blocks.toDF("other_block", "others")
    tiles_with_rows = tiles.join(blocks, "block").join(other_blocks, "other_block")
    off_diagonal = F.when(
        F.col("block") != F.col("other_block"), F.col("others")
    ).alias("others")
    return map_batches(
        tiles_with_rows.select("rows", off_diagonal),
        partial(link_tiles, percent),
        _LINKS,
    )


def _tiles_within_bounds(placed: DataFrame, percent: int) -> DataFrame:
    """Return the candidate ``block`` and ``other_block`` pairs, which are equal on the diagonal.

    A pattern is pruned where it fails the size filter against every block that contains it, as
    template patterns do. Blocks are then joined to whole groups first, so the pairs within a core
    are never enumerated.
    """
    block_patterns = (
        placed.select("group", "core", "block", "size", F.inline("prefix"))
        .groupBy("pattern", "group", "core", "block")
        .agg((percent * F.min("size")).alias("need"), F.max("reach").alias("reach"))
    )
    pattern_bounds = block_patterns.groupBy("pattern").agg(
        F.min("need").alias("least_need"),
        F.max("reach").alias("longest_reach"),
        F.ceil(F.count("*") / _BLOCKS_PER_LANE).alias("lanes"),
    )
    within_bounds = join_aggregate(
        add_optimizer_barrier(block_patterns), pattern_bounds, "pattern", "inner"
    ).filter("reach >= least_need AND need <= longest_reach")
    salted_blocks = within_bounds.withColumn("lane", F.pmod("block", "lanes"))
    pattern_groups = within_bounds.selectExpr(
        "pattern", "group AS other_group"
    ).distinct()
    block_group_pairs = materialize_as_table(
        salted_blocks.join(pattern_groups, "pattern").filter(
            "group < other_group OR (group = other_group AND NOT core)"
        )
    )
    join_keys = ["pattern", "other_group", "lane"]
    other_blocks = within_bounds.selectExpr(
        "pattern", *(f"{name} AS other_{name}" for name in block_patterns.columns[1:])
    )
    return (
        block_group_pairs.join(
            other_blocks.join(
                block_group_pairs.select(*join_keys).distinct(), join_keys[:2]
            ),
            join_keys,
        )
        .filter("group != other_group OR block <= other_block")
        .filter("reach >= other_need AND other_reach >= need")
        .select("block", "other_block")
        .distinct()
    )
