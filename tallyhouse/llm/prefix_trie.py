"""Build a trie of conversation prefixes to find shared prefixes and the savings from caching them.

A node is a distinct sequence of leading turns, identified by a 128-bit hash. Texts are hashed
map-side. No stage collects a whole conversation, or all of a node's conversations or children, in
one task.

Subtree totals are computed with a *depth-band roll-up*. Exploding each node to all its ancestors
would be quadratic in the depth, and propagating level by level would take one round per level.
Instead, the trie is split into bands of a fixed height:

1. The nodes of each band are aggregated into their band root.
2. The band roots form a tree whose depth is divided by the band height. Rolling it up recursively
   gives their full subtree totals.
3. Each node is exploded to its ancestors within the band, and each band root, with its full totals,
   to its ancestors in the band above.

The fan-out per row is bounded by the band height, and the number of rounds is the logarithm of the
depth to that base.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.frames import whole_text
from tallyhouse.operators.keyed import with_match_flag, join_aggregate
from tallyhouse.operators.ordering import with_row_number
from tallyhouse.runtime import materialize_as_table

_HASH_HALVES = ("high", "low")
_TOTAL_COLUMNS = ("n_leaves", "saved_tokens")


class PrefixTrie(NamedTuple):
    """A trie's ``nodes``, and its ``endings``, which map each ``conv_id`` to its last ``node``.

    ================== ==========================================================================
    ``node``           hash of the node's prefix
    ``conv_id``        smallest id among the conversations that start with the prefix
    ``depth``          number of turns in the prefix; 0 for the root
    ``parent_conv_id`` the parent's ``conv_id``; null for the root
    ``n_convs``        number of conversations that start with the prefix
    ``n_children``     number of distinct next turns
    ``tokens``         token count of the prefix's last turn
    ``n_leaves``       number of leaves in the subtree, which includes the node itself
    ``saved_tokens``   subtree tokens saved by processing each node once, not per conversation
    ================== ==========================================================================
    """

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    count_tokens: Callable[[Column], Column] = F.octet_length,
    band_height: int = 16,
    stretch_turns: int = 4096,
) -> PrefixTrie:
    """Build the trie from ``conv_id``, ``turn``, ``role`` and ``text``, ignoring other columns.

    ``conv_ids`` may list additional conversations, which have no turns and end at the root.
    ``count_tokens`` defaults to the length in UTF-8 bytes. A task processes each conversation in
    chunks of at most ``stretch_turns`` turns. Neither that nor ``band_height`` affects the result.

    Turns are ordered by ``turn`` with nulls first, with ties broken by role and text; a duplicate
    row counts as another turn. A null role or text is treated as empty, and rows with a null
    ``conv_id`` are dropped. If there are no conversations, the trie is empty and has no root.
    """
    if band_height < 2:
        raise ValueError("a band must be at least two nodes high")
    turn_hashes = materialize_as_table(_hash_turns(turns, count_tokens))
    all_conv_ids = turn_hashes.filter("depth = 1").select("conv_id")
    if conv_ids is not None:
        all_conv_ids = all_conv_ids.union(
            conv_ids.select("conv_id").dropna()
        ).distinct()
    root_rows = all_conv_ids.withColumns(
        {
            "depth": F.lit(0),
            "node": _node_id(lambda _: F.lit(0).cast("long")),
            "tokens": F.lit(0),
        }
    )
    paths = materialize_as_table(
        _build_paths(turn_hashes, stretch_turns).unionByName(
            root_rows, allowMissingColumns=True
        )
    )
    nodes = materialize_as_table(_build_nodes(paths))

    node_metrics = nodes.select(
        "node",
        "conv_id",
        (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("tokens")).alias("saved_tokens"),
    )
    max_depth = nodes.agg(F.max("depth")).first()[0] or 0
    totals = _compute_subtree_totals(paths, node_metrics, max_depth, band_height).drop(
        "conv_id"
    )
    parents = nodes.selectExpr("node AS parent", "conv_id AS parent_conv_id")
    enriched_nodes = join_aggregate(nodes.join(totals, "node"), parents, "parent").drop(
        "parent"
    )
    endings = paths.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    return PrefixTrie(enriched_nodes, endings)


def _hash_turns(
    turns: DataFrame, count_tokens: Callable[[Column], Column]
) -> DataFrame:
    """Number and hash each turn with its ``depth``. Only tie-breaking texts are shuffled."""
    turn_key = ["conv_id", "turn"]
    valid_turns = turns.filter(F.isnotnull("conv_id")).select(
        F.col("conv_id").cast("long"),
        "turn",
        *(whole_text(name).alias(name) for name in ("role", "text")),
    )
    duplicate_keys = materialize_as_table(
        valid_turns.groupBy(*turn_key).count().filter("count > 1")
    )
    hashed = with_match_flag(valid_turns, duplicate_keys, turn_key, "tied").select(
        *turn_key,
        F.when(F.col("tied"), F.struct("role", "text")).alias("tie"),
        count_tokens(F.col("text")).cast("long").alias("tokens"),
        *(F.xxhash64(F.lit(half), "role", "text").alias(half) for half in _HASH_HALVES),
    )
    numbered = with_row_number(
        materialize_as_table(hashed), ["turn", "tie"], "depth", ["conv_id"]
    )
    positional_hashes = [F.xxhash64("depth", half).alias(half) for half in _HASH_HALVES]
    return numbered.select("conv_id", "depth", "tokens", *positional_hashes)


def _node_id(get_half: Callable[[str], Column]) -> Column:
    return F.unhex(
        F.concat(*(F.lpad(F.hex(get_half(half)), 16, "0") for half in _HASH_HALVES))
    )


def _build_paths(turn_hashes: DataFrame, stretch_turns: int) -> DataFrame:
    """Compute the ``node`` and ``parent`` ids for each turn.

    A node's hash is the XOR of its turn hashes. Unlike a chained hash, this can be computed per
    chunk (``stretch``), seeding each chunk with the cumulative XOR of the full chunks before it.
    """
    chunk_key = ["conv_id", "stretch"]
    turn_hashes = turn_hashes.withColumn(
        "stretch", F.expr(f"(depth - 1) div {stretch_turns}")
    )
    chunk_hashes = turn_hashes.groupBy(*chunk_key).agg(
        F.count("*").alias("turns"),
        *(F.bit_xor(half).alias(half) for half in _HASH_HALVES),
    )
    chunk_window = Window.partitionBy("conv_id").orderBy("stretch")
    carries = chunk_hashes.filter(F.col("turns") == stretch_turns).select(
        "conv_id",
        (F.col("stretch") + 1).alias("stretch"),
        *(
            F.bit_xor(half).over(chunk_window).alias(f"carried_{half}")
            for half in _HASH_HALVES
        ),
    )
    turn_window = Window.partitionBy(*chunk_key).orderBy("depth")
    prefix_hashes = {
        f"to_{half}": F.bit_xor(half)
        .over(turn_window)
        .bitwiseXOR(F.zeroifnull(f"carried_{half}"))
        for half in _HASH_HALVES
    }
    return (
        turn_hashes.join(carries, chunk_key, "left")
        .withColumns(prefix_hashes)
        .select(
            *("conv_id", "depth", "tokens"),
            _node_id(lambda half: F.col(f"to_{half}")).alias("node"),
            _node_id(lambda half: F.col(f"to_{half}").bitwiseXOR(F.col(half))).alias(
                "parent"
            ),
        )
    )


def _build_nodes(paths: DataFrame) -> DataFrame:
    nodes = paths.groupBy("node", "parent", "depth", "tokens").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")
    )
    by_parent = nodes.groupBy(F.col("parent").alias("node"))
    child_counts = by_parent.agg(F.count("*").alias("n_children"))
    return nodes.join(child_counts, "node", "left").fillna(0, ["n_children"])


def _compute_subtree_totals(
    paths: DataFrame, node_metrics: DataFrame, max_depth: int, height: int
) -> DataFrame:
    """Sum ``node_metrics`` over each subtree, looking up a node's ancestors in ``paths``."""
    parent_band = F.expr(f"(depth + {height - 1}) div {height}")
    band_window = Window.partitionBy("conv_id", parent_band).orderBy("depth")
    banded = paths.select(
        *("conv_id", "depth", "node"),
        F.collect_list("parent").over(band_window).alias("above"),
    )
    nodes = to_propagate = materialize_as_table(
        banded.join(node_metrics, ["conv_id", "node"])
    )
    if max_depth >= height:
        is_root = F.col("depth") % height == 0
        ancestor_root = F.get("above", 0)
        band_totals = _sum_by_node(
            nodes, F.when(is_root, F.col("node")).otherwise(ancestor_root)
        )
        root_columns = {"depth": F.expr(f"depth div {height}"), "parent": ancestor_root}
        root_paths = materialize_as_table(
            banded.filter(is_root).withColumns(root_columns).drop("above")
        )
        root_totals = _compute_subtree_totals(
            root_paths, band_totals, max_depth // height, height
        )
        roots = (
            nodes.filter(is_root)
            .drop(*_TOTAL_COLUMNS)
            .join(root_totals, ["conv_id", "node"])
        )
        to_propagate = nodes.filter(~is_root).unionByName(roots)
    propagated = to_propagate.withColumn("node", F.explode("above"))
    return _sum_by_node(nodes.unionByName(propagated), F.col("node"))


def _sum_by_node(metrics: DataFrame, node: Column) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in _TOTAL_COLUMNS]
    return metrics.groupBy(node.alias("node")).agg(
        F.min("conv_id").alias("conv_id"), *sums
    )
