"""Tests for the conversation prefix trie. All conversations are synthetic."""

import hashlib
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.plans import build_trie_report
from tallyhouse.llm.prefix_trie import build_prefix_trie
from tests.llm.corpora import table, with_conflicting_columns
from tests.support import values


def create_turns_df(spark, rows):
    turns_df = table(spark, rows, "conv_id long, turn long, role string, text string")
    return with_conflicting_columns(turns_df, "depth", "node", "tied")


def group_ordered_turns(rows):
    """Map each conversation ID to a tuple of its (role, text) pairs in turn order."""
    sorted_turns = sorted(
        (c, n is not None, n, role or "", text or "") for c, n, role, text in rows
    )
    conversations = defaultdict(tuple)
    for conv_id, _, _, role, text in sorted_turns:
        conversations[conv_id] += ((role, text),)
    return dict(conversations)


def build_expected_trie(conversations):
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
    child_counts = defaultdict(int)
    leaf_counts = defaultdict(int)
    saved_tokens = defaultdict(int)
    for node in filter(None, ids_by_prefix):
        child_counts[node[:-1]] += 1
    for node, conv_ids in ids_by_prefix.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not child_counts[node]
            saved_tokens[node[:depth]] += (
                (len(conv_ids) - 1) * len(node[-1][1].encode()) if node else 0
            )

    def build_row(node, conv_ids):
        terminal_ids = ",".join(
            str(conv_id) for conv_id in conv_ids if conversations[conv_id] == node
        )
        parent_id = ids_by_prefix[node[:-1]][0] if node else None
        counts = (
            len(conv_ids),
            child_counts[node],
            leaf_counts[node],
            saved_tokens[node],
        )
        return (
            conv_ids[0],
            len(node),
            parent_id,
            *counts,
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )

    return sorted(build_row(node, conv_ids) for node, conv_ids in ids_by_prefix.items())


@pytest.mark.parametrize(("band_height", "stretch_turns"), [(3, 5), (16, 4096)])
def test_branching_conversations_match_reference_trie(
    spark, spread_out, band_height, stretch_turns
):
    random, conversations = Random(12), [[]]
    for _ in range(60):
        base_turns = random.choice(conversations)
        new_turns = random.choices(
            ["yes", "né", "😀", ""], k=random.choice([0, 1, 3, 16])
        )
        conversations.append(
            base_turns[: random.choice([99, random.randint(0, len(base_turns))])]
            + new_turns
        )
    conv_ids = random.sample(range(-300_000, 300_000), len(conversations))
    rows = [
        (conv_id, 10 * turn - 20, ["user", "assistant"][turn % 2], text)
        for conv_id, conversation in zip(conv_ids, conversations)
        for turn, text in enumerate(conversation)
    ]
    random.shuffle(rows)
    conv_ids_df = table(spark, [(conv_id,) for conv_id in conv_ids], "conv_id long")
    trie = build_prefix_trie(
        create_turns_df(spark, rows),
        conv_ids_df,
        band_height=band_height,
        stretch_turns=stretch_turns,
    )
    assert max(map(len, conversations)) > 32
    assert values(build_trie_report(trie)) == build_expected_trie(
        dict.fromkeys(conv_ids, ()) | group_ordered_turns(rows)
    )


def test_handles_edge_case_rows(spark):
    long_text = "é" * 2_000_000
    rows = [
        *[
            (1, None, "user", "b"),
            (1, None, "user", "a"),
            (1, 0, None, None),
            (1, 0, "", ""),
        ],
        *[
            (2, 5, "user", "a"),
            (2, 6, "user", "b"),
            (3, 0, "use", "ra"),
            (4, 0, "tool", "a"),
        ],
        *[
            (5, 0, "user", long_text),
            (6, 0, "user", long_text),
            (7, 0, "user", f"{long_text}!"),
        ],
    ]
    report_df = build_trie_report(
        build_prefix_trie(create_turns_df(spark, [*rows, (None, 0, "user", "a")]))
    )
    assert values(report_df) == build_expected_trie(group_ordered_turns(rows))
    assert values(report_df.filter("depth = 0"), "n_convs", "saved_tokens") == [
        (7, 4_000_002)
    ]


def test_empty_input_returns_no_nodes(spark):
    assert build_trie_report(build_prefix_trie(create_turns_df(spark, []))).count() == 0


def test_deep_trie_does_not_explode_nodes_to_all_ancestors(spark):
    turns_df = spark.range(200_000).selectExpr(
        "id % 2 AS conv_id",
        "id AS turn",
        "'user' AS role",
        "if(id = 199999, 'x', 'a b') AS text",
    )
    trie = build_prefix_trie(
        turns_df, count_tokens=lambda text: F.size(F.split(text, " "))
    )
    mismatch_condition = (
        "saved_tokens != 2 * (100000 - greatest(depth, 1)) OR n_leaves != n_convs"
    )
    assert values(
        trie.nodes.agg(F.count("*"), F.count_if(F.expr(mismatch_condition)))
    ) == [(100_002, 0)]
