from collections import Counter
from itertools import combinations, pairwise
from random import Random

import numpy as np

from tallyhouse.llm import jaccard_join as joining
from tallyhouse.llm.frames import map_batches
from tallyhouse.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tallyhouse.llm.tiles import RowBlock, compute_intersection_sizes
from tallyhouse.operators.components import find_connected_components
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    assign_random_ids,
    random_words,
    table,
)
from tests.support import values


def brute_force_jaccard_clusters(rows, shingle_size=5, threshold_percent=80):
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    clusters, link_counts = {doc_id: {doc_id} for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(
            shingles[a] & shingles[b]
        ) >= threshold_percent * len(shingles[a] | shingles[b]):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    return sorted(
        (doc_id, len(shingles[doc_id]), min(clusters[doc_id]), link_counts[doc_id])
        for doc_id in shingles
    )


def build_mixed_corpus():
    random = Random(2)
    footer, texts = random_words(random, 60), []
    for num_copies in 1, 2, 3, 5, 70:
        original = random_words(random, random.randrange(80, 160))
        texts += [
            apply_random_edits(random, original, random.randrange(5))
            for _ in range(num_copies)
        ]
    window_source = random_words(random, 260)
    texts += [window_source[start : start + 100] for start in range(0, 160, 8)]
    texts += [random_words(random, random.randrange(30)) + footer for _ in range(60)]
    long_doc = random_words(random, 30_000)
    texts += [long_doc, apply_random_edits(random, long_doc, 200)]
    edge_cases = [
        None,
        None,
        "",
        " \t",
        "Ab c",
        "aB\nC",
        "Éa",
        "éa",
        "x " * 5,
        "x " * 99,
    ]
    return assign_random_ids(random, [*map(" ".join, texts), *edge_cases])


def test_components_match_brute_force_across_many_blocks(spark, small_batches):
    rows = build_mixed_corpus()
    expected = [row[:3] for row in brute_force_jaccard_clusters(rows)]
    assert values(jaccard_join(documents(spark, rows), block_rows=6)) == expected


def test_counts_each_link_once(spark):
    rows = build_mixed_corpus()
    result_df = jaccard_join(documents(spark, rows), count_links=True, block_rows=6)
    assert values(result_df) == brute_force_jaccard_clusters(rows)


def test_links_small_sets_at_similarity_threshold(spark):
    random = Random(3)
    texts = [
        " ".join(random_words(random, random.randrange(9), 30)) for _ in range(250)
    ]
    rows = assign_random_ids(random, texts)
    result_df = jaccard_join(
        documents(spark, rows), 1, 60, count_links=True, block_rows=8
    )
    assert values(result_df) == brute_force_jaccard_clusters(rows, 1, 60)


def test_large_near_duplicate_cluster_skips_cross_block_tiles(spark, monkeypatch):
    random = Random(4)
    tile_dfs = []
    tiles_within_bounds = joining._tiles_within_bounds
    original = random_words(random, 200)
    rows = [
        (n, " ".join([*apply_random_edits(random, original, 1), f"own{n}"]))
        for n in range(1500)
    ]

    def spy_tiles_within_bounds(*args):
        tile_dfs.append(tiles_within_bounds(*args))
        return tile_dfs[-1]

    monkeypatch.setattr(joining, "_tiles_within_bounds", spy_tiles_within_bounds)
    result_df = jaccard_join(documents(spark, rows), block_rows=16)
    assert values(result_df, "component_id") == [0] * 1500
    assert tile_dfs[0].count() < 1500 / 16


def test_drop_near_duplicates_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [(2, "a b"), (1, "A b"), (1, "A b"), (3, None), (4, None), (None, "c")]
    docs_df = documents(spark, rows, "component_id")
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert values(deduped_df, "doc_id", "component_id") == [
        (1, "theirs"),
        (3, "theirs"),
        (4, "theirs"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).count() == 0


def test_intersection_sizes_match_dense_matrix_product():
    random = np.random.default_rng(0)
    matrices = [
        random.random((num_rows, 9000)) < random.random(9000) ** 9
        for num_rows in (70, 90)
    ]
    left, right = (
        RowBlock(np.arange(len(m)), np.ones(len(m)), m.sum(axis=1), m.nonzero()[1])
        for m in matrices
    )
    assert np.array_equal(
        compute_intersection_sizes(left, right),
        matrices[0].astype(float) @ matrices[1].T,
    )


def test_long_unordered_chain_forms_one_component(spark):
    nodes = Random(5).sample(range(200), 200)
    edges_df = table(spark, [*pairwise(nodes), (900, 901), (7, 7)], "a long, b long")
    assert values(find_connected_components(edges_df)) == [
        *((node, 0) for node in range(1, 200)),
        (901, 900),
    ]


def test_diagonal_tiles_are_distributed_across_tasks(spark, monkeypatch, spread_out):
    random, tiles_per_task = Random(21), []
    originals = [" ".join(random_words(random, 60)) for _ in range(120)]
    rows = list(enumerate([*originals, *(f"{text} more" for text in originals)]))

    def spy_map_batches(batches_df, func, columns):
        if "others" in batches_df.columns:
            task_rows = batches_df.selectExpr(
                "spark_partition_id() AS task", "*"
            ).collect()
            tiles_per_task.extend(Counter(row.task for row in task_rows).values())
        return map_batches(batches_df, func, columns)

    monkeypatch.setattr(joining, "map_batches", spy_map_batches)
    joined_df = jaccard_join(documents(spark, rows), count_links=True)
    assert values(joined_df.drop("n_shingles")) == [(n, n % 120, 1) for n, _ in rows]
    assert sum(tiles_per_task) == 120 and max(tiles_per_task) < 40


def test_tile_count_scales_linearly_for_pages_sharing_a_template(spark, monkeypatch):
    random, tile_counts = Random(22), []
    template = random_words(random, 90)

    def spy_map_batches(batches_df, func, columns):
        if "rows" in batches_df.columns:
            tile_counts[-1] += batches_df.count()
        return map_batches(batches_df, func, columns)

    monkeypatch.setattr(joining, "map_batches", spy_map_batches)
    for num_pages in 600, 2400:
        pages = [
            template + [f"p{page}w{n}" for n in range(15)] for page in range(num_pages)
        ]
        texts = [" ".join(words) for words in pages] + [
            " ".join([*words, "more"]) for words in pages
        ]
        tile_counts.append(0)
        joined_df = jaccard_join(
            documents(spark, list(enumerate(texts))), block_rows=64
        )
        assert values(joined_df.drop("n_shingles")) == [
            (n, n % num_pages) for n in range(2 * num_pages)
        ]
    assert tile_counts[1] <= 5 * tile_counts[0] <= 200
