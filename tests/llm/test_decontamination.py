import re
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import decontamination
from tallyhouse.llm.decontamination import (
    build_contamination_report,
    drop_contaminated,
    find_benchmark_items,
)
from tallyhouse.llm.sketches import sketch_items
from tests.llm.corpora import documents, apply_random_edits, random_words, table
from tests.support import values

BENCHMARK_TEXT = "one two three four five six seven eight nine"


def items(spark, rows):
    return table(spark, rows, "item_id long, text string")


def shingles(text):
    words = re.findall(r"[0-9a-z]+", text.lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


@pytest.mark.parametrize("filter_bytes", [1 << 20, 8])
def test_results_match_brute_force_for_all_item_sizes(
    spark, small_batches, filter_bytes
):
    rng = Random(8)
    benchmark_items = [
        random_words(rng, size) for size in (5, 6, 9, 14, 20, 21, 36, 37, 60, 130, 700)
    ]
    texts = []
    for length in [0, 3, 40, 300] * 60 + [40_000] * 3:
        filler = random_words(rng, length)
        position = rng.randint(0, length)
        edited_item = apply_random_edits(
            rng, rng.choice(benchmark_items), rng.choice([0, 0, 1, 2, 9])
        )
        texts.append(" ".join(filler[:position] + edited_item + filler[position:]))
    benchmark_items = [" ".join(words) for words in benchmark_items]
    expected = [
        (doc_id, item_id, len(doc_shingles & item_shingles), len(item_shingles))
        for doc_id, doc_shingles in enumerate(map(shingles, texts))
        for item_id, item_shingles in enumerate(map(shingles, benchmark_items))
        if len(doc_shingles & item_shingles) >= 0.8 * len(item_shingles)
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    benchmark_df = items(spark, list(enumerate(benchmark_items)))
    matches_df = find_benchmark_items(docs_df, benchmark_df, filter_bytes=filter_bytes)
    assert 100 < len(expected) < len(texts)
    assert values(matches_df.drop("containment")) == expected


def test_scans_corpus_once_and_materializes_only_candidates(spark, monkeypatch):
    rng = Random(9)
    read_count = spark.sparkContext.accumulator(0)
    materialized_dfs = []
    benchmark_items = [" ".join(random_words(rng, 10 + n % 200)) for n in range(3000)]
    texts = [" ".join(random_words(rng, 100)) for _ in range(500)] + benchmark_items[:3]
    counting_udf = F.udf(lambda text: read_count.add(1) or text)
    docs_df = documents(spark, list(enumerate(texts))).withColumn(
        "text", counting_udf("text")
    )
    original_numbered = decontamination._numbered
    monkeypatch.setattr(
        decontamination,
        "_numbered",
        lambda *args: materialized_dfs.append(original_numbered(*args))
        or materialized_dfs[-1],
    )
    matches_df = find_benchmark_items(
        docs_df, items(spark, list(enumerate(benchmark_items)))
    )
    assert values(matches_df, "doc_id", "item_id") == [(500, 0), (501, 1), (502, 2)]
    assert (read_count.value, materialized_dfs[-1].count()) == (503, 3)


def test_finds_short_and_repetitive_items(spark):
    benchmark_items = [
        "Who wrote Hamlet first?",
        "Ophelia",
        "la " * 1000,
        "la di da " * 400,
        "?!",
    ]
    texts = [
        "Who wrote Hamlet first?",
        "so, WHO wrote hamlet first",
        "who wrote Hamlet firstly",
    ]
    texts += [
        "ophelia",
        "ophelias",
        "x la la la la la y",
        "la la la la",
        "la di da la di da la",
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    matches_df = find_benchmark_items(
        docs_df, items(spark, list(enumerate(benchmark_items)))
    )
    assert values(matches_df, "doc_id", "item_id") == [
        (0, 0),
        (1, 0),
        (3, 1),
        (5, 2),
        (7, 3),
    ]
    sketches = sketch_items(5, 80, 66, pa.array(range(5)), pa.array(benchmark_items))[
        -1
    ].to_pylist()
    assert [[entry["stride"] for entry in sketch] for sketch in sketches] == [
        [0],
        [0],
        [0],
        [0],
        [],
    ]


def test_handles_nulls_duplicates_and_punctuation(spark):
    rows = [
        (1, f"«So» {BENCHMARK_TEXT.upper().replace(' ', ',  ')}!"),
        (2, BENCHMARK_TEXT.removesuffix(" nine")),
        (2, BENCHMARK_TEXT.removesuffix(" nine")),
        (3, BENCHMARK_TEXT.removesuffix(" eight nine")),
        (4, None),
        (4, None),
        (None, BENCHMARK_TEXT),
    ]
    docs_df = documents(spark, rows, "item_id")
    benchmark_df = items(
        spark,
        [
            (8, BENCHMARK_TEXT),
            (7, BENCHMARK_TEXT),
            (7, BENCHMARK_TEXT),
            (5, "two one"),
            (6, None),
        ],
    )
    matches_df = find_benchmark_items(docs_df, benchmark_df)
    assert values(build_contamination_report(docs_df, matches_df)) == [
        (1, True, 2, 7, 1.0),
        *[(2, True, 2, 7, 0.8)] * 2,
        *[(doc_id, False, 0, None, 0.0) for doc_id in (3, 4, 4, None)],
    ]
    clean_df = drop_contaminated(docs_df, matches_df)
    assert clean_df.columns == docs_df.columns and values(clean_df, "doc_id") == [
        3,
        4,
        4,
    ]


def test_empty_tables_produce_no_matches(spark):
    assert (
        find_benchmark_items(
            documents(spark, []), items(spark, [(1, BENCHMARK_TEXT)])
        ).count()
        == 0
    )
    assert (
        find_benchmark_items(
            documents(spark, [(1, BENCHMARK_TEXT)]), items(spark, [])
        ).count()
        == 0
    )
