import hashlib
import re
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.exact_dedup import HashIndex, build_index
from tests.llm.corpora import documents, assign_random_ids, random_words
from tests.support import values


def build_skewed_corpus():
    rng = Random(6)
    texts = [
        rng.choice([" ", "\n", " \t\r"]).join(random_words(rng, 2, 25))
        for _ in range(800)
    ]
    texts += ["the same again"] * 400 + [
        None,
        "",
        " ",
        "\n\n",
        "a",
        "a ",
        "A",
        "a\u00a0",
    ]
    return assign_random_ids(rng, texts)


def brute_force_exact_duplicates(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[ \t-\r]+", " ", text or "")].append(doc_id)
    return sorted(
        (
            doc_id,
            min(ids),
            len(ids),
            doc_id == min(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    )


@pytest.mark.parametrize("key_bits", [63, 3])
def test_dedup_matches_brute_force_despite_hash_collisions(spark, key_bits):
    rows = build_skewed_corpus()
    index = build_index(documents(spark, rows), page_bytes=4000, key_bits=key_bits)
    assert values(index.verdicts()) == brute_force_exact_duplicates(rows)


def test_full_buckets_split_and_hot_key_uses_overflow_pages(spark):
    index = build_index(documents(spark, build_skewed_corpus()), page_bytes=3300)
    depths = values(index.directory(), "depth")
    assert depths[0] < depths[-1] and len(depths) == 2 ** depths[-1]
    page_stats_df = (
        index.pages()
        .groupBy("page", "overflow")
        .agg(F.count("*"), F.min("key"), F.max("key"))
    )
    assert max(row_count for _, _, row_count, *_ in values(page_stats_df)) < 100
    key_bounds = [
        key for page in values(page_stats_df.filter("NOT overflow")) for key in page[3:]
    ]
    assert key_bounds == sorted(key_bounds)


def test_removes_duplicates_and_preserves_columns(spark):
    long_text = "word " * 300_000
    rows = [
        *[(5, "x")] * 300,
        (None, "x"),
        (None, "y"),
        (None, "y"),
        (7, long_text),
        (6, long_text),
        (8, None),
    ]
    docs_df = documents(spark, rows, "keep_id")
    deduplicated_df = build_index(docs_df, page_bytes=2000).documents()
    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df, "doc_id", "text") == [
        (5, "x"),
        (6, long_text),
        (8, None),
        (None, "y"),
    ]
    assert set(values(deduplicated_df, "kept")) == {"theirs"}


def test_persisted_index_looks_up_new_documents(spark, tmp_path):
    build_index(documents(spark, [(2, "a b"), (1, "a  b")]), str(tmp_path / "index"))
    query_df = documents(spark, [(10, "a\nb"), (11, "a c")])
    assert values(HashIndex(spark, str(tmp_path / "index")).look_up(query_df)) == [
        (10, 1),
        (11, None),
    ]


def test_empty_table_builds_empty_index(spark):
    index = build_index(documents(spark, []))
    assert index.verdicts().count() == index.documents().count() == 0


def test_lookups_with_nulls_and_empty_tables(spark):
    query_df = documents(spark, [(7, None), (None, "a"), (8, "new")])
    empty_df = documents(spark, [])
    index = build_index(documents(spark, [(1, ""), (2, "a")]))
    assert values(index.look_up(query_df)) == [(7, 1), (8, None), (None, 2)]
    assert values(index.look_up(empty_df)) == []
    assert values(build_index(empty_df).look_up(query_df), "keep_id") == [None] * 3
