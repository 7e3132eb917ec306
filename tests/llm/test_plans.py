import hashlib
import zlib

import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import plans, plans_sql
from tests.llm.corpora import table
from tests.llm.test_pii import find_reference_spans
from tests.support import assert_matches_sql, values

SQL_PLAN_NAMES = [
    name.removesuffix("_SQL").lower()
    for name in vars(plans_sql)
    if name.endswith("_SQL")
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def texts(folder):
    return sorted(
        (row["doc_id"], row["text"])
        for row in pq.read_table(folder / "documents.parquet").to_pylist()
    )


@pytest.mark.parametrize("name", SQL_PLAN_NAMES)
def test_plan_matches_reference_sql(spark, folder, name):
    result_df = getattr(plans, name)(spark, str(folder))
    assert_matches_sql(result_df, folder, getattr(plans_sql, f"{name.upper()}_SQL"))


def test_bpe_round_trip_digests_match_library_tokenizer(
    spark, folder, texts, library_tokenizer
):
    expected = []
    for doc_id, text in texts:
        token_ids = library_tokenizer.encode(text, add_special_tokens=False).ids
        decoded = library_tokenizer.decode(token_ids, skip_special_tokens=False)
        expected.append(
            (
                doc_id,
                len(token_ids),
                sha256(",".join(map(str, token_ids))),
                sha256(decoded),
            )
        )
    assert values(plans.bpe_round_trip(spark, str(folder))) == expected


def test_tokens_are_attributed_to_their_starting_line(
    spark, folder, texts, library_tokenizer
):
    actual = values(plans.line_token_counts(spark, str(folder)))
    for (doc_id, text), row in zip(texts, actual, strict=True):
        token_lines = [
            text.count("\n", 0, start)
            for start, _ in library_tokenizer.encode(text).offsets
        ]
        assert row[:4] == (
            doc_id,
            len(token_lines),
            token_lines.count(0),
            len(token_lines) - token_lines.count(0),
        )
        assert row[5] == [token_lines.count(line) for line in range(len(row[5]))]


def test_personal_data_report_includes_all_base_spans(spark, folder, texts):
    actual = values(plans.personal_data(spark, str(folder)))
    for (doc_id, text), row in zip(texts, actual, strict=True):
        spans = find_reference_spans(text)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[:6] == (doc_id, *counts, sha256(",".join(serialized_spans)))
        assert set(serialized_spans) <= set(row[6].split(","))


def test_training_deduplicates_labels_and_excludes_held_out_rows(spark, monkeypatch):
    train_ids = [n for n in range(9) if zlib.crc32(str(n).encode()) % 3 != 1]
    docs_df = table(
        spark, [(n, "some text") for n in range(9)] * 2, "doc_id long, text string"
    )
    labels_df = table(spark, [(n, 1) for n in range(9)] * 3, "doc_id long, toxic int")
    monkeypatch.setattr(
        plans, "fit_toxicity_model", lambda labelled_df: values(labelled_df, "doc_id")
    )
    assert len(train_ids) < 9 and plans.train_toxicity_model(
        docs_df, labels_df
    ) == sorted(train_ids * 2)
