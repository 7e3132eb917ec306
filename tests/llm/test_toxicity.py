import re
from random import Random

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from tallyhouse.llm import plans, toxicity
from tallyhouse.llm.calibration import Calibration, sigmoid
from tallyhouse.llm.dictionaries import (
    ZSTD_PARAMETERS,
    Dictionaries,
    train_dictionaries,
)
from tallyhouse.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tests.llm.corpora import documents, random_words, table
from tests.support import values

# Synthetic insults and benign words with similar spellings.
INSULTS = ["blorthead", "snarkwit", "grumpling"]
BENIGN_LOOKALIKES = ["forehead", "snark", "dumpling"]


def create_labelled_df(spark, rows):
    return table(spark, rows, "text string, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    random = Random(15)
    rows = [(None, 0), ("snarkwit", None), ("snarkwit", 7)]
    for is_toxic in [0, 0, 0, 1] * 150:
        words = random_words(random, 80, 300) + random.choices(
            INSULTS if is_toxic else BENIGN_LOOKALIKES, k=2
        )
        rows.append((" ".join(random.sample(words, len(words))), is_toxic))
    return fit_toxicity_model(create_labelled_df(spark, rows), sample_bytes=60_000)


def test_detects_insults_at_end_of_long_text_and_ignores_lookalikes(spark, model):
    long_text = " ".join(random_words(Random(16), 200_000) + BENIGN_LOOKALIKES * 50)
    rows = [
        (1, long_text),
        (2, f"{long_text} BLORTHEAD!! you grumpling,"),
        (3, None),
        (4, ""),
        (5, " ?! "),
    ]
    scored_df = score_toxicity(documents(spark, rows, "score"), model)
    _, predicted, scores = zip(*values(scored_df, "doc_id", "predicted", "score"))
    assert predicted == (0, 1, 0, 0, 0)
    assert all(0 < score < 1 for score in scores)


def test_scores_match_reference_sliding_window_compression(spark, model):
    def compute_compressed_size(window, dictionary_bytes):
        parameters = zstandard.ZstdCompressionParameters(**ZSTD_PARAMETERS)
        dictionary = zstandard.ZstdCompressionDict(
            dictionary_bytes, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=parameters)
        compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=parameters
        )
        return len(compressor.compress(window + bytes(24)))

    def compute_evidence(text):
        data = re.sub("[^a-z0-9é]", " ", f" {text} ".lower()).encode()
        hits = []
        for offset in range(0, len(data), 40):
            toxic_size, benign_size = (
                compute_compressed_size(data[offset : offset + 60], d)
                for d in model.dictionaries
            )
            if benign_size - toxic_size >= model.margin and offset - 40 not in hits:
                hits.append(offset)
        return max(
            (sum(start <= offset < start + 1000 for offset in hits) for start in hits),
            default=0,
        )

    random = Random(18)
    words = (
        random_words(random, 150, 300)
        + INSULTS
        + BENIGN_LOOKALIKES
        + ["Snarkwit!", "É,"]
    )
    texts = [" ".join(random.choices(words, k=count)) for count in range(0, 900, 15)]
    scored_df = score_toxicity(documents(spark, list(enumerate(texts))), model)
    _, evidence, scores = zip(*values(scored_df, "doc_id", "evidence", "score"))
    assert (
        list(evidence) == list(map(compute_evidence, texts)) and len(set(evidence)) > 4
    )
    slope, intercept, _ = model.calibration
    assert scores == pytest.approx(sigmoid(slope * np.log1p(evidence) + intercept))


@pytest.mark.parametrize(
    ("words", "joint"),
    [
        ([f"w{index}" for index in range(40)], " "),
        ([chr(code) for code in range(0x4E00, 0x4E50)], ""),
    ],
    ids=["a phrase of ordinary words", "a script without spaces"],
)
def test_detects_insults_in_phrases_and_unsegmented_scripts(spark, words, joint):
    random, insult = Random(19), words[7:11]

    def generate_text(is_toxic):
        context = random.choices(words, k=90), random.choices(
            words, k=random.randint(0, 90)
        )
        return joint.join([*context[0], *insult * is_toxic, *context[1]])

    fitted_model = fit_toxicity_model(
        create_labelled_df(spark, [(generate_text(n % 2), n % 2) for n in range(400)])
    )
    scored_df = score_toxicity(
        documents(spark, [(n % 2, generate_text(n % 2)) for n in range(200)]),
        fitted_model,
    )
    (_, false_positives), (_, true_positives) = values(
        scored_df.groupBy("doc_id").sum("predicted")
    )
    assert true_positives >= 98 and false_positives <= 2


def test_small_dictionary_keeps_segments_with_highest_document_frequency():
    random = Random(20)
    benign_texts = [" ".join(random_words(random, 30)) for _ in range(400)]
    toxic_texts = [
        f"{text} {INSULTS[n % 4 == 0]} {text[:9]}"
        for n, text in enumerate(benign_texts[:200])
    ]
    small, large = (
        train_dictionaries(toxic_texts, benign_texts[200:], size).toxic
        for size in (14, 99)
    )
    assert [(b"blorthead" in d, b"snarkwit" in d) for d in (small, large)] == [
        (1, 0),
        (1, 1),
    ]


def test_drop_toxic_leaves_clean_rows_unchanged(spark, model):
    rows = [(1, "snarkwit blorthead"), (2, "w1"), (2, "w1"), (None, None)]
    docs_df = documents(spark, rows, "score", "predicted")
    clean_df = drop_toxic(docs_df, model)
    assert clean_df.columns == docs_df.columns
    assert values(clean_df, "doc_id", "predicted") == [
        (2, "theirs"),
        (2, "theirs"),
        (None, "theirs"),
    ]
    assert drop_toxic(documents(spark, []), model).count() == 0


@pytest.mark.parametrize("label", [None, 0, 1])
def test_model_trained_without_both_classes_drops_no_rows(spark, label):
    degenerate_model = fit_toxicity_model(
        create_labelled_df(spark, [(f"some words {n}", label) for n in range(30)])
    )
    assert (
        drop_toxic(
            documents(spark, [(1, "some words"), (2, None)]), degenerate_model
        ).count()
        == 2
    )


def test_training_sample_fills_byte_limit_without_exceeding_it(spark, monkeypatch):
    samples = []
    empty_dictionaries = Dictionaries(b"", b"")
    monkeypatch.setattr(
        toxicity,
        "train_dictionaries",
        lambda *args: samples.append(args[:2]) or empty_dictionaries,
    )
    monkeypatch.setattr(toxicity, "fit_on_executor", lambda df, fit: fit(df.toArrow()))
    labelled_df = spark.range(30_000).selectExpr(
        "lpad(if(id % 3 = 0, 0, id), 936) AS text", "id % 2 AS toxic"
    )
    fit_toxicity_model(labelled_df, sample_bytes=50_000)
    assert all(45 <= len(texts) <= 50 for texts in samples[-1])


def test_recall_and_precision_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = plans.toxicity_scores(spark, data_dir).filter("held_out")
    labelled_df = scored_df.join(plans.read_table(spark, data_dir, "labels"), "doc_id")
    counts = {
        row[:2]: row[2]
        for row in values(labelled_df.groupBy("toxic", "predicted").count())
    }
    true_positives = counts[1, 1]
    false_negatives = counts.get((1, 0), 0)
    false_positives = counts.get((0, 1), 0)
    assert true_positives / (true_positives + false_negatives) > 0.75
    assert true_positives / (true_positives + false_positives) > 0.9


def test_held_out_labels_do_not_leak_into_training(spark, data_root):
    docs_df, labels_df = (
        plans.read_table(spark, str(data_root / "sf0.01"), name)
        for name in ("documents", "labels")
    )
    flipped_label = F.when(plans.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    assert plans.train_toxicity_model(
        docs_df, labels_df.withColumn("toxic", flipped_label)
    ) == plans.train_toxicity_model(docs_df, labels_df)


def test_calibration_recovers_known_sigmoid_parameters():
    raw_scores = np.linspace(-3, 3, 13)
    positives = 10_000 * sigmoid(2 * raw_scores - 1)
    assert Calibration.fit(raw_scores, positives, 10_000 - positives)[
        :2
    ] == pytest.approx((2, -1), abs=0.01)
