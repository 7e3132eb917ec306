"""Score toxicity by comparing compressed sizes under toxic and non-toxic zstandard dictionaries.

A sliding window over the text's bytes is compressed with both dictionaries. A window is a *hit* if
the toxic dictionary's output is at least ``margin`` bytes shorter. A text's *evidence* is the maximum
hit count in any one passage, so clean text cannot dilute a toxic passage and long texts do not
accumulate false positives. The margin and the mapping from evidence to probability are calibrated
on labelled texts.
"""

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.calibration import Calibration
from tallyhouse.llm.dictionaries import (
    PADDING,
    Dictionaries,
    compressor,
    plain,
    train_dictionaries,
)
from tallyhouse.llm.frames import make_arrow_udf, fit_on_executor, whole_text
from tallyhouse.runtime import materialize_with_metrics, run_concurrently

# At 64 bytes or more, zstandard would also entropy-code the window, masking small size differences.
WINDOW_BYTES, STEP_BYTES = 60, 40

# Candidate margins, in bytes, evaluated during calibration.
MARGINS = (1, 2, 3)

_LOTS_PER_HALVING = 32
_ROW_BYTES = 64


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries and the parameters that convert window hits into a probability."""

    dictionaries: Dictionaries
    passage_bytes: int
    margin: int
    calibration: Calibration


def fit_toxicity_model(
    labelled: DataFrame,
    passage_bytes: int = 1000,
    sample_bytes: int = 8 << 20,
    dictionary_bytes: int = 16 << 10,
) -> ToxicityModel:
    """Fit a model on ``text`` and ``toxic`` (0 or 1), ignoring rows with any other label.

    The dictionaries are trained on an executor, from a sample of whole texts totalling at most
    ``sample_bytes`` per class. Each dictionary holds the most common segments of its class, up to
    ``dictionary_bytes``. For calibration, trial dictionaries are trained on two thirds of the sample
    and used to score all remaining labelled rows. If either class is missing, every text scores 0.5.
    """
    rows = labelled.filter(F.col("toxic").isin(0, 1)).select(
        whole_text().alias("text"), (F.col("toxic") == 1).alias("toxic")
    )
    rows = rows.withColumn("sampled", _in_training_sample(rows, sample_bytes))
    rows = rows.withColumn("trial", F.col("sampled") & (F.xxhash64("text") % 3 != 0))
    sample, metrics = materialize_with_metrics(
        rows.filter("sampled"), classes=F.collect_set("toxic")
    )
    if len(metrics["classes"]) < 2:
        return ToxicityModel(
            Dictionaries(b"", b""), passage_bytes, 1, Calibration(0.0, 0.0, 0.0)
        )

    train_fn = partial(_train_from_sample, dictionary_bytes)
    trial_dictionaries = fit_on_executor(sample.filter("trial"), train_fn)
    evidence = _evidence_column(rows, trial_dictionaries, passage_bytes, MARGINS)
    holdout = rows.filter("NOT trial").select("toxic", F.posexplode(evidence))
    counts = holdout.groupBy("pos", "col").agg(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    )
    final_dictionaries, count_rows = run_concurrently(
        rows.sparkSession, partial(fit_on_executor, sample, train_fn), counts.collect
    )
    histogram = np.array(sorted(count_rows), float).reshape(-1, 4)
    calibrations = {}
    for margin_idx, margin in enumerate(MARGINS):
        _, evidence_values, positives, negatives = histogram[
            histogram[:, 0] == margin_idx
        ].T
        calibrations[margin] = Calibration.fit(
            np.log1p(evidence_values), positives, negatives
        )
    best_margin = min(MARGINS, key=lambda margin: calibrations[margin].loss)
    return ToxicityModel(
        final_dictionaries, passage_bytes, best_margin, calibrations[best_margin]
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``evidence``, a ``score`` in [0, 1], and ``predicted`` (1 if ``score >= threshold``).

    Only ``text`` is used, and it is read in full. A null or empty text has zero evidence and is scored
    like any other text with none. Rows are scored independently without a shuffle, so duplicates are
    kept. Existing columns with these three names are overwritten.
    """
    evidence = _evidence_column(
        docs, model.dictionaries, model.passage_bytes, [model.margin]
    )[0]
    score = model.calibration.probability(F.log1p("evidence"))
    scored = docs.withColumn("evidence", evidence).withColumn("score", score)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, with all columns unchanged."""
    scored = score_toxicity(
        docs.select(F.struct("*").alias("row"), "text"), model, threshold
    )
    return scored.filter("predicted = 0").select("row.*")


def _in_training_sample(rows: DataFrame, sample_bytes: int) -> Column:
    """Return a predicate that selects whole hash buckets, up to ``sample_bytes`` per class.

    Texts are bucketed by the logarithm of their hash, and the least likely buckets are taken first.
    There are at most 2,017 buckets, and some stay small however large the table is.
    """
    text_hash = F.shiftrightunsigned(F.xxhash64("text"), 1).cast("double") + 1
    bucket = F.floor(_LOTS_PER_HALVING * F.log2(text_hash))
    bucket_sizes = rows.groupBy("toxic", bucket).agg(
        F.sum(F.octet_length("text") + _ROW_BYTES)
    )
    remaining_bytes = {False: sample_bytes, True: sample_bytes}
    selected_keys = []
    for toxic, bucket_id, size in sorted(bucket_sizes.collect()):
        if size <= remaining_bytes[toxic]:
            remaining_bytes[toxic] -= size
            selected_keys.append(2 * bucket_id + toxic)
    return (2 * bucket + F.col("toxic").cast("int")).isin(selected_keys)


def _train_from_sample(size: int, sample: pa.Table) -> Dictionaries:
    sample = sample.sort_by("text")
    texts = sample["text"]
    is_toxic = sample["toxic"].to_numpy()
    return train_dictionaries(
        *(texts.filter(mask).to_pylist() for mask in (is_toxic, ~is_toxic)), size
    )


def _evidence_column(
    docs: DataFrame,
    dictionaries: Dictionaries,
    passage_bytes: int,
    margins: Sequence[int],
) -> Column:
    """Return an array column with the evidence in ``text`` for each of the ``margins``."""
    evidence_fn = partial(_compute_batch_evidence, dictionaries, passage_bytes, margins)
    return make_arrow_udf(docs.sparkSession, evidence_fn, "array<long>")(whole_text())


def _compute_batch_evidence(
    dictionaries: Dictionaries,
    passage_bytes: int,
    margins: Sequence[int],
    texts: pa.Array,
) -> pa.ListArray:
    compress_toxic, compress_clean = map(compressor, dictionaries)

    def compute_evidence(text: bytes) -> list[int]:
        windows = (
            text[offset : offset + WINDOW_BYTES] + PADDING
            for offset in range(0, len(text), STEP_BYTES)
        )
        savings = np.fromiter(
            (
                len(compress_clean(window)) - len(compress_toxic(window))
                for window in windows
            ),
            np.int8,
        )
        return [
            _max_non_overlapping_hits(np.flatnonzero(savings >= margin), passage_bytes)
            for margin in margins
        ]

    return pa.array(
        [compute_evidence(plain(text.as_py())) for text in texts], pa.list_(pa.int64())
    )


def _max_non_overlapping_hits(hit_indices: np.ndarray, passage_bytes: int) -> int:
    """Return the maximum number of non-overlapping hits in any passage of ``passage_bytes``.

    A window that overlaps an already counted hit is skipped, as it may contain the same toxic phrase.
    """
    offsets = []
    for offset in (hit_indices * STEP_BYTES).tolist():
        if not offsets or offset - offsets[-1] >= WINDOW_BYTES:
            offsets.append(offset)
    counts = (
        bisect_left(offsets, start + passage_bytes) - i
        for i, start in enumerate(offsets)
    )
    return max(counts, default=0)
