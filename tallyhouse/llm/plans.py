"""Predefined reports over a folder of text tables, each running one operator with its defaults.

The tables are ``documents`` (doc_id, text, ...), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url) and ``conversations`` (conv_id, turn, role, text). Texts
and ids are reported as digests so that runs can be compared.
"""

from collections.abc import Collection, Mapping
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import bpe, chat
from tallyhouse.llm.decontamination import (
    build_contamination_report,
    find_benchmark_items,
)
from tallyhouse.llm.digests import compute_ordered_digests
from tallyhouse.llm.exact_dedup import build_index
from tallyhouse.llm.frames import (
    MAX_BROADCAST_IDS,
    broadcast_if_small,
    collapse_whitespace,
    whole_text,
)
from tallyhouse.llm.jaccard_join import jaccard_join
from tallyhouse.llm.pii import BASE_KINDS, find_pii, fit_pii_model
from tallyhouse.llm.pii_examples import generate_synthetic_examples
from tallyhouse.llm.prefix_trie import PrefixTrie, build_prefix_trie
from tallyhouse.llm.secret_samples import generate_labelled_strings
from tallyhouse.llm.secret_scan import BASE_PATTERNS, find_secrets, fit_secret_model
from tallyhouse.llm.spelling import cluster_spelling_variants, extract_word_occurrences
from tallyhouse.llm.substring_dedup import remove_repeated_passages
from tallyhouse.llm.token_counts import count_tokens, split_line_sections
from tallyhouse.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from tallyhouse.llm.url_filter import ALLOW, BLOCK, classify_urls, build_rule_table
from tallyhouse.llm.vocabulary import get_tokenizer_path
from tallyhouse.sources.snapshot import Snapshot

# Default crawl policy: maps a host suffix and path prefix to an allow or block verdict.
URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}

_IDS_PER_PIECE = 1 << 16


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder`` without enforcing a schema."""
    return spark.read.parquet(Snapshot(spark, folder).path(name))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document after removing 50-word passages that occur in an earlier document."""
    deduplicated = remove_repeated_passages(read_table(spark, folder, "documents"))
    normalized_text = F.trim(collapse_whitespace(F.col("kept_text")))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer: str | Path | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, folder, "documents")
    codec = bpe.compile_codec(docs, tokenizer or get_tokenizer_path())
    return bpe.round_trip(docs, codec).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity over five-word shingles."""
    return jaccard_join(read_table(spark, folder, "documents"))


def compute_conversation_digests(pieces: DataFrame) -> DataFrame:
    """Compute digests of each conversation's turns and loss mask from its rendered pieces."""
    formatted = F.col("formatted")
    newline = F.lit("\n")
    turn_texts = F.transform(
        "parsed", lambda t: F.concat(t["role"], newline, t["text"], newline)
    )
    loss_text = F.array_join(
        chat.extract_loss_texts(formatted, F.col("loss_spans")), ""
    )
    parsed = pieces.withColumns(
        {"parsed": chat.parse_turns(formatted), "loss": loss_text}
    )
    size_columns = {
        "n_turns": F.size("parsed"),
        "loss_chars": F.length("loss"),
        "formatted_chars": F.length(formatted),
    }
    with_sizes = parsed.withColumns(
        {"turns": F.array_join(turn_texts, ""), **size_columns}
    )
    order_by = F.asc_nulls_last("part"), "piece"
    return compute_ordered_digests(
        with_sizes, "conv_id", order_by, ["turns", "loss"], list(size_columns)
    ).select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )


def line_token_counts(
    spark: SparkSession, folder: str, tokenizer: str | Path | None = None
) -> DataFrame:
    """Count each document's tokens, and how many start in its heading, its body and each line."""
    docs = read_table(spark, folder, "documents")
    codec = bpe.compile_codec(docs, tokenizer or get_tokenizer_path())
    token_counts = count_tokens(
        docs, codec, split_line_sections(whole_text()), rule="first"
    )
    line_tokens = F.col("sections.tokens").cast("array<long>")

    def array_sum(values: Column) -> Column:
        return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)

    return token_counts.select(
        "doc_id",
        "n_tokens",
        array_sum(F.slice(line_tokens, 1, 1)).alias("heading_tokens"),
        array_sum(F.slice(line_tokens, 2, F.size("sections"))).alias("body_tokens"),
        array_sum(F.col("sections.crossing")).alias("edge_crossings"),
        line_tokens.alias("line_tokens"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain at least 80% of a benchmark item's five-word shingles."""
    docs = read_table(spark, folder, "documents")
    matches = find_benchmark_items(docs, read_table(spark, folder, "benchmark"))
    return build_contamination_report(docs, matches)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the first one with the same whitespace-normalized text."""
    return build_index(
        read_table(spark, folder, "documents").select("doc_id", "text")
    ).verdicts()


def url_verdicts(
    spark: SparkSession, folder: str, rules: Mapping[str, str] = URL_RULES
) -> DataFrame:
    """Return each page's verdict and matching rule. Pages that match no rule are allowed."""
    classified = classify_urls(
        read_table(spark, folder, "pages"), build_rule_table(spark, rules)
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report PII per document: base span counts by kind, their digest, and all spans as text."""
    docs = read_table(spark, folder, "documents")
    return build_span_report(
        find_pii(docs, fit_pii_model(generate_synthetic_examples(spark))), BASE_KINDS
    )


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's known credential patterns and other random-looking strings."""
    docs = read_table(spark, folder, "documents")
    return build_span_report(
        find_secrets(docs, fit_secret_model(generate_labelled_strings(docs))),
        BASE_PATTERNS,
    )


def build_span_report(detections: DataFrame, base_kinds: Collection[str]) -> DataFrame:
    """Serialize each row's ``spans``, with a count per base kind and a digest of the base spans."""

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return detections.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(serialize_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Report every distinct conversation prefix and the bytes saved by sharing it."""
    return build_trie_report(
        build_prefix_trie(read_table(spark, folder, "conversations"))
    )


def build_trie_report(trie: PrefixTrie) -> DataFrame:
    """Return each trie node with a digest of the sorted ids of the conversations ending there."""
    sorted_ids = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    )
    piece = F.expr(f"conv_id div {_IDS_PER_PIECE}").alias("piece")
    pieces = trie.endings.groupBy("node", piece).agg(sorted_ids.alias("ends"))
    digests = compute_ordered_digests(
        pieces, "node", ["piece"], ["ends"], separator=b","
    )
    return trie.nodes.join(digests, "node", "left").select(
        *("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves"),
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Map each recurring long word to the much more frequent word it may be a misspelling of."""
    return cluster_spelling_variants(
        extract_word_occurrences(read_table(spark, folder, "documents"))
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the third of ids held out from training for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the toxicity model on the ``docs`` that have ``labels`` and are not held out.

    Labels are deduplicated so that an id repeated in both tables does not fan out in the join.
    """
    train_labels = labels.filter(~is_held_out()).select("doc_id", "toxic").distinct()
    labelled = docs.select("doc_id", "text").join(
        broadcast_if_small(train_labels, MAX_BROADCAST_IDS), "doc_id"
    )
    return fit_toxicity_model(labelled)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    docs = read_table(spark, folder, "documents")
    scored = score_toxicity(
        docs, train_toxicity_model(docs, read_table(spark, folder, "labels"))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", "evidence"
    )
