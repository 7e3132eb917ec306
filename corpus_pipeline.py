"""Tokenize raw documents after removing toxic, duplicate, near-duplicate and contaminated texts.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. All stages except the last preserve the input columns, whatever
their names. Null text is treated as an empty string, and empty input produces empty output.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import bpe
from tallyhouse.llm.decontamination import drop_contaminated, find_benchmark_items
from tallyhouse.llm.exact_dedup import build_index
from tallyhouse.llm.frames import whole_text
from tallyhouse.llm.jaccard_join import drop_near_duplicates
from tallyhouse.llm.plans import read_table, train_toxicity_model
from tallyhouse.llm.stages import run_stages
from tallyhouse.llm.toxicity import drop_toxic
from tallyhouse.llm.vocabulary import get_tokenizer_path
from tallyhouse.runtime import build_session, new_shared_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged as toxic by a model trained on the labelled rows. Does not deduplicate."""
    return drop_toxic(
        docs, train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the smallest id (nulls last)."""
    return build_index(docs).documents()


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id. Drops null ids."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all rows for any id whose text quotes a benchmark item. Also drops null ids."""
    return drop_contaminated(
        docs, find_benchmark_items(docs, read_table(spark, sf_dir, "benchmark"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, token ``ids`` and a decode round-trip flag."""
    return bpe.round_trip(docs, bpe.compile_codec(docs, get_tokenizer_path())).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        (F.col("decoded") == whole_text()).alias("round_trips"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents``, checkpointing each stage's result to Parquet.

    Results are written to ``output``, which defaults to a new directory on shared storage. Pass the
    ``output`` of an interrupted run to resume it; completed stages are skipped.
    """
    output = output or new_shared_path(spark, "corpus")
    return run_stages(
        spark, STAGES, sf_dir, output, side_tables=["labels", "benchmark"]
    )


def main() -> None:
    """Run the pipeline from the command line, logging each stage's row count and output path."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="a shared folder for the results; name it again to resume"
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    run(build_session(), args.tables, args.output)


if __name__ == "__main__":
    main()
