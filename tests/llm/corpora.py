"""Synthetic corpora for testing the text operators."""

from collections.abc import Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.runtime import create_literal_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "key",
    "page",
    "size",
    "count",
    "start",
    "source",
    "document",
    "row",
    "kept",
    "a.b",
]


def table(spark: SparkSession, rows: Sequence[tuple], ddl: str) -> DataFrame:
    """Create a multi-partition DataFrame from ``rows`` and a DDL schema."""
    column_names = StructType.fromDDL(ddl).names
    return create_literal_df(
        spark, [dict(zip(column_names, row)) for row in rows], ddl
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("theirs") for name in [*CONFLICTING_COLUMNS, *extra_columns]}
    )


def documents(
    spark: SparkSession, rows: Sequence[tuple], *extra_columns: str
) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns to test for name collisions."""
    return with_conflicting_columns(
        table(spark, rows, "doc_id long, text string"), *extra_columns
    )


def random_words(rng: Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def apply_random_edits(rng: Random, words: list[str], num_edits: int) -> list[str]:
    """Copy ``words`` with up to ``num_edits`` random substitutions, insertions or deletions."""
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = random_words(
            rng, rng.randint(0, 1)
        )
    return words


def assign_random_ids(
    rng: Random, texts: Sequence[str | None]
) -> list[tuple[int, str | None]]:
    """Pair each text with a unique random ID, including negative and very large values."""
    ids = rng.sample(range(-len(texts), len(texts)), len(texts))
    return [
        (doc_id * 10**15 if doc_id % 7 == 0 else doc_id, text)
        for doc_id, text in zip(ids, texts)
    ]


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
