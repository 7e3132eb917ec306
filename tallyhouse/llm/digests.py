"""SHA-256 digests of groups of any size.

The hash is sequential, so a group's pieces must pass one task. They are made elsewhere, in
parallel, and stream through it: the task holds one batch at a time.
"""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.llm.frames import prepare_workers


def compute_ordered_digests(
    pieces: DataFrame,
    key: str,
    order: Sequence[Column | str],
    texts: Sequence[str],
    totals: Sequence[str] = (),
    separator: bytes = b"",
) -> DataFrame:
    """Per ``key``: ``<text>_sha256`` of each of ``texts`` joined in ``order``, and ``totals``."""
    digests = [F.lit("").alias(f"{name}_sha256") for name in texts]
    columns = pieces.select(
        key, *digests, *(F.col(name).cast("long") for name in totals)
    ).schema
    schema = to_arrow_schema(columns)

    def summary(value: object, rows: Iterator[dict]) -> dict:
        hashes, sums = [hashlib.sha256() for _ in texts], [0] * len(totals)
        for number, row in enumerate(rows):
            for name, running in zip(texts, hashes):
                running.update(separator + row[name] if number else row[name])
            sums = [so_far + row[name] for name, so_far in zip(totals, sums)]
        return dict(
            zip(
                schema.names,
                [value, *(running.hexdigest() for running in hashes), *sums],
            )
        )

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        finished = (
            summary(*group) for group in groupby(rows, key=lambda row: row[key])
        )
        for some in batched(finished, 4096):
            yield pa.RecordBatch.from_pylist(list(some), schema)

    prepare_workers(pieces.sparkSession)
    in_order = pieces.repartition(key).sortWithinPartitions(key, *order)
    as_bytes = in_order.select(
        key, *(F.col(name).cast("binary") for name in texts), *totals
    )
    return as_bytes.mapInArrow(summaries, columns)
