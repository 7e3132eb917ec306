"""Find the shared columns of the document-shingle incidence matrix and their document frequencies.

The matrix has an entry for nearly every word in the corpus, so it is transposed in packed column
blocks of about five bytes per entry. Columns with the same set of documents are interchangeable and
are merged into one weighted *pattern*. Columns that occur in only one document are dropped.

Hash collisions can only merge columns, which adds candidates downstream but never loses any.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import arrays
from tallyhouse.llm.frames import collect_top_by_count, map_batches
from tallyhouse.llm.words import WordBatch
from tallyhouse.runtime import get_shuffle_partitions

# Row limit for the broadcast table of statistics on the most frequent columns (32 bytes per row).
# Their entries are partitioned by document, since one such column could be too large for a task.
MAX_FREQUENT_COLUMNS = 1 << 18

_FREQUENT_BATCH_THRESHOLD = 4
_BLOCK_ENTRIES = 1 << 20
_MIN_BLOCKS = 256


class _ColumnStats(NamedTuple):
    """Document frequency, document set hash and minimum ``doc_id`` per column, sorted by ``key``."""

    key: np.ndarray
    frequency: np.ndarray
    pattern: np.ndarray
    leader: np.ndarray


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the size of each text's shingle set and its shingles as sorted 64-bit hashes."""
    return WordBatch(pc.ascii_lower(texts)).shingle_sets(width)


def compute_shared_patterns(
    texts: DataFrame, width: int, num_entries: int
) -> DataFrame:
    """Compute ``frequency``, ``leader`` (minimum ID) and ``weight`` per ``doc_id`` and ``pattern``.

    The weight is the number of the document's shingles with that pattern. ``num_entries`` is the
    number of entries in the matrix and is used to size the blocks.
    """
    spark = texts.sparkSession
    num_blocks = max(
        num_entries // _BLOCK_ENTRIES, get_shuffle_partitions(spark), _MIN_BLOCKS
    )
    frequent_bc = spark.sparkContext.broadcast(_find_frequent_columns(texts, width))
    packed_df = map_batches(
        texts,
        partial(_pack_entries, width, num_blocks, frequent_bc),
        "block int, columns binary, documents binary",
    )
    block_patterns_df = packed_df.groupBy("block").applyInArrow(
        lambda block: _transpose_block(frequent_bc.value, block),
        "doc_id long, frequency long, pattern long, leader long, weight long",
    )
    grouped = block_patterns_df.groupBy("doc_id", "frequency", "pattern")
    return grouped.agg(F.min("leader").alias("leader"), F.sum("weight").alias("weight"))


def _described(
    keys: np.ndarray, doc_ids: np.ndarray, least: int
) -> tuple[_ColumnStats, np.ndarray]:
    """Return stats for columns with ``least`` or more entries, and their doc IDs in column order."""
    order = np.argsort(keys)
    starts, lengths = arrays.runs(keys[order])
    starts = starts[lengths >= least]
    lengths = lengths[lengths >= least]
    doc_ids = doc_ids[order[arrays.concat_ranges(starts, lengths)]]
    offsets = arrays.counts_to_offsets(lengths)[:-1]
    patterns = np.add.reduceat(arrays.mix64(doc_ids), offsets).view(np.int64)
    min_doc_ids = np.minimum.reduceat(doc_ids, offsets)
    return _ColumnStats(keys[order[starts]], lengths, patterns, min_doc_ids), doc_ids


def _find_frequent_columns(texts: DataFrame, width: int) -> _ColumnStats:
    """Find the most frequent columns. Counts are lower bounds, but consistent across documents."""

    def compute_batch_stats(ids: pa.Array, batch: pa.Array) -> _ColumnStats:
        sizes, hashes = shingle_sets(batch, width)
        doc_ids = np.repeat(ids.to_numpy(), sizes)
        return _described(hashes.view(np.int64), doc_ids, _FREQUENT_BATCH_THRESHOLD)[0]

    stats_df = map_batches(
        texts,
        compute_batch_stats,
        "key long, frequency long, pattern long, leader long",
    )
    totals_df = stats_df.groupBy("key").agg(
        F.sum("frequency"), F.bit_xor("pattern"), F.min("leader")
    )
    most_frequent = collect_top_by_count(
        totals_df.toDF(*_ColumnStats._fields), "frequency", MAX_FREQUENT_COLUMNS
    )
    return _ColumnStats(
        *(column.to_numpy() for column in most_frequent.sort_by("key").columns)
    )


def _pack_entries(
    width: int, blocks: int, long: Broadcast, ids: pa.Array, texts: pa.Array
):
    """Pack entries into blocks, using a hash's high bits for the block and low bits for the column.

    Frequent columns, listed in ``long``, are partitioned by document and get negative block IDs.
    """
    sizes, hashes = shingle_sets(texts, width)
    doc_ids = np.repeat(ids.to_numpy(), sizes)
    block_ids = ((hashes >> np.uint64(32)).astype(np.uint32) % blocks).astype(np.int32)
    columns = hashes.astype(np.uint32)
    frequent_idx = (
        pc.index_in(hashes.view(np.int64), pa.array(long.value.key))
        .fill_null(-1)
        .to_numpy()
    )
    is_frequent = frequent_idx >= 0
    block_ids[is_frequent] = -1 - (arrays.mix64(doc_ids[is_frequent]) % blocks).astype(
        np.int32
    )
    columns[is_frequent] = frequent_idx[is_frequent]

    order = (
        np.sort((block_ids.astype(np.int64) << 32) + np.arange(len(block_ids)))
        & 0xFFFFFFFF
    )
    block_ids = block_ids[order]
    columns = columns[order]
    doc_ids = doc_ids[order]
    starts, lengths = arrays.runs(block_ids)
    deltas = np.diff(doc_ids, prepend=0)
    deltas[starts] = doc_ids[starts]
    compress = zstandard.ZstdCompressor(level=1).compress
    packed_doc_ids = [
        compress(deltas[start : start + length])
        for start, length in zip(starts, lengths)
    ]
    packed_columns = arrays.to_binary_array(
        arrays.counts_to_offsets(lengths) * 4, columns.view(np.uint8)
    )
    return block_ids[starts], packed_columns, packed_doc_ids


def _transpose_block(long: _ColumnStats, block: pa.Table) -> pa.Table:
    keys = np.frombuffer(b"".join(block["columns"].to_pylist()), np.uint32)
    deltas = map(
        zstandard.ZstdDecompressor().decompress, block["documents"].to_pylist()
    )
    doc_ids = np.concatenate(
        [np.frombuffer(chunk, np.int64).cumsum() for chunk in deltas]
    )
    if block["block"][0].as_py() < 0:
        stats, column_idx = long, keys
    else:
        stats, doc_ids = _described(keys, doc_ids, least=2)
        column_idx = arrays.counts_to_parent_indices(stats.frequency)
    entry_stats = {
        name: getattr(stats, name)[column_idx]
        for name in ("frequency", "pattern", "leader")
    }
    entries = pa.table({"doc_id": doc_ids, **entry_stats})
    grouped = entries.group_by(entries.column_names, use_threads=False)
    return grouped.aggregate([([], "count_all")]).rename_columns(
        {"count_all": "weight"}
    )
