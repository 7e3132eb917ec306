"""Byte-level BPE encoding and decoding, with a precompiled lexicon of frequent words.

Spark counts words across the whole corpus. The most frequent ones are encoded once and compiled
into a finite-state transducer that each node memory-maps. Other words are encoded on the fly.
Both paths produce the same ids as the tokenizers library, so the lexicon only affects performance.
"""

import uuid
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import arrays
from tallyhouse.llm.frames import (
    make_arrow_udf,
    fit_on_executor,
    top_by_count,
    map_batches,
    whole_text,
    with_struct_fields,
)
from tallyhouse.llm.lexicon import Lexicon
from tallyhouse.llm.pretokens import split_words
from tallyhouse.llm.vocabulary import Vocabulary
from tallyhouse.runtime import new_shared_path
from tallyhouse.sources.files import qualify_path, write_bytes

# Together with the limit on the number of words, this bounds the size of the lexicon.
MAX_LEXICON_WORD_LENGTH = 48


@dataclass(frozen=True)
class Codec:
    """A vocabulary and lexicon distributed to all executors. Methods process one Arrow batch."""

    vocabulary: Broadcast
    lexicon_file: str

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to token ids, looking up or merging each distinct word once per batch."""
        vocabulary = self.vocabulary.value
        word_offsets, words = split_words(texts, vocabulary.special)
        words = words.dictionary_encode()
        lexicon = Lexicon.mapped(SparkFiles.get(self.lexicon_file))
        hit_indices, hit_ids = lexicon.look_up(words.dictionary)
        miss_indices = np.delete(np.arange(len(words.dictionary)), hit_indices)
        ids = pa.concat_arrays(
            [hit_ids, vocabulary.merge(words.dictionary.take(miss_indices))]
        )
        ids = ids.take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))[
                words.indices.to_numpy()
            ]
        )
        return arrays.to_list_array(
            np.diff(ids.offsets.to_numpy()[word_offsets]), ids.flatten()
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        tokens = self.vocabulary.value.tokens
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        token_bytes = tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(tokens)))
        )
        offsets, data = arrays.get_binary_buffers(token_bytes)
        texts = arrays.to_binary_array(
            offsets[arrays.counts_to_offsets(arrays.list_lengths(ids))], data
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


def count_words(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each distinct ``word``, as bytes, with its ``count``. Pre-aggregates per batch."""
    special_tokens = list(vocabulary.special)

    def count_batch(texts: pa.Array) -> list[pa.Array]:
        return pc.value_counts(split_words(texts, special_tokens)[1]).flatten()

    texts = docs.select(whole_text().alias("text"))
    counts = map_batches(texts, count_batch, "word binary, count long")
    return counts.groupBy("word").agg(F.sum("count").alias("count"))


def compile_codec(
    docs: DataFrame, tokenizer_path: str | Path, max_lexicon_words: int = 65_536
) -> Codec:
    """Build a codec from a tokenizer file and up to ``max_lexicon_words`` frequent words in ``docs``.

    The lexicon is compiled on an executor. The codec also encodes texts outside ``docs`` correctly.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary(tokenizer_path)
    is_candidate = (F.col("count") > 1) & (F.length("word") <= MAX_LEXICON_WORD_LENGTH)
    counts = count_words(docs, vocabulary).filter(is_candidate)
    broadcast_vocabulary = spark.sparkContext.broadcast(vocabulary)

    def compile_lexicon(top_words: pa.Table) -> bytes:
        words = top_words["word"].combine_chunks()
        ids = map(tuple, broadcast_vocabulary.value.merge(words).to_pylist())
        return Lexicon.compile(dict(zip(words.to_pylist(), ids))).to_bytes()

    lexicon = fit_on_executor(
        top_by_count(counts, "count", max_lexicon_words), compile_lexicon
    )
    file_name = f"lexicon-{uuid.uuid4().hex}.fst"
    path = qualify_path(spark, f"{new_shared_path(spark, 'lexicon')}/{file_name}")
    write_bytes(spark, path, lexicon)
    spark.sparkContext.addFile(path)
    return Codec(broadcast_vocabulary, file_name)


def encode(docs: DataFrame, codec: Codec) -> DataFrame:
    """Add or replace the ``ids`` column with the token ids of the full ``text``.

    No special tokens are added, but those that appear in the text are encoded to their ids. Null or
    empty text yields no ids. Rows are encoded independently, without a shuffle, and duplicate rows
    are preserved.
    """
    encode_udf = make_arrow_udf(docs.sparkSession, codec.encode, "array<int>")
    return docs.withColumn("ids", encode_udf(whole_text()))


def decode(encoded_df: DataFrame, codec: Codec) -> DataFrame:
    """Add or replace the ``decoded`` column with the text decoded from ``ids``.

    Special tokens are included in the output. Null and unknown ids are skipped, a null list decodes
    to an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    decode_udf = make_arrow_udf(encoded_df.sparkSession, codec.decode, "string")
    return encoded_df.withColumn("decoded", decode_udf("ids"))


def round_trip(docs: DataFrame, codec: Codec) -> DataFrame:
    """Apply :func:`encode` and :func:`decode` in a single UDF, so the ids are serialized once."""

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        ids = codec.encode(texts)
        return arrays.to_struct_array(ids=ids, decoded=codec.decode(ids))

    round_trip_udf = make_arrow_udf(
        docs.sparkSession, encode_and_decode, "ids array<int>, decoded string"
    )
    return with_struct_fields(docs, round_trip_udf(whole_text()))
