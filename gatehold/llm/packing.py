"""Pack documents into training sequences by concatenating them and splitting at a fixed length."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from gatehold.llm.frames import stored
from gatehold.llm.tokens import (
    ID,
    Vocabulary,
    split_ids_by_document,
    compute_part_offsets,
)
from gatehold.llm.workers import Batches, map_batches, to_utf8_bytes

_TOKENIZED_SCHEMA = "doc_id long, part long, offset long, n_tokens long, ids binary"
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
}


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sequence_length: int = 2048,
    order_by: Sequence[str | Column] = (),
) -> DataFrame:
    """Split the concatenated token stream into sequences and return one row per document segment.

    The first pass tokenizes each partition and stores the token ids with partition-local offsets.
    Prefix sums of the per-partition totals make those offsets global, and the second pass splits
    at every multiple of ``sequence_length``. Only the last sequence can be short. Documents are
    sorted by ``order_by``; without it, input order is preserved and nothing is shuffled.

    Each segment has ``doc_id``, its ``start`` in the document, ``length``, ``ids`` as bytes,
    ``doc_tokens``, ``sequence_id``, its ``offset`` in the sequence, and ``doc_offset``, the
    document's start in the token stream.

    Rows with a null or duplicate ``doc_id`` are packed too, since mixtures repeat documents on
    purpose; ``doc_offset`` distinguishes them. Ties in ``order_by`` are broken by id and text hash.
    Null or empty text yields only the end-of-document token. Empty input returns no rows.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")

    def tokenize(batches: Batches) -> Batches:
        offset = 0
        for doc_ids, token_counts, token_ids in vocabulary.encode(batches):
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "part": np.full(len(token_counts), TaskContext.get().partitionId()),
                    "offset": offset + np.cumsum(token_counts) - token_counts,
                    "n_tokens": token_counts,
                    "ids": split_ids_by_document(token_ids, token_counts),
                }
            )
            offset += len(token_ids)

    if order_by:
        docs = docs.orderBy(*order_by, "doc_id", xxhash64("text"))
    texts_df = docs.select(
        col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
    )
    tokenized_df = stored(
        map_batches(texts_df, tokenize, _TOKENIZED_SCHEMA), **_PARQUET_OPTIONS
    )
    # Safe to broadcast: the partition offsets hold three numbers per first-pass task.
    with_offsets_df = tokenized_df.join(
        broadcast(compute_part_offsets(tokenized_df)), "part"
    )
    return _split_at_sequence_boundaries(
        with_offsets_df, col("part_start") + col("offset"), sequence_length
    )


def assemble_sequences(
    segments_df: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate segments into sequences: ``sequence_id``, ``n_tokens``, ``ids``, ``boundaries``.

    ``boundaries`` lists (offset, length, doc_id, start) for attention masks. A short sequence is
    padded to ``sequence_length``, unless its length is a power of two.
    """
    segment_struct = struct("offset", "length", "doc_id", "start", "ids")
    sequences_df = segments_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(segment_struct)).alias("pieces"),
    )
    n_tokens = col("n_tokens")
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padding = lit(np.array(pad_id, ID).tobytes())
    padded_ids = rpad(token_ids, sequence_length * ID.itemsize, padding)
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        when(n_tokens.bitwiseAND(n_tokens - 1) == 0, token_ids)
        .otherwise(padded_ids)
        .alias("ids"),
        transform("pieces", lambda segment: segment.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _split_at_sequence_boundaries(
    docs: DataFrame, doc_start: Column, sequence_length: int
) -> DataFrame:
    def get_sequence_id(position: Column) -> Column:
        return call_function("div", position, lit(sequence_length))

    doc_end = doc_start + col("n_tokens")
    sequence_ids = sequence(get_sequence_id(doc_start), get_sequence_id(doc_end - 1))
    sequence_start = col("sequence_id") * sequence_length
    segment_start = greatest(doc_start, sequence_start)
    start = segment_start - doc_start
    length = least(doc_end, sequence_start + sequence_length) - segment_start
    token_ids = substring(
        "ids", start.cast("int") * ID.itemsize + 1, length.cast("int") * ID.itemsize
    )
    return docs.withColumn("sequence_id", explode(sequence_ids)).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        token_ids.alias("ids"),
        col("n_tokens").alias("doc_tokens"),
        "sequence_id",
        (segment_start - sequence_start).alias("offset"),
        doc_start.alias("doc_offset"),
    )
