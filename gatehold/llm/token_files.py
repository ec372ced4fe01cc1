"""Read and write a corpus as a token ID stream in patched frame-of-reference (PFOR) blocks.

The stream is split into segments at document boundaries (see ``pfor`` for the binary format).
Spark writes them as uncompressed Parquet rows under ``<path>/segments``, so any file system works
and task retries do not create duplicates. Each row lists its documents and its offset within its
partition (``part``). ``<path>/parts`` is written last and holds each partition's stream offset.
"""

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from gatehold.llm import pfor
from gatehold.llm.frames import deduplicate_by_key
from gatehold.llm.tokens import Vocabulary, split_ids_by_document, compute_part_offsets
from gatehold.llm.workers import Batches, map_batches, chunk_ranges, to_utf8_bytes

_SEGMENTS_SCHEMA = (
    "part long, offset long, n_tokens long, "
    "doc_ids array<long>, doc_tokens array<long>, data binary"
)
_PARTS_SCHEMA = "part long, part_tokens long, part_start long"
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "8",
}


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    *,
    percentile: float = 90,
    segment_tokens: int = 1 << 16,
) -> None:
    """Tokenize documents and write their token IDs to a new directory, ordered by ``doc_id``.

    Null or empty text produces only the end-of-document ID, and long text is never truncated or
    split. Null and duplicate document IDs are handled by ``deduplicate_by_key``. Empty input
    produces an empty stream.
    """

    def encode_segments(batches: Batches) -> Batches:
        offset = 0
        for doc_ids, counts, ids in vocabulary.encode(batches):
            doc_offsets = np.concatenate([[0], np.cumsum(counts)])
            segments = [
                {
                    "part": TaskContext.get().partitionId(),
                    "offset": offset + doc_offsets[start],
                    "n_tokens": doc_offsets[stop] - doc_offsets[start],
                    "doc_ids": doc_ids[start:stop].to_numpy(),
                    "doc_tokens": counts[start:stop],
                    "data": pfor.encode(
                        ids[doc_offsets[start] : doc_offsets[stop]], percentile
                    ),
                }
                for start, stop in chunk_ranges(counts, segment_tokens)
            ]
            offset += len(ids)
            yield pa.RecordBatch.from_pylist(segments)

    texts = docs.select(col("doc_id").cast("long"), to_utf8_bytes("text").alias("text"))
    segments = map_batches(
        deduplicate_by_key(texts).orderBy("doc_id"), encode_segments, _SEGMENTS_SCHEMA
    )
    segments.write.options(**_PARQUET_OPTIONS).parquet(f"{path}/segments")
    written_df = docs.sparkSession.read.schema(_SEGMENTS_SCHEMA).parquet(
        f"{path}/segments"
    )
    compute_part_offsets(written_df).write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` offset, ``n_tokens`` and binary ``ids``."""

    def decode_segments(batches: Batches) -> Batches:
        for batch in batches:
            for segment in batch.to_struct_array():
                counts = segment["doc_tokens"].values.to_numpy()
                yield pa.record_batch(
                    {
                        "doc_id": segment["doc_ids"].values,
                        "start": segment["start"].as_py() + np.cumsum(counts) - counts,
                        "n_tokens": counts,
                        "ids": split_ids_by_document(
                            pfor.decode(segment["data"].as_py()), counts
                        ),
                    }
                )

    segments = _read_segments(spark, path).select(
        "start", "doc_ids", "doc_tokens", "data"
    )
    return map_batches(
        segments, decode_segments, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read stream positions ``[start, stop)`` as one (``start``, ``ids``) row per segment.

    The scan skips partitions outside the range, and each segment's index skips unneeded blocks.
    """

    def decode_segments(batches: Batches) -> Batches:
        for batch in batches:
            for segment in batch.to_struct_array():
                offset = segment["start"].as_py()
                ids = pfor.decode(
                    segment["data"].as_py(), max(start - offset, 0), stop - offset
                )
                yield pa.record_batch(
                    {"start": [max(start, offset)], "ids": [ids.tobytes()]}
                )

    def filter_overlapping(df: DataFrame, start_col: str, count_col: str) -> DataFrame:
        return df.filter(
            (col(start_col) < stop) & (col(start_col) + col(count_col) > start)
        )

    parts = filter_overlapping(_parts(spark, path), "part_start", "part_tokens")
    min_part, max_part = parts.agg(F.min("part"), F.max("part")).first()
    pruned_df = _read_segments(spark, path).filter(
        col("part").between(min_part, max_part)
    )
    segments = filter_overlapping(pruned_df, "start", "n_tokens").select(
        "start", "data"
    )
    return map_batches(segments, decode_segments, "start long, ids binary")


def _parts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_PARTS_SCHEMA).parquet(f"{path}/parts")


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    segments = spark.read.schema(_SEGMENTS_SCHEMA).parquet(f"{path}/segments")
    # The parts table is safe to broadcast: it holds only three numbers per write task.
    joined_df = segments.join(broadcast(_parts(spark, path)), "part")
    return joined_df.withColumn("start", col("part_start") + col("offset"))
