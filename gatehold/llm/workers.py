"""Helpers for running NumPy code on Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from gatehold.shipping import ship_library

Batches = Iterable[pa.RecordBatch]

_COUNTS_PER_ROW = 4096


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this library available on the executors."""

    def run_and_release_memory(batches: Batches) -> Batches:
        # Use the system allocator so Arrow and NumPy can reuse each other's freed memory.
        pa.set_memory_pool(pa.system_memory_pool())
        yield from func(batches)
        # An idle worker would otherwise retain its peak memory allocation.
        pa.default_memory_pool().release_unused()

    ship_library(df.sparkSession)
    return df.mapInArrow(run_and_release_memory, schema)


def to_utf8_bytes(text: str | Column) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def chunk_ranges(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split items into contiguous ``(start, stop)`` ranges by cumulative size.

    A chunk may exceed ``target_size``, but by less than the size of its last item.
    """
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_size
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    )


def aggregate_counts(
    df: DataFrame,
    shape: tuple[int, ...],
    accumulate: Callable[[pa.RecordBatch, np.ndarray], None],
) -> np.ndarray:
    """Aggregate all rows into a count array that ``accumulate`` updates in place for each batch.

    Each task computes partial counts, which are sliced, shuffled and summed. The driver collects
    only one array, regardless of the number of tasks.
    """
    schema = "start long, counts binary"

    def to_batch(slices: dict[int, np.ndarray]) -> pa.RecordBatch:
        counts = pa.array([chunk.tobytes() for chunk in slices.values()], pa.binary())
        return pa.record_batch(
            {"start": pa.array(list(slices), pa.int64()), "counts": counts}
        )

    def iter_slices(
        batch: pa.RecordBatch | pa.Table,
    ) -> Iterator[tuple[int, np.ndarray]]:
        for start, counts in zip(batch["start"], batch["counts"], strict=True):
            yield start.as_py(), np.frombuffer(counts.as_py(), np.int64)

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            accumulate(batch, counts)
        starts = range(0, counts.size, _COUNTS_PER_ROW)
        slices = {
            offset: counts.ravel()[offset : offset + _COUNTS_PER_ROW]
            for offset in starts
        }
        yield to_batch(
            {offset: chunk for offset, chunk in slices.items() if chunk.any()}
        )

    def merge_counts(batches: Batches) -> Batches:
        sums = {}
        for batch in batches:
            for start, chunk in iter_slices(batch):
                sums[start] = sums.get(start, 0) + chunk
        yield to_batch(sums)

    partial_counts = map_batches(df, count_partition, schema).repartition("start")
    total = np.zeros(shape, np.int64)
    for start, chunk in iter_slices(
        map_batches(partial_counts, merge_counts, schema).toArrow()
    ):
        total.ravel()[start : start + len(chunk)] = chunk
    return total
