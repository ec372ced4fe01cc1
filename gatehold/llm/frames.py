"""DataFrame utilities that tolerate executor loss and key skew."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    lit,
    max_by,
    octet_length,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from gatehold.runtime import stored as stored

_log = logging.getLogger(__name__)

BROADCAST_BYTES = 32 << 20


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its estimated size is within the limit.

    Larger DataFrames fall back to a shuffle join. Both sides of that join are plain shuffles, so
    adaptive query execution can split skewed partitions.
    """
    size_bytes = df.agg(F.sum(_estimate_bytes(struct("*"), df.schema))).first()[0] or 0
    return broadcast(df) if size_bytes <= BROADCAST_BYTES else df


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Return one row per ``key``, keeping the row with the greatest ``content``.

    Rows with a null key are dropped. Only the key column is shuffled unless duplicates
    are found.
    """
    keyed_df = df.filter(col(key).isNotNull())
    if keyed_df.select(key).groupBy(key).count().filter("count > 1").isEmpty():
        return keyed_df
    _log.warning("some rows share a %s; one of each is taken", key)
    row = struct("*")
    candidates_df = keyed_df.select(
        key, row.alias("row"), struct(content, to_json(row)).alias("by")
    )
    return (
        candidates_df.groupBy(key).agg(max_by("row", "by").alias("row")).select("row.*")
    )


def with_prefix_sum(
    df: DataFrame,
    weight: str,
    *,
    block: Column,
    order: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``total_before``, the exclusive prefix sum of ``weight`` within each group.

    Rows are ordered by ``block``, then ``order``. Sums are computed within each block and offset
    by the totals of preceding blocks, so no single task has to process an entire group.
    """
    blocked_df = df.withColumn("_block", block)
    keys = [*within, "_block"]
    totals_df = blocked_df.groupBy(keys).agg(F.sum(weight).alias("_total"))
    offsets_df = totals_df.select(
        *keys, window_prefix_sum("_total", within, ["_block"]).alias("_start")
    )
    prefix_sum = col("_start") + window_prefix_sum(weight, keys, order)
    return (
        blocked_df.join(offsets_df, keys)
        .withColumn("total_before", prefix_sum)
        .drop("_block", "_start")
    )


def window_prefix_sum(
    weight: str, within: Sequence[str], order: Sequence[str | Column]
) -> Column:
    """Return the exclusive prefix sum of ``weight`` over a window. Use only for small groups."""
    window = (
        Window.partitionBy(*within)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(weight).over(window) - col(weight)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the size of a value in bytes in Spark's row format."""
    word_size = lit(8).cast("long")
    if isinstance(kind, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in kind),
            2 * word_size,
        )
    if isinstance(kind, ArrayType):
        array_bytes = aggregate(
            value, word_size, lambda acc, x: acc + _estimate_bytes(x, kind.elementType)
        )
        return word_size + coalesce(array_bytes, word_size)
    if isinstance(kind, StringType | BinaryType):
        return word_size + coalesce(octet_length(value), word_size)
    return word_size
