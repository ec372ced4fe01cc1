"""Global row numbering without a single-partition window."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    split,
)

from gatehold.runtime import checkpointed

# monotonically_increasing_id stores the row number in these low bits and the partition ID above.
_ROW_BITS = 33


def with_row_index(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add ``position``, the zero-based row index when sorted by ``order_by``.

    The sort range-partitions the rows, and each partition is offset by the total size of those
    before it. Range boundaries are sampled, so the result is checkpointed to keep a recomputation
    from changing them. Only one count per partition is collected to the driver.
    """
    sorted_df = checkpointed(
        df.orderBy(*order_by).withColumn("_id", monotonically_increasing_id())
    )
    partition_id = shiftright("_id", _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    offset = split(lit(",".join(map(str, offsets))), ",").cast("array<bigint>")[
        partition_id
    ]
    return sorted_df.withColumn("position", offset + col("_id") % 2**_ROW_BITS).drop(
        "_id"
    )
