"""Query plan helpers shared by the other operators: pushdown barriers, join hints, aggregations."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    grouping,
    inline,
    lit,
    octet_length,
    struct,
    when,
)

from gatehold.functions.times import day_label
from gatehold.runtime import checkpointed

# Maximum size of a join side that gets an explicit broadcast hint.
BROADCAST_BYTES = 32 * 2**20


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns without letting predicate pushdown recompute them.

    Spark pushes a filter through a projection by inlining the expression at every reference in
    the filter. It cannot do this through a generator, so a single-row generator is used here.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(values)))


def as_lookup(aggregate: DataFrame) -> DataFrame:
    """Rebalance an aggregate for a potentially skewed join on its grouping keys.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle. Without the hint, the join would reuse the aggregate's partitioning, which prevents
    the split. A side that turns out to be small is still broadcast.
    """
    return aggregate.hint("rebalance")


def hint_lookup_by_size(df: DataFrame, size: int) -> DataFrame:
    """Broadcast a join side of ``size`` bytes if it is small, otherwise apply ``as_lookup``."""
    return broadcast(df) if size <= BROADCAST_BYTES else as_lookup(df)


def measured_lookup(aggregate: DataFrame) -> DataFrame:
    """Materialize a join side, estimate its size and pass it to ``hint_lookup_by_size``.

    Spark would detect a small side on its own, but only after it has started shuffling the other
    side. When that side is the full history, measuring first is far cheaper.
    """
    df = checkpointed(aggregate)
    return hint_lookup_by_size(
        df, df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0
    )


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the bytes that a row of flat columns occupies in a hash table."""
    string_sizes = [
        octet_length(name) for name, dtype in df.dtypes if dtype == "string"
    ]
    return sum(
        (coalesce(size, lit(0)) for size in string_sizes), lit(16 * len(df.columns))
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    prepare_lookup: Callable[[DataFrame], DataFrame] = as_lookup,
    **aggregates: Column,
) -> DataFrame:
    """Add group-level aggregates to each row; ``keys`` must not be null.

    Equivalent to a window partitioned by ``keys``, without shuffling a whole group into one task.
    """
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    if keys:
        return df.join(prepare_lookup(df.groupBy(*keys).agg(*agg_exprs)), list(keys))
    overall = df.agg(struct(*agg_exprs)).scalar()
    return df.withColumn("_overall", overall).select(*df.columns, "_overall.*")


def aggregate_by_airport_and_overall(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Aggregate by ``origin`` (scope ``airport``) and over all rows (scope ``all``) in one pass.

    An all-null row is appended so that the overall row exists even for empty input. The
    ``aggregates`` must therefore ignore nulls.
    """
    null_row = df.sparkSession.range(1, numPartitions=1).select()
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        df.unionByName(null_row, allowMissingColumns=True)
        .rollup("origin")
        .agg((grouping("origin") == 1).alias("overall"), *agg_exprs)
        .filter(col("overall") | col("origin").isNotNull())
        .select(
            when(col("overall"), "all").otherwise("airport").alias("scope"),
            coalesce("origin", lit("*")).alias("origin"),
            *aggregates,
        )
    )


def distinct_days(df: DataFrame, column: str) -> set[str]:
    """Collect a column's distinct day labels. The result size is bounded by the date range."""
    return {day for (day,) in df.select(day_label(col(column))).distinct().collect()}
