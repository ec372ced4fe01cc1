"""Histograms, quantiles and distinct counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from gatehold.functions.delays import is_long
from gatehold.operators.codebook import unpivot_text_features
from gatehold.operators.shaping import measured_lookup, with_group_aggregates

# Values this close below a bin edge count as on it, so rounding cannot put them in the lower bin.
_EDGE_TOLERANCE = 0.000000001
# Distinct counts are exact up to 2**14 values; above that, the standard error is 0.8%.
_SKETCH_BITS = 14
# Delay causes for which the exports report minutes.
_DELAY_CAUSES = ("carrier", "weather", "air_system", "security", "late_aircraft")


def histogram(df: DataFrame, num_bins: int, keys: Sequence[str] = ()) -> DataFrame:
    """Sum ``weight`` in equal-width bins between each group's minimum and maximum ``value``.

    Bins are numbered from 1 and empty bins are included. Each bin includes its lower edge, and the
    last also includes its upper edge. A group with one distinct value has a single bin.
    """
    low = col("low")
    high = col("high")
    bin_number = col("bin")
    width = (high - low) / num_bins
    last_bin = when(high > low, num_bins).otherwise(1)
    raw_bin = (
        floor(try_divide(col("value") - low + _EDGE_TOLERANCE, width)).cast("double")
        + 1
    )
    bin_counts = (
        with_group_aggregates(
            df, keys, measured_lookup, low=F.min("value"), high=F.max("value")
        )
        .groupBy(
            *keys, "low", "high", least(raw_bin, last_bin).cast("int").alias("bin")
        )
        .agg(F.sum("weight").alias("flights"))
        .groupBy(*keys, "low", "high")
        .agg(map_from_entries(collect_list(struct("bin", "flights"))).alias("by_bin"))
    )
    return bin_counts.withColumn("bin", explode(sequence(lit(1), last_bin))).select(
        *keys,
        "bin",
        (low + width * (bin_number - 1)).alias("lower_edge"),
        when(bin_number == last_bin, high)
        .otherwise(low + width * bin_number)
        .alias("upper_edge"),
        coalesce(try_element_at("by_bin", bin_number), lit(0)).alias("flights"),
    )


def estimate_distinct_count(*columns: str) -> Column:
    """Estimate the number of distinct combinations of ``columns``, ignoring any with a null.

    A theta sketch keeps the smallest hashes, so duplicates and row order do not affect it. Values
    are hashed first because the sketch would otherwise skip empty strings.
    """
    all_non_null = expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))
    sketch = theta_sketch_agg(when(all_non_null, xxhash64(*columns)), _SKETCH_BITS)
    return theta_sketch_estimate(sketch)


def standardized_mean_shifts(
    train: DataFrame, scoring: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Measure each numeric feature's mean shift from training, in training standard deviations.

    Nulls are imputed as 0, as they are for the models, so a missing forecast also shows as drift.
    """
    numeric_exprs = [f"coalesce(double({name}), 0D) AS {name}" for name in features]
    stat_exprs = [
        f"struct(avg({name}) mean, stddev_pop({name}) std) {name}" for name in features
    ]

    def summarize(df: DataFrame, dataset_name: str) -> DataFrame:
        stats = df.selectExpr(*numeric_exprs).selectExpr(*stat_exprs)
        return stats.unpivot([], list(features), "feature", dataset_name)

    joined_stats = summarize(train, "train").join(
        summarize(scoring, "scoring"), "feature"
    )
    return joined_stats.selectExpr(
        "feature",
        "train.mean AS train_mean",
        "train.std AS train_std",
        "scoring.mean AS scoring_mean",
        "try_divide(scoring.mean - train.mean, train.std) AS shift",
    )


def delay_by_value(flights: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the flight count, mean delay and share of long delays per feature and value."""
    measure_cols = ("flights", "minutes", "long")
    combinations = flights.groupBy(*features).agg(
        count("*").alias("flights"),
        F.sum("delay").alias("minutes"),
        count_if(is_long(col("delay"))).alias("long"),
    )
    as_strings = combinations.selectExpr(
        *measure_cols, *(f"string({name}) {name}" for name in features)
    )
    return (
        unpivot_text_features(as_strings, features, keep=measure_cols)
        .groupBy("feature", "value")
        .agg(
            F.sum("flights").alias("flights"),
            (F.sum("minutes") / F.sum("flights")).alias("mean_delay"),
            (F.sum("long") / F.sum("flights")).alias("long_share"),
        )
    )


def minutes_by_cause(delayed_flights: DataFrame) -> DataFrame:
    """Return delayed ``flights``, ``minutes`` and ``share`` of minutes per airport, band and cause.

    Delay not attributed to a cause in the export ``record`` is reported as ``unexplained``.
    """

    def parse_minutes(cause: str) -> Column:
        raw_value = col(f"record.{cause}_delay")
        minutes = when(raw_value.rlike(r"\A[0-9]++\z"), raw_value.try_cast("int"))
        return coalesce(minutes, lit(0)).cast("long")

    cause_minutes = {cause: parse_minutes(cause) for cause in _DELAY_CAUSES}
    cause_minutes["unexplained"] = greatest(
        col("delay") - sum(cause_minutes.values()), lit(0)
    )
    band = when(is_long(col("delay")), "long").otherwise("short")
    total_minutes = F.sum("minutes").over(Window.partitionBy("origin", "band"))
    return (
        delayed_flights.withColumns({"band": band, **cause_minutes})
        .unpivot(["origin", "band"], list(cause_minutes), "cause", "part")
        .groupBy("origin", "band", "cause")
        .agg(count_if(col("part") > 0).alias("flights"), F.sum("part").alias("minutes"))
        .withColumn("share", col("minutes") / total_minutes)
    )
