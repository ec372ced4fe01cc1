"""Pairwise errors between same-hour forecasts and observations, without materializing the pairs.

A join would grow quadratically for an hour with many duplicates on both sides. Instead, the hour's
distinct values are sorted, and cumulative counts and sums give each forecast's total absolute error
against all observations. Readings have five digits of precision, which bounds their cardinality.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    pmod,
    try_divide,
    when,
)

from gatehold.operators.joins import match_actuals

# All arithmetic is exact, in tenths of a unit. Wind direction wraps around at 360 degrees.
_DIRECTION = "winddir"
_FULL_CIRCLE = 3600
_HALF_CIRCLE = 1800


def pairwise_errors(
    forecast: DataFrame, weather: DataFrame, readings: Sequence[str]
) -> DataFrame:
    """Compute ``pairs``, ``mae`` and ``max_error`` per airport and reading."""
    errors_by_value = _value_counts(forecast, weather, readings).select(
        "origin",
        "reading",
        (col("forecast") * F.sum("observed").over(_cumulative_window(None))).alias(
            "pairs"
        ),
        (col("forecast") * _sum_abs_errors().cast("double")).alias("error"),
        _max_abs_error().alias("max_error"),
    )
    return (
        errors_by_value.groupBy("origin", "reading")
        .agg(
            F.sum("pairs").alias("pairs"),
            (try_divide(F.sum("error"), F.sum("pairs")) / 10).alias("mae"),
            (F.max("max_error") / 10).alias("max_error"),
        )
        .filter(col("pairs") > 0)
    )


def _value_counts(
    forecast: DataFrame, weather: DataFrame, readings: Sequence[str]
) -> DataFrame:
    """Count ``forecast`` and ``observed`` occurrences per airport, hour, reading and value."""
    observed = match_actuals(weather, forecast, "datetime", "left_semi")
    combined = forecast.withColumn("is_forecast", lit(True)).unionByName(
        observed.withColumn("is_forecast", lit(False))
    )
    tenths = (col("value") * 10).cast("long")
    value = when(col("reading") == _DIRECTION, pmod(tenths, _FULL_CIRCLE)).otherwise(
        tenths
    )
    return (
        combined.unpivot(
            ["origin", "datetime", "is_forecast"], list(readings), "reading", "value"
        )
        .dropna(subset=["datetime", "value"])
        .groupBy("origin", "datetime", "reading", value.alias("value"))
        .agg(
            count_if("is_forecast").alias("forecast"),
            count_if(~col("is_forecast")).alias("observed"),
        )
    )


def _sum_abs_errors() -> Column:
    """Sum the absolute errors between the current value and all observations in its hour."""

    def sum_differences(offset: int, window: WindowSpec) -> Column:
        """Sum (value + offset - observation) over the observations in ``window``."""
        count = F.sum("observed").over(window)
        total = F.sum(col("observed") * col("value")).over(window)
        return coalesce((col("value") + offset) * count - total, lit(0))

    def sum_errors_below(offset: int) -> Column:
        return sum_differences(offset, _cumulative_window(offset))

    def sum_errors_above(offset: int) -> Column:
        return sum_errors_below(offset) - sum_differences(
            offset, _cumulative_window(None)
        )

    # Beyond 180 degrees, the circular distance is the linear distance minus twice the overshoot.
    overshoot = when(
        col("reading") == _DIRECTION,
        sum_errors_below(-_HALF_CIRCLE) + sum_errors_above(_HALF_CIRCLE),
    )
    return sum_errors_below(0) + sum_errors_above(0) - 2 * coalesce(overshoot, lit(0))


def _max_abs_error() -> Column:
    """Return the current value's maximum absolute error against candidates in the other dataset.

    For linear readings, the farthest pair includes the maximum forecast or observation. For
    circular readings, one of its values is the last one up to 180 degrees from the other.
    """
    errors = []
    for side, other_side in (("forecast", "observed"), ("observed", "forecast")):
        for offset in (-_HALF_CIRCLE, _HALF_CIRCLE, None):
            candidate = F.max(when(col(other_side) > 0, col("value"))).over(
                _cumulative_window(offset)
            )
            errors.append(when(col(side) > 0, F.abs(col("value") - candidate)))
    circular_errors = [least(error, _FULL_CIRCLE - error) for error in errors]
    is_direction = col("reading") == _DIRECTION
    return when(is_direction, greatest(*circular_errors)).otherwise(greatest(*errors))


def _cumulative_window(offset: int | None) -> WindowSpec:
    """Build a range window ending at the current value plus ``offset``, or unbounded if None."""
    end = Window.unboundedFollowing if offset is None else offset
    window = Window.partitionBy("origin", "datetime", "reading").orderBy("value")
    return window.rangeBetween(Window.unboundedPreceding, end)
