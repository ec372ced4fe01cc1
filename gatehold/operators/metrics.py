"""Regression and classification metrics. Each report is a single aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    expr,
    floor,
    lag,
    least,
    lit,
    posexplode,
    row_number,
    sqrt,
    try_divide,
    when,
)

from gatehold.functions.delays import LONG_DELAY_MINUTES, clipped, is_long
from gatehold.functions.numbers import is_finite, truncate_toward_zero

LOGGED_METRICS = ("mse", "rmse", "mae")
# A metric that changes by less than this between runs gets the trend "hold".
_HOLD_TOLERANCE = 0.000001


def compute_residuals(scores: DataFrame) -> DataFrame:
    """Keep rows with a known delay and a finite prediction, and add ``actual`` and ``residual``."""
    actual = clipped(col("delay"))
    valid_scores = scores.filter(
        col("delay").isNotNull() & is_finite(col("prediction"))
    )
    return valid_scores.withColumns(
        {"actual": actual, "residual": actual - col("prediction")}
    )


def compute_error_metrics(
    scores: DataFrame, *keys: str, **extra_aggs: Column
) -> DataFrame:
    """Compute ``flights``, ``mse``, ``rmse``, ``mae``, ``shifted_mape`` and any ``extra_aggs``.

    Errors are in minutes. MAPE divides by the delay plus one, so it is defined for on-time flights.
    """
    error = F.abs("residual")
    return (
        compute_residuals(scores)
        .groupBy(*keys)
        .agg(
            count("*").alias("flights"),
            avg(error * error).alias("mse"),
            _rmse(error).alias("rmse"),
            avg(error).alias("mae"),
            avg(error / (col("actual") + 1.0)).alias("shifted_mape"),
            *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
        )
    )


def compute_short_delay_metrics(
    scores: DataFrame, *keys: str, bound: int = LONG_DELAY_MINUTES
) -> DataFrame:
    """Errors on delays strictly below ``bound``, also with predictions cut to whole minutes."""
    error = F.abs("residual")
    truncated_error = F.abs(col("actual") - truncate_toward_zero(col("prediction")))
    return (
        compute_residuals(scores)
        .filter(col("actual") < bound)
        .groupBy(*keys)
        .agg(
            count("*").alias("flights"),
            _rmse(error).alias("rmse"),
            avg(error).alias("mae"),
            _rmse(truncated_error).alias("whole_rmse"),
            avg(truncated_error).alias("whole_mae"),
        )
    )


def unpivot_metrics(run_metrics: DataFrame) -> DataFrame:
    """Unpivot ``compute_error_metrics`` output by model and run date into metric history rows."""
    keys = ["model", "run_date", "flights"]
    return run_metrics.unpivot(keys, list(LOGGED_METRICS), "metric", "value")


def with_trend(history: DataFrame) -> DataFrame:
    """Add ``previous_value`` and ``trend``, comparing each metric with the model's previous run."""
    window = Window.partitionBy("model", "metric").orderBy("run_date")
    value = col("value")
    previous = col("previous_value")
    trend = (
        when(previous.isNull(), "first")
        .when((value == previous) | (F.abs(value - previous) < _HOLD_TOLERANCE), "hold")
        .when(value > previous, "rise")
        .otherwise("fall")
    )
    return history.withColumn("previous_value", lag(value).over(window)).withColumn(
        "trend", trend
    )


def compute_staleness(
    scores: DataFrame, recent_days: int, tolerance: float
) -> DataFrame:
    """Flag stale models by comparing MAE in their last ``recent_days`` of runs to earlier runs."""
    runs = (
        compute_residuals(scores)
        .groupBy("model", "run_date")
        .agg(count("*").alias("flights"), F.sum(F.abs("residual")).alias("error"))
        .withColumn("latest_run", F.max("run_date").over(Window.partitionBy("model")))
    )
    is_recent = datediff("latest_run", "run_date") < recent_days

    def mae(condition: Column) -> Column:
        return try_divide(_sum_if(condition, "error"), _sum_if(condition, "flights"))

    summary = runs.groupBy("model", "latest_run").agg(
        _sum_if(is_recent, "flights").alias("recent_flights"),
        _sum_if(~is_recent, "flights").alias("earlier_flights"),
        mae(is_recent).alias("recent_mae"),
        mae(~is_recent).alias("earlier_mae"),
    )
    is_stale = col("recent_mae") > col("earlier_mae") * tolerance
    return summary.withColumn("is_stale", coalesce(is_stale, lit(False)))


def build_leaderboard(scores: DataFrame) -> DataFrame:
    """Rank each airport's models by mean absolute error, breaking ties by name."""
    window = Window.partitionBy("origin").orderBy(F.round("mae", 6), "model")
    return compute_error_metrics(scores, "origin", "model").select(
        "origin",
        "model",
        "flights",
        "mae",
        "rmse",
        row_number().over(window).alias("place"),
    )


def filter_valid_probabilities(scores: DataFrame) -> DataFrame:
    """Keep rows whose probability is in [0, 1]."""
    return scores.filter(col("probability").between(0, 1))


def with_class_label(scores: DataFrame, bound: int = LONG_DELAY_MINUTES) -> DataFrame:
    """Keep rows with a known delay and a valid probability, and add the ``is_long`` label."""
    valid_scores = filter_valid_probabilities(scores).filter(col("delay").isNotNull())
    return valid_scores.withColumn("is_long", is_long(col("delay"), bound))


def confusion_metrics(
    predictions: DataFrame, *keys: str, weight: str | None = None
) -> DataFrame:
    """Compute the confusion matrix of ``flagged`` against ``is_long`` and its derived metrics."""
    actual = col("is_long")
    predicted = col("flagged")
    row_weight = col(weight) if weight else lit(1)
    counts = predictions.groupBy(*keys).agg(
        _sum_if(predicted & actual, row_weight).alias("true_long"),
        _sum_if(predicted & ~actual, row_weight).alias("false_long"),
        _sum_if(~predicted & ~actual, row_weight).alias("true_short"),
        _sum_if(~predicted & actual, row_weight).alias("false_short"),
    )
    negative_count = col("true_short") + col("false_long")
    positive_count = col("true_long") + col("false_short")
    correct_count = col("true_long") + col("true_short")
    return counts.withColumns(
        {
            "specificity": try_divide("true_short", negative_count),
            "recall": try_divide("true_long", positive_count),
            "accuracy": try_divide(correct_count, negative_count + positive_count),
        }
    )


def sweep_thresholds(scores: DataFrame, threshold_percents: Sequence[int]) -> DataFrame:
    """Compute ``confusion_metrics`` per model at each threshold.

    Flights are pre-aggregated by the number of thresholds they exceed, so only those few counts
    are replicated for every threshold.
    """
    threshold_percents = sorted(threshold_percents)
    num_exceeded = expr(
        " + ".join(f"int(probability > {p / 100!r}D)" for p in threshold_percents)
    )
    counts = (
        with_class_label(scores)
        .groupBy("model", "is_long", num_exceeded.alias("exceeded"))
        .count()
    )
    predictions = counts.select(
        "*", posexplode(lit(threshold_percents)).alias("step", "threshold_percent")
    )
    predictions = predictions.withColumn("flagged", col("step") < col("exceeded"))
    return confusion_metrics(predictions, "model", "threshold_percent", weight="count")


def calibration_curve(scores: DataFrame, num_bins: int) -> DataFrame:
    """Compare mean probability with the observed long-delay rate per model and equal-width bin."""
    bin_number = least(floor(col("probability") * num_bins) + 1, lit(num_bins)).cast(
        "int"
    )
    return (
        with_class_label(scores)
        .groupBy("model", bin_number.alias("band"))
        .agg(
            count("*").alias("flights"),
            avg("probability").alias("mean_probability"),
            avg(col("is_long").cast("int")).alias("long_share"),
        )
    )


def _rmse(error: Column) -> Column:
    return sqrt(avg(error * error))


def _sum_if(condition: Column, value: Column | str) -> Column:
    value = col(value) if isinstance(value, str) else value
    return F.sum(when(condition, value).otherwise(0))
