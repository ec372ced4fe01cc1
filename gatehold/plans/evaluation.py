"""Evaluation reports on logged predictions: model errors overall, by airport and over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from gatehold.functions.delays import LONG_DELAY_MINUTES
from gatehold.models.logistic import THRESHOLDS
from gatehold.operators import distributions, metrics
from gatehold.operators.predictions import with_known_long_mean
from gatehold.schemas import FLIGHT
from gatehold.sources.inputs import Tables, read_table


def regression_errors(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute each model's squared, absolute and relative error on the delay in minutes."""
    return metrics.compute_error_metrics(_read_scores(spark, tables), "model")


def short_delay_errors(
    spark: SparkSession, tables: Tables, *, bound: int = LONG_DELAY_MINUTES
) -> DataFrame:
    """Compute each model's error on short delays, which a model can realistically predict."""
    return metrics.compute_short_delay_metrics(
        _read_scores(spark, tables), "model", bound=bound
    )


def flight_residuals(spark: SparkSession, tables: Tables) -> DataFrame:
    """List actual minus predicted delay per scored flight; positive means later than predicted."""
    residuals = metrics.compute_residuals(_read_scores(spark, tables))
    return residuals.select(
        "model", "run_date", *FLIGHT.names, "actual", "prediction", "residual"
    )


def residual_histogram(
    spark: SparkSession, tables: Tables, *, bins: int = 20
) -> DataFrame:
    """Compute a histogram of each model's residuals."""
    residuals = metrics.compute_residuals(_read_scores(spark, tables))
    values = residuals.selectExpr("model", "residual AS value", "1 AS weight")
    return distributions.histogram(values, bins, ["model"])


def classifier_metrics(spark: SparkSession, tables: Tables) -> DataFrame:
    """Apply each classifier's threshold and compute its specificity and accuracy."""
    model = col("model")
    threshold = coalesce(
        *(when(model == name, value) for name, value in THRESHOLDS.items())
    )
    predictions = (
        metrics.with_class_label(_read_scores(spark, tables))
        .filter(model.isin(*THRESHOLDS))
        .withColumns(
            {"threshold": threshold, "flagged": col("probability") > threshold}
        )
    )
    return metrics.confusion_metrics(predictions, "model", "threshold").drop("recall")


def threshold_sweep(
    spark: SparkSession, tables: Tables, *, step_percent: int = 5
) -> DataFrame:
    """Report the trade-off between false positives and recall as the threshold increases."""
    threshold_percents = range(step_percent, 100, step_percent)
    return metrics.sweep_thresholds(
        _read_scores(spark, tables), threshold_percents
    ).drop("accuracy")


def two_stage_delay(
    spark: SparkSession,
    tables: Tables,
    *,
    model: str = "balanced",
    threshold: float = THRESHOLDS["balanced"],
) -> DataFrame:
    """Convert logged probabilities to minutes: the point-in-time mean long delay, or zero."""
    scores = metrics.filter_valid_probabilities(_read_scores(spark, tables)).filter(
        col("model") == model
    )
    flagged = col("probability") > threshold
    return with_known_long_mean(scores, read_table(spark, tables, "departures")).select(
        "run_date",
        *FLIGHT.names,
        "probability",
        flagged.alias("flagged"),
        when(flagged, col("long_mean")).otherwise(0.0).alias("predicted_minutes"),
    )


def model_staleness(
    spark: SparkSession,
    tables: Tables,
    *,
    recent_days: int = 7,
    tolerance: float = 1.25,
) -> DataFrame:
    """Flag a model as stale if its recent MAE exceeds ``tolerance`` times its earlier MAE."""
    return metrics.compute_staleness(
        _read_scores(spark, tables), recent_days, tolerance
    )


def model_leaderboard(spark: SparkSession, tables: Tables) -> DataFrame:
    """Rank the models at each airport by mean absolute error, to pick the one to publish."""
    return metrics.build_leaderboard(_read_scores(spark, tables))


def _read_scores(spark: SparkSession, tables: Tables) -> DataFrame:
    return read_table(spark, tables, "scored_flights")
