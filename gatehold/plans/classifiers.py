"""Jobs that flag flights likely to be over an hour late."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from gatehold.functions.delays import LONG_DELAY_MINUTES
from gatehold.models.logistic import THRESHOLDS, Classifier
from gatehold.models.training_set import TrainingSet
from gatehold.operators import metrics
from gatehold.operators.features import TRAIN
from gatehold.plans.steps import collect_metrics, read_history
from gatehold.runtime import cached, create_local_df
from gatehold.schemas import BOOLEAN, DOUBLE, FLIGHT, INT, TEXT, schema
from gatehold.sources.inputs import Tables
from gatehold.sources.table import Layout
from gatehold.sources.warehouse import Warehouse

_OUTCOME = schema(FLIGHT, delay=INT, is_long=BOOLEAN)
_FLAGS = schema(schema(role=TEXT), _OUTCOME, probability=DOUBLE, flagged=BOOLEAN)

WEIGHTED_SCORES = Layout("weighted_scores", _FLAGS)
BALANCED_SCORES = Layout("balanced_scores", _FLAGS)
TWO_STAGE_SCORES = Layout(
    "two_stage_scores",
    schema(
        _OUTCOME,
        long_mean=DOUBLE,
        probability=DOUBLE,
        flagged=BOOLEAN,
        prediction=DOUBLE,
    ),
)

SAMPLE = "sample"


def weighted_logistic(
    spark: SparkSession,
    tables: Tables,
    warehouse: str | None = None,
    *,
    long_weight: float = 0.95,
    short_weight: float = 0.05,
    threshold: float = THRESHOLDS["weighted"],
) -> DataFrame:
    """Classify long delays with logistic regression that upweights the minority class."""
    store = Warehouse(spark, warehouse)
    with cached(TrainingSet(*read_history(spark, tables)).matrix) as matrix:
        classifier = Classifier.fit(
            matrix.filter(col("role") == TRAIN), long_weight, short_weight
        )
        if classifier is None:
            return create_local_df(spark, _FLAGS)
        scores = store.table(WEIGHTED_SCORES).overwrite(
            classifier.predict(matrix, threshold)
        )
    store.report("weighted_logistic", **_metrics_by_role(scores))
    return scores


def balanced_logistic(
    spark: SparkSession,
    tables: Tables,
    warehouse: str | None = None,
    *,
    threshold: float = THRESHOLDS["balanced"],
) -> DataFrame:
    """Classify long delays with logistic regression fitted on a class-balanced sample."""
    store = Warehouse(spark, warehouse)
    dataset = TrainingSet(*read_history(spark, tables))
    with cached(
        dataset.balanced_sample().rows.withColumn("role", lit(SAMPLE))
    ) as sample:
        classifier = Classifier.fit(sample)
        if classifier is None:
            return create_local_df(spark, _FLAGS)
        predictions = classifier.predict(
            sample.unionByName(dataset.validation), threshold
        )
        scores = store.table(BALANCED_SCORES).overwrite(predictions)
    store.report("balanced_logistic", **_metrics_by_role(scores))
    return scores


def long_delay_two_stage(
    spark: SparkSession,
    tables: Tables,
    warehouse: str | None = None,
    *,
    bound: int = LONG_DELAY_MINUTES,
    threshold: float = THRESHOLDS["balanced"],
) -> DataFrame:
    """Predict the mean long delay for flights the balanced classifier flags, and zero otherwise."""
    store = Warehouse(spark, warehouse)
    dataset = TrainingSet(*read_history(spark, tables), bound)
    balanced_df, train_count = dataset.balanced_sample()
    with cached(balanced_df) as sample:
        classifier = Classifier.fit(sample)
        if classifier is None:
            return create_local_df(spark, TWO_STAGE_SCORES.schema)
        sample_metrics = collect_metrics(
            metrics.confusion_metrics(classifier.predict(sample, threshold))
        )
    predicted_minutes = when(col("flagged"), classifier.long_mean).otherwise(0.0)
    scores = store.table(TWO_STAGE_SCORES).overwrite(
        classifier.predict(dataset.validation, threshold).withColumns(
            {"long_mean": lit(classifier.long_mean), "prediction": predicted_minutes}
        )
    )
    store.report(
        "long_delay_two_stage",
        long_flights=classifier.long_rows,
        long_share=classifier.long_rows / train_count,
        sample_accuracy=sample_metrics["accuracy"],
        validation_specificity=collect_metrics(metrics.confusion_metrics(scores))[
            "specificity"
        ],
        validation_mae=collect_metrics(metrics.compute_error_metrics(scores))["mae"],
    )
    return scores


def _metrics_by_role(scores: DataFrame) -> dict:
    role_metrics = metrics.confusion_metrics(scores, "role").collect()
    metric_names = ("specificity", "recall", "accuracy")
    return {
        f"{row.role}_{name}": row[name] for row in role_metrics for name in metric_names
    }
