"""Logistic regression classifiers for long delays."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, when

from gatehold.runtime import spread

# A flight is flagged when its probability is strictly above its classifier's threshold.
THRESHOLDS = {"weighted": 0.7, "balanced": 0.6}

# Each iteration scans all rows. A tighter tolerance doubles the iteration count and changes the
# mean loss only in the fifth decimal place.
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class Classifier:
    """A fitted logistic regression model with summary statistics of its training data."""

    regression: LogisticRegressionModel
    rows: int
    long_rows: int
    long_mean: float

    @classmethod
    def fit(
        cls, train_df: DataFrame, long_weight: float = 1.0, short_weight: float = 1.0
    ) -> "Classifier | None":
        """Fit on a DataFrame cached by the caller. Return None if either class is missing.

        The objective is the weighted sum of log losses plus half the sum of squared coefficients
        of the unscaled features. MLlib averages the losses, so the L2 penalty is scaled to match.
        """
        is_long = col("is_long")
        n_rows, n_long, mean_long_delay = train_df.agg(
            count("*"), count_if(is_long), avg(when(is_long, col("delay")))
        ).first()
        if n_long in (0, n_rows):
            return None
        total_weight = n_long * long_weight + (n_rows - n_long) * short_weight
        estimator = LogisticRegression(
            featuresCol="vector",
            weightCol="weight",
            probabilityCol="chances",
            regParam=1 / total_weight,
            standardization=False,
            tol=_TOLERANCE,
        )
        instances = train_df.select(
            array_to_vector("features").alias("vector"),
            is_long.cast("double").alias("label"),
            when(is_long, long_weight).otherwise(short_weight).alias("weight"),
        )
        return cls(estimator.fit(spread(instances)), n_rows, n_long, mean_long_delay)

    def predict(self, df: DataFrame, threshold: float) -> DataFrame:
        """Add the long-delay ``probability`` and set ``flagged`` if it exceeds ``threshold``."""
        scored_df = self.regression.transform(
            df.withColumn("vector", array_to_vector("features"))
        )
        probability = vector_to_array("chances")[1].alias("probability")
        predictions = scored_df.select(*df.columns, probability)
        return predictions.withColumn("flagged", col("probability") > threshold)
