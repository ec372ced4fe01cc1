"""Per-airport ridge regression on the log delay.

A linear fit needs only the Gram matrix of its columns. Each task computes partial Gram matrices
for its own partition, so a hub airport's rows stay distributed and never go to a single executor.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, arrow_udf, col, transform

from gatehold.functions.delays import minutes_from_log
from gatehold.operators.features import FEATURES

# Pickle the helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each row holds a constant 1 for the intercept, the features and the label.
_WIDTH = len(FEATURES) + 2
# A task flushes its partial sums once it has buffered this many airports (about 45 MB).
_MAX_AIRPORTS_IN_MEMORY = 10_000


def fit_airport_models(train_df: DataFrame, penalty: float) -> DataFrame:
    """Fit one model per airport, returning ``train_rows`` and ``coefficients`` (intercept first).

    ``penalty`` is the L2 penalty on standardised features, equivalent in weight to that many
    uninformative rows.
    """

    @arrow_udf("array<double>")
    def solve(sums: pa.Array) -> pa.Array:
        matrices = sums.flatten().to_numpy().reshape(-1, _WIDTH, _WIDTH)
        return pa.array(
            [_solve_ridge(gram, penalty) for gram in matrices], pa.list_(pa.float64())
        )

    partial_sums_df = train_df.select("origin", "features", "log_label").mapInArrow(
        _partial_sums, "origin string, sums array<double>"
    )
    total = vector_to_array(Summarizer.sum(array_to_vector("sums")))
    return (
        partial_sums_df.groupBy("origin")
        .agg(total.alias("sums"))
        .select(
            "origin",
            F.round(col("sums")[0]).cast("long").alias("train_rows"),
            solve("sums").alias("coefficients"),
        )
    )


def predict_per_airport(df: DataFrame, models: DataFrame) -> DataFrame:
    """Score each row with its airport's model. Airports without a model get null predictions."""
    coefficients = col("coefficients")
    terms = transform("features", lambda value, index: value * coefficients[index + 1])
    log_prediction = aggregate(terms, coefficients[0], lambda acc, term: acc + term)
    return (
        df.join(models, "origin", "left")
        .fillna({"train_rows": 0})
        .withColumn("log_prediction", log_prediction)
        .withColumn("prediction", minutes_from_log(col("log_prediction")))
    )


def _partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = {}
    for batch in batches:
        features = batch["features"].flatten().to_numpy().reshape(-1, _WIDTH - 2)
        rows = np.column_stack(
            [np.ones(len(batch)), features, batch["log_label"].to_numpy()]
        )
        origins = batch["origin"].dictionary_encode()
        origin_idx = origins.indices.to_numpy()
        groups = np.split(
            rows[np.argsort(origin_idx)], np.cumsum(np.bincount(origin_idx))[:-1]
        )
        for origin, group in zip(origins.dictionary.to_pylist(), groups):
            sums[origin] = sums.get(origin, 0) + group.T @ group
        if len(sums) >= _MAX_AIRPORTS_IN_MEMORY:
            yield _to_record_batch(sums)
            sums = {}
    if sums:
        yield _to_record_batch(sums)


def _to_record_batch(sums: dict[str, np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch(
        {"origin": list(sums), "sums": [s.ravel() for s in sums.values()]}
    )


def _solve_ridge(gram: np.ndarray, penalty: float) -> np.ndarray:
    """Solve for the ridge intercept and slopes from one airport's Gram matrix."""
    n_rows = gram[0, 0]
    means = gram[0, 1:] / n_rows
    second_moments = gram[1:, 1:] / n_rows
    covariance = second_moments - np.outer(means, means)
    variance = np.diag(covariance)[:-1]
    # Constant features get a zero slope; any variance they show is rounding error.
    active_idx = np.flatnonzero(variance > 1e-10 * np.diag(second_moments)[:-1])
    lhs = covariance[np.ix_(active_idx, active_idx)] + np.diag(
        variance[active_idx] * penalty / n_rows
    )
    slopes = np.zeros(len(variance))
    slopes[active_idx] = np.linalg.solve(lhs, covariance[active_idx, -1])
    return np.concatenate([[means[-1] - means[:-1] @ slopes], slopes])
