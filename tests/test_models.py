"""Tests for trained models against held-out days and NumPy reference solutions."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when
from gatehold.models.training_set import TrainingSet
from gatehold.operators.features import FEATURES
from gatehold.plans import classifiers
from gatehold.plans.steps import read_history
from gatehold.schemas import FLIGHT
from gatehold.streaming.scoring import stream_score_schedule
from tests.building import day, flight
from tests.comparing import assert_same_rows, run_sql, get_reference_sql

OUTCOME = [*FLIGHT.names, "delay"]


@pytest.fixture(scope="module")
def matrix(medium_tables):
    return run_sql(get_reference_sql("training_matrix"), medium_tables)


@pytest.fixture(scope="module")
def train(matrix):
    return matrix.to_pandas().query("role == 'train'")


@pytest.fixture(scope="module")
def validation(matrix):
    return matrix.filter(matrix["role"].to_numpy() == "validation")


def relative_squared_error(scores_df, train_pdf):
    scores_pdf = scores_df.toPandas()
    log_label = np.log1p(scores_pdf.delay)
    assert np.allclose(scores_pdf.prediction, np.expm1(scores_pdf.log_prediction))
    baseline_mse = np.mean((log_label - train_pdf.log_label.mean()) ** 2)
    return np.mean((log_label - scores_pdf.log_prediction) ** 2) / baseline_mse


def log_loss(probability, is_long, weights):
    return np.average(
        -np.log(np.where(is_long, probability, 1 - probability)), weights=weights
    )


def minimize_log_loss(train_pdf, weights):
    """Fit L2-regularised logistic regression with Newton's method and return its log loss.

    The intercept is not regularised.
    """
    x = np.column_stack([np.ones(len(train_pdf)), np.stack(train_pdf.features)])
    penalty = np.diag([0.0] + [1.0] * len(FEATURES))
    beta = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ beta))
        gradient = x.T @ (weights * (p - train_pdf.is_long.to_numpy())) + penalty @ beta
        beta -= np.linalg.solve((x.T * weights * p * (1 - p)) @ x + penalty, gradient)
    return log_loss(p, train_pdf.is_long, weights)


def test_validation_delays_do_not_leak_into_training_data(spark, small_tables):
    departures_df, weather_df = read_history(spark, small_tables)
    original = TrainingSet(departures_df, weather_df)
    perturbed_delay = col("delay") + when(
        col("date") == original.validation_day, 500
    ).otherwise(0)
    perturbed = TrainingSet(
        departures_df.withColumn("delay", perturbed_delay), weather_df
    )
    assert_same_rows(perturbed.train, original.train)
    assert_same_rows(perturbed.balanced_sample().rows, original.balanced_sample().rows)


def test_weighted_classifier_converges_to_reference_loss(
    spark, medium_tables, matrix, train
):
    scores_df = classifiers.weighted_logistic(spark, medium_tables)
    common_columns = ["role", *OUTCOME, "is_long"]
    assert_same_rows(scores_df.select(common_columns), matrix.select(common_columns))
    scores_pdf = scores_df.where("role = 'train'").toPandas()
    train_loss = log_loss(
        scores_pdf.probability,
        scores_pdf.is_long,
        np.where(scores_pdf.is_long, 0.95, 0.05),
    )
    assert (
        train_loss
        < minimize_log_loss(train, np.where(train.is_long, 0.95, 0.05)) + 0.002
    )
    assert (scores_pdf.flagged == (scores_pdf.probability > 0.7)).all()


def test_balanced_classifier_converges_to_reference_loss(spark, medium_tables, train):
    sample_df = classifiers.balanced_logistic(spark, medium_tables).where(
        "role = 'sample'"
    )
    expected = run_sql(get_reference_sql("undersample_majority"), medium_tables)
    assert_same_rows(sample_df.select(expected.column_names), expected)
    sort_columns = ["date", "scheduled_datetime", "origin", "carrier_code", "flight"]
    balanced_pdf = (
        train.sort_values(sort_columns).groupby("is_long").head(train.is_long.sum())
    )
    sample_pdf = sample_df.toPandas()
    weights = np.ones(len(balanced_pdf))
    assert (
        log_loss(sample_pdf.probability, sample_pdf.is_long, weights)
        < minimize_log_loss(balanced_pdf, weights) + 0.002
    )


def test_two_stage_predicts_mean_long_delay_for_flagged_flights(
    spark, medium_tables, store, train
):
    scores_pdf = classifiers.long_delay_two_stage(
        spark, medium_tables, store.root
    ).toPandas()
    mean_long_delay = train.delay[train.is_long].mean()
    assert np.allclose(
        scores_pdf.prediction,
        np.where(scores_pdf.probability > 0.6, mean_long_delay, 0),
    )
    assert (
        scores_pdf.probability[scores_pdf.is_long].mean()
        > scores_pdf.probability[~scores_pdf.is_long].mean()
    )
    report = store.last_report("long_delay_two_stage")
    assert report["long_share"] == pytest.approx(train.is_long.mean())
    assert report["validation_specificity"] == pytest.approx(
        1 - scores_pdf.flagged[~scores_pdf.is_long].mean()
    )
