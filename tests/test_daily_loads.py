"""Tests for daily jobs across multiple runs: reruns, refetches, corrections and interruptions."""

import pytest
from gatehold.plans import baselines
from tests.building import (
    at,
    day,
    flight,
    score,
)
from tests.comparing import assert_same_rows


def test_mean_updates_incrementally_without_earlier_flights(spark, landing, warehouse):
    landing.add(
        departures=[flight(1, delay=0), flight(2, delay=10), flight(3, delay=50)]
    )
    departures = spark.read.parquet(f"{landing.path}/departures.parquet")
    for days in ([1, 2], [3], [3]):
        batch_df = departures.filter(
            departures.date.isin([day(day_number) for day_number in days])
        )
        tables = {"departures": batch_df, "weather": f"{landing.path}/weather.parquet"}
        state = baselines.mean_retrain(spark, tables, warehouse)
    assert_same_rows(
        state.select("total_rows", "mean_delay"), [(1, 0.0), (2, 5.0), (3, 20.0)]
    )
