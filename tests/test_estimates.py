"""Compare sketches and sums computed without pairwise joins against exact brute-force results."""

import random

import numpy as np
import pytest

from gatehold.plans import exploration, quality
from gatehold.sources.inputs import read_table
from tests.awkward import EDGE_CASE_ROWS
from tests.building import observation
from tests.comparing import assert_matches_sql, assert_same_rows, run_sql


def test_quantiles_are_within_rank_error_bound(spark, medium_tables):
    flights = run_sql(
        "FROM departures WHERE delay IS NOT NULL", medium_tables
    ).to_pandas()
    estimates = exploration.approx_delay_quantiles(spark, medium_tables).collect()
    assert len(estimates) == flights.origin.nunique() + 1
    for row in estimates:
        group = flights if row.scope == "all" else flights[flights.origin == row.origin]
        delays = group.delay.clip(lower=0).to_numpy()
        rank_tolerance = 0.001 * len(group) + 1
        assert row.flights == len(delays)
        for quantile, value in zip((0.5, 0.95, 0.99), row[3:]):
            assert value in delays
            assert np.sum(delays < value) + 1 - rank_tolerance <= quantile * len(delays)
            assert np.sum(delays <= value) + rank_tolerance >= quantile * len(delays)


def test_quantiles_are_null_for_empty_input(spark, landing):
    estimates = exploration.approx_delay_quantiles(spark, landing.path)
    assert_same_rows(estimates, [("all", "*", 0, None, None, None)])


def test_low_cardinality_counts_are_exact(spark, landing):
    tables = landing.add(
        departures=[*EDGE_CASE_ROWS["departures"], {"origin": "NULLS"}]
    )
    exact_sql = """
        SELECT origin, count(*), count(DISTINCT carrier_code), count(DISTINCT destination_airport),
            count(DISTINCT carrier_code || '/' || flight), count(DISTINCT datetime_round)
        FROM departures GROUP BY origin"""
    assert_same_rows(
        quality.approx_distinct_keys(spark, tables), run_sql(exact_sql, tables)
    )


def test_high_cardinality_estimates_are_unaffected_by_duplicates(spark, landing):
    keys_df = spark.range(200_000).selectExpr(
        "'AAA' origin", "'X1' carrier_code", "int(id) flight"
    )
    flights = read_table(spark, landing.path, "departures").unionByName(keys_df, True)
    estimate, estimate_with_duplicates = (
        quality.approx_distinct_keys(spark, {"departures": df}).first().flight_codes
        for df in (flights.coalesce(1), flights.union(flights).repartition(5))
    )
    assert estimate == estimate_with_duplicates == pytest.approx(200_000, rel=0.03)


def test_forecast_accuracy_matches_sql_with_many_duplicate_hours(spark, landing):
    rng = random.Random(3)

    def generate_observations():
        directions = [0, 90, 180, 270, 360, None, -400.5, -90, 725.1]
        return [
            observation(
                origin=f"A{rng.randrange(60)}",
                temp=rng.randint(-4000, 4000) / 10,
                winddir=rng.choice([*directions, rng.randrange(3600) / 10]),
            )
            for _ in range(250)
        ]

    tables = landing.add(
        weather=generate_observations(), weather_predict=generate_observations()
    )
    assert_matches_sql(
        quality.forecast_accuracy(spark, tables), "forecast_accuracy", tables
    )
