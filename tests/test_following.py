"""Tests that materialized results stay in sync with their sources after late or corrected data."""

import pytest

from gatehold.plans import baselines, features
from gatehold.sources import layouts
from gatehold.sources.table import Table
from gatehold.streaming.aggregates import stream_mean_state
from gatehold.streaming.deliveries import retrain_on_loads
from tests.building import day, flight, score, staged_file, staged_line
from tests.comparing import assert_matches_sql, assert_same_rows


@pytest.fixture
def history(landing, store):
    """Seed the warehouse with delays of 10, 20 and 30 minutes on three days."""
    flights = [
        flight(day_number, delay=delay)
        for day_number, delay in [(1, 10), (3, 20), (5, 30)]
    ]
    tables = landing.add(departures=flights, departures_to_test=[flight(6), flight(7)])
    for layout in (layouts.DEPARTURES, layouts.WEATHER):
        store.seeded(layout, tables)
    return tables


@pytest.fixture
def forbid_day(monkeypatch):
    """Return a function that makes jobs fail if they scan a given day of stored departures."""
    original_read = Table.read

    def forbid(day_number: int):
        def guarded_read(table, parts=None):
            df = original_read(table, parts)
            if table.layout != layouts.DEPARTURES:
                return df
            guard_expr = f"if(date = '{day(day_number)}', raise_error('an old day was read'), delay) delay"
            return df.selectExpr(
                *(guard_expr if name == "delay" else name for name in df.columns)
            )

        monkeypatch.setattr(Table, "read", guarded_read)

    return forbid


def test_mean_includes_late_arriving_data_from_plain_tables(
    spark, landing, history, warehouse
):
    baselines.mean_retrain(spark, history, warehouse)
    landing.add(departures=[flight(2, delay=70), flight(1, delay=0)])
    assert_matches_sql(
        baselines.mean_retrain(spark, history, warehouse), "mean_retrain", history
    )


def test_airport_means_recover_from_interruption_and_late_file(
    spark, landing, store, history, stopping, forbid_day
):
    landing.add(
        staged_flights=[staged_file(9, staged_line(5), staged_line(4, delay=60))]
    )
    with stopping("airport_batches", after_successes=1):
        retrain_on_loads(spark, history, store.root)
    forbid_day(1)
    landing.add(staged_flights=[staged_file(8, staged_line(5, delay=999))])
    state = retrain_on_loads(spark, history, store.root).select("date", "mean_delay")
    assert_same_rows(state, [(day(1), 10.0), (day(3), 15.0), (day(4), 30.0)])
    batch_state = baselines.retrain_airport_means(spark, store.root, store.root)
    assert_same_rows(batch_state.select(state.columns), state)


def test_warehouse_table_is_rejected_as_streaming_source(spark, store, history):
    with pytest.raises(ValueError, match="warehouse table"):
        stream_mean_state(spark, store.root)


def test_scoring_reuses_category_codes_until_stale(
    spark, landing, history, warehouse, monkeypatch
):
    features.category_codes(spark, history, warehouse)
    with monkeypatch.context() as patch:
        patch.delattr(features, "read_history")
        matrix = features.scoring_matrix(spark, history, warehouse)
        assert_matches_sql(matrix, "scoring_matrix", history)
    landing.add(departures=[flight(delay=1, carrier_code="A0")])
    assert features.scoring_matrix(spark, history, warehouse).first().features[0] == 1
