"""Tests for query plans and fallbacks used on large data, triggered by low size thresholds."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, spark_partition_id, when

from gatehold.catalog import JOBS
from gatehold.operators import joins, shaping
from gatehold.operators.joins import match_actuals, weighted_history, with_weather
from gatehold.operators.ranking import with_row_index
from gatehold.operators.revisions import newest
from gatehold.plans.steps import read_history
from gatehold.runtime import checkpointed
from gatehold.sources import layouts
from gatehold.sources.warehouse import Warehouse
from tests.building import at, day, flight, observation
from tests.comparing import assert_matches_sql


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with auto-broadcast disabled and low AQE thresholds to mimic large data."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    for config_suffix in (
        "advisoryPartitionSizeInBytes",
        "coalescePartitions.minPartitionSize",
        "skewJoin.skewedPartitionThresholdInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{config_suffix}", "200")
    return session


@pytest.fixture(scope="module")
def hot_history(cluster, medium_tables):
    """Return departures and weather, skewed so half the flights share one airport and hour."""
    departures_df, weather_df = read_history(cluster, medium_tables)
    hot_key = {"origin": "QHUB", "date": str(day(16)), "datetime_round": str(at(16, 8))}
    hot_key_df = departures_df.withColumns(
        {
            name: lit(value).cast(departures_df.schema[name].dataType)
            for name, value in hot_key.items()
        }
    )
    return checkpointed(departures_df.union(hot_key_df).repartition(8)), weather_df


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "join",
    [
        with_weather,
        weighted_history,
        lambda df, _: match_actuals(df, df.filter("delay > 500"), "date", "left_anti"),
        lambda df, _: newest(df, ["origin", "date"], "datetime_round"),
    ],
    ids=["weather", "weights", "purge", "newest"],
)
def test_hot_key_triggers_skew_join(hot_history, monkeypatch, capsys, join):
    monkeypatch.setattr(shaping, "BROADCAST_BYTES", 0)
    joined_df = join(*hot_history)
    joined_df.toArrow()
    assert "skew=true" in get_query_plan(joined_df, capsys)


@pytest.mark.parametrize("broadcast_bytes", [0, shaping.BROADCAST_BYTES])
def test_skewed_weather_hour_is_split_across_tasks(
    cluster, landing, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(shaping, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "CROWDED_HOUR_ROWS", 100)
    hours = [at(10, 8), at(10, 8), at(10, 9), None]
    tables = landing.add(
        departures=[flight(10, datetime_round=hour) for hour in [*hours, at(10, 10)]],
        weather=[observation(datetime=hour) for hour in hours],
    )
    flights_df, weather_df = read_history(cluster, tables)
    num_copies = when(F.hour("datetime") == 9, 2).otherwise(1000)
    replicated_df = weather_df.withColumn("copy", explode(sequence(lit(1), num_copies)))
    weather_df = checkpointed(replicated_df.repartition(8, "copy").drop("copy"))

    joined_rows = (
        with_weather(flights_df, weather_df)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    expected_rows = joins.join_on_hour(flights_df, weather_df).collect()
    assert Counter(row[:-1] for row in joined_rows) == Counter(
        map(tuple, expected_rows)
    )
    assert len(joined_rows) == 2 * 2000 + 2 + 1 + 1
    assert max(Counter(row.task for row in joined_rows).values()) < len(joined_rows) / 3


@pytest.mark.parametrize("job", ["join_hourly_weather", "category_codes"])
def test_skew_handling_preserves_results(spark, small_tables, monkeypatch, job):
    monkeypatch.setattr(joins, "CROWDED_HOUR_ROWS", 1)
    assert not joins.find_duplicate_hours(
        read_history(spark, small_tables)[1]
    ).isEmpty()
    assert_matches_sql(JOBS[job](spark, small_tables), job, small_tables)


def test_skewed_date_partition_is_written_by_multiple_tasks(
    cluster, hot_history, warehouse
):
    skewed_tables = {"departures": hot_history[0].filter(col("date") == day(16))}
    table = Warehouse(cluster, warehouse).seeded(layouts.DEPARTURES, skewed_tables)
    assert len(table.parts()) == 1 and len(table.read().inputFiles()) > 1


def test_date_filter_prunes_warehouse_partitions(spark, small_tables, store, capsys):
    for layout in (layouts.DEPARTURES, layouts.SCHEDULE):
        store.seeded(layout, small_tables)
    three_days_df = JOBS["relative_day_slice"](spark, store.root)
    assert_matches_sql(three_days_df, "relative_day_slice", small_tables)
    assert (
        get_query_plan(three_days_df, capsys).count("PartitionFilters: [isnotnull(date")
        == 2
    )


def test_row_index_is_contiguous_across_partitions(cluster):
    shuffled_df = cluster.range(5000).selectExpr("id * 7 % 5000 AS number")
    indexed_df = with_row_index(shuffled_df, ["number"])
    assert indexed_df.rdd.getNumPartitions() > 1
    assert indexed_df.filter("position = number").count() == 5000


def test_undersampling_handles_duplicate_rows_at_cutoff(cluster, landing):
    flights = (
        [flight(1, delay=0)] * 900 + [flight(2, delay=99)] * 333 + [flight(3, delay=0)]
    )
    job = "undersample_majority"
    tables = landing.add(departures=flights)
    assert_matches_sql(JOBS[job](cluster, tables), job, tables)


def test_large_category_lookup_is_not_broadcast(
    cluster, small_tables, monkeypatch, capsys
):
    monkeypatch.setattr(shaping, "BROADCAST_BYTES", 0)
    matrix_df = JOBS["training_matrix"](cluster, small_tables)
    assert_matches_sql(matrix_df, "training_matrix", small_tables)
    assert "Broadcast" not in get_query_plan(matrix_df, capsys)


def test_long_time_gap_is_filled_by_multiple_tasks(spark, landing):
    outlier = observation(datetime=at(10, 8).replace(year=2075))
    coverage_df = JOBS["weather_coverage"](
        spark, landing.add(weather=[observation(), outlier])
    )
    partition_sizes = [
        size for _, size in coverage_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


@pytest.mark.parametrize(
    ("job", "scans"), [("training_matrix", 2), ("long_delay_two_stage", 3)]
)
def test_history_scan_count_is_bounded(spark, small_tables, job, scans):
    departures_df, weather_df = read_history(spark, small_tables)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    tables = {
        "departures": departures_df.mapInArrow(count_rows, departures_df.schema),
        "weather": weather_df,
    }
    JOBS[job](spark, tables).toArrow()
    assert rows_read.value <= scans * departures_df.count()


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_tables, capsys):
    plan = get_query_plan(
        JOBS["validation_delay_quantile"](spark, small_tables), capsys
    )
    assert "EqualTo(date,2025-01-16)" in plan
    assert "carrier_code" not in plan
    plan = get_query_plan(JOBS["weather_join_audit"](spark, small_tables), capsys)
    assert "ReadSchema: struct<origin:string,datetime:timestamp_ntz>" in plan
    plan = get_query_plan(JOBS["forecast_accuracy"](spark, small_tables), capsys)
    assert "GreaterThanOrEqual(datetime," in plan
