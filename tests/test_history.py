"""Tests for historical jobs: output files, quarantined records, reports and idempotency."""

import csv
import datetime as dt
from pathlib import Path

from gatehold.plans import history
from gatehold.sources import layouts
from tests.building import payload_line, export_line, file_lines, flight, observation
from tests.comparing import assert_same_rows

INITIAL_LOAD_LINE = "X1,5,BBB,07:59,3.0,2022-02-01"


def read_csv_records(store, folder_name: str) -> list[dict]:
    """Read all CSV records under a folder in file path order, without using Spark."""
    paths = Path(store.root, folder_name).rglob("*.csv")
    return [
        row
        for path in sorted(paths)
        for row in csv.DictReader(path.read_text().splitlines())
    ]


def test_cleaning_reports_duplicates_and_quarantines_invalid_lines(
    spark, landing, store
):
    lines = [
        export_line(),
        export_line(),
        export_line(tail="T2"),
        export_line(date="10/31/2021"),
    ]
    invalid = [export_line(time="24:00"), export_line(time="24:00"), "footer"]
    tables = landing.add(departure_exports=file_lines(9, "header", *lines, *invalid))
    for _ in range(2):
        history.clean_departure_history(spark, tables, store.root)

    records = read_csv_records(store, "departure_history")
    assert [row["datetime"] for row in records] == ["2021-11-02 07:59:00"] * 2
    report = store.last_report("clean_departure_history")
    assert report == {"with_duplicates": 3, "without_duplicates": 2}
    assert_same_rows(
        store.quarantine("clean_departure_history").read().drop("source", "origin"),
        [
            (9, 5, "time", invalid[0]),
            (9, 6, "time", invalid[1]),
            (9, 7, "malformed", "footer"),
        ],
    )


def test_cutoff_date_is_configurable(spark, landing):
    tables = landing.add(
        departure_exports=file_lines(9, "", export_line(date="1/1/2021"))
    )
    assert (
        history.clean_departure_history(
            spark, tables, cutoff=dt.date(2021, 1, 1)
        ).count()
        == 1
    )


def test_weather_history_is_written_in_time_order(spark, medium_tables, store):
    history.clean_weather_history(spark, medium_tables, store.root)
    records = read_csv_records(store, "weather_history")
    sort_keys = [(row["origin"], row["datetime"]) for row in records]
    assert sort_keys and sort_keys == sorted(sort_keys)


def test_backfills_overwrite_existing_rows(spark, landing, store):
    tables = landing.add(
        departures=[flight(delay=99)],
        weather=[observation(temp=99)],
        departure_exports=file_lines(1, "header", export_line()),
        weather_exports=file_lines(2, "datetime,temp", payload_line(3, temp=-4)),
    )
    store.seeded(layouts.DEPARTURES, tables)
    store.seeded(layouts.WEATHER, tables)
    assert_same_rows(
        history.backfill_departures(spark, tables, store.root).select("delay"), [(3,)]
    )
    unsigned_df = history.backfill_weather(spark, tables, store.root, signed=False)
    assert_same_rows(unsigned_df.select("temp"), [(0,)])


def test_initial_load_recovers_from_interruption_and_is_idempotent(
    spark, landing, store, stopping
):
    tables = landing.add(
        initial_departures=file_lines(1, "header", *[INITIAL_LOAD_LINE] * 12)
    )
    with stopping("warehouse/departures", after_successes=1):
        history.load_departures_if_empty(spark, tables, store.root)
    assert store.table(layouts.DEPARTURES).exists()

    for expected_counts in ([12, 0], [0, 0]):
        assert history.load_departures_if_empty(spark, tables, store.root).count() == 12
        report = store.last_report("load_departures_if_empty")
        assert (report["loaded"], len(report["preview"])) == (expected_counts, 10)


def test_initial_load_supports_files_without_header(spark, landing):
    tables = landing.add(
        initial_departures=file_lines(1, INITIAL_LOAD_LINE, INITIAL_LOAD_LINE)
    )
    assert history.load_departures_if_empty(spark, tables, header=False).count() == 2
