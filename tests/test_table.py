"""Tests for stored tables: atomic writes, partition replacement and lossless CSV round trips."""

import random

import pytest
from pyspark.sql.functions import assert_true, col

from gatehold.runtime import create_local_df
from gatehold.schemas import DATE, INT, TEXT, schema
from gatehold.sources.folder import ConcurrentWriteError, Journal
from gatehold.sources.table import Layout, RowCountError
from tests.building import day
from tests.comparing import assert_same_rows

LAYOUT = Layout("numbers", schema(date=DATE, source=TEXT, number=INT), "date")
ROWS = [(day(1), "a", 1), (day(2), "a", 2), (day(2), "b", 3), (None, "b", 4)]


@pytest.fixture
def table(spark, store):
    seeded_table = store.table(LAYOUT)
    seeded_table.write(create_local_df(spark, LAYOUT.schema, ROWS))
    return seeded_table


def test_missing_table_reads_as_empty_and_can_be_created(store):
    assert store.table(LAYOUT).read().schema == LAYOUT.schema
    assert not store.table(LAYOUT).exists()
    store.table(LAYOUT).create()
    assert store.table(LAYOUT).exists()


def test_rows_are_appended_by_column_name(spark, store, table):
    table.write(
        spark.sql(
            "SELECT 5 AS number, 'c' AS source, 0 AS other, DATE '2025-01-03' date"
        )
    )
    assert_same_rows(store.table(LAYOUT).read(), [*ROWS, (day(3), "c", 5)])


def test_partitions_are_filtered_by_day_and_source(table):
    assert table.days() == {"2025-01-01", "2025-01-02", "undated"}
    assert_same_rows(
        table.read(table.parts(days={"2025-01-02"}, sources={"b"})), ROWS[2:3]
    )


def test_rewrite_from_same_table_can_empty_a_partition(store, table):
    snapshot_df = table.read()
    replaced_parts = table.parts(sources={"a"})
    table.write(
        table.read(replaced_parts).filter("number = 2"), replacing=replaced_parts
    )
    assert_same_rows(store.table(LAYOUT).read(), ROWS[1:])
    assert table.days_changed_since(1) == {"2025-01-01", "2025-01-02"}
    assert table.unused_folders() == [
        f"{table.path}/{part.folder}" for part in replaced_parts
    ]
    assert_same_rows(snapshot_df, ROWS)


def test_opening_table_with_mismatched_schema_raises(store, table):
    with pytest.raises(ValueError, match="other columns"):
        store.table(Layout(LAYOUT.name, schema(number=TEXT)))


def test_failed_write_leaves_table_unchanged(store, table):
    failing_df = table.read().filter(assert_true(col("number") < 4).isNull())
    with pytest.raises(Exception, match="is not true"):
        table.overwrite(failing_df)
    assert_same_rows(store.table(LAYOUT).read(), ROWS)


def test_row_count_mismatch_aborts_commit(store, table):
    with pytest.raises(RowCountError):
        table.overwrite(table.read().filter("number > 1"), expected_rows=len(ROWS))
    assert_same_rows(store.table(LAYOUT).read(), ROWS)


def test_stale_writer_raises_concurrent_write_error(store, table):
    store.table(LAYOUT).write(table.read())
    with pytest.raises(ConcurrentWriteError):
        table.write(table.read())


def test_journal_finds_latest_entry_at_any_length(spark, warehouse):
    journal = Journal(spark, warehouse)
    for entry_count in range(20):
        assert journal.last_number() == entry_count
        journal.add({})


def test_csv_round_trips_arbitrary_text(spark, store):
    rng = random.Random(2)
    texts = ["".join(rng.choices(' a,"\\\r\n\t#é\x00\ufeff', k=5)) for _ in range(2000)]
    rows = [*zip(texts, reversed(texts)), (None, None), ("x" * 100_000, None)]
    layout = Layout("texts", schema(one=TEXT, other=TEXT), format="csv")
    assert_same_rows(
        store.table(layout).overwrite(create_local_df(spark, layout.schema, rows)), rows
    )
