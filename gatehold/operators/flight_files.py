"""Parse and validate departures from exports, initial loads and staged daily files."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnull,
    lit,
    pmod,
    regexp_substr,
    when,
    xxhash64,
)

from gatehold.functions.numbers import digits_only, whole_number
from gatehold.functions.times import (
    combine_date_hour,
    validate_clock_time,
    iso_date,
    us_date,
)
from gatehold.operators.lines import (
    explode_body_lines,
    filter_data_lines,
    with_parsed_record,
)
from gatehold.operators.rejects import REJECT_REASON, judge, unreadable
from gatehold.operators.shaping import with_pushdown_barrier
from gatehold.schemas import EXPORT_FIELDS, INITIAL_LOAD_FIELDS, STAGED_FIELDS, TOMORROW

# First date of the retained history; the exports go back much further.
HISTORY_START = dt.date(2021, 11, 1)

# Prefix of the ``source`` value for all rows from staged files.
STAGED_PREFIX = "staged-"
# Staged files with no date in their name are hashed into this many source buckets.
_NAME_BUCKETS = 64


def validate_exports(exports: DataFrame, cutoff: dt.date = HISTORY_START) -> DataFrame:
    """Validate every data line of the historical exports.

    The full ``record`` is kept because it is the deduplication key. Records dated before ``cutoff``
    are out of scope, so they are flagged ``too_old`` and never rejected, even if invalid.
    """
    raw_flight = col("record.flight")
    raw_delay = col("record.delay")
    parsed = _with_parsed_columns(
        with_parsed_record(filter_data_lines(exports), EXPORT_FIELDS),
        date=us_date(col("record.date")),
        flight=whole_number(raw_flight),
        delay=whole_number(raw_delay),
    ).withColumn("too_old", (col("date") < cutoff).eqNullSafe(True))
    validated = _validate_flights(
        parsed, unreadable(raw_flight, col("flight")), raw_delay
    )
    return validated.withColumn(
        REJECT_REASON, when(~col("too_old"), col(REJECT_REASON))
    )


def validate_initial_loads(files: DataFrame, *, header: bool = True) -> DataFrame:
    """Validate the data lines of initial-load files and convert them to the departures schema."""
    raw_flight = col("record.flight")
    raw_delay = col("record.delay")
    parsed = _with_parsed_columns(
        with_parsed_record(
            filter_data_lines(files, header=header), INITIAL_LOAD_FIELDS
        ),
        date=iso_date(col("record.date")),
        flight=whole_number(raw_flight, point_zero=True),
        delay=whole_number(raw_delay, point_zero=True),
    )
    return to_departures(
        _validate_flights(
            parsed, unreadable(raw_flight, col("flight")), raw_delay
        ).drop("record")
    )


def judge_staged_files(files: DataFrame) -> DataFrame:
    """Validate staged daily files and convert them to the departures schema with lineage columns.

    Scheduled flights have no delay yet, so that field is ignored in the ``tomorrow`` feed.
    """
    raw_delay = when(col("feed") != TOMORROW, col("record.delay"))
    with_lineage = files.select(
        "file_id",
        "origin",
        "feed",
        "body",
        col("file_name").alias("delivery"),
        _staged_source(col("file_name")).alias("source"),
    )
    parsed = _with_parsed_columns(
        with_parsed_record(
            filter_data_lines(explode_body_lines(with_lineage)), STAGED_FIELDS
        ),
        date=iso_date(col("record.date")),
        flight=digits_only(col("record.flight")),
        delay=whole_number(raw_delay, point_zero=True),
    )
    return to_departures(
        _validate_flights(parsed, col("flight").isNull(), raw_delay).drop("record")
    )


def to_departures(flights: DataFrame) -> DataFrame:
    """Replace ``scheduled_time`` with the table's time of day and the hourly weather join key."""
    time = col("scheduled_time")
    return flights.withColumns(
        {
            "scheduled_datetime": concat(time, lit(":00")),
            "datetime_round": combine_date_hour(col("date"), time),
        }
    ).drop("scheduled_time")


def _with_parsed_columns(records: DataFrame, **typed_columns: Column) -> DataFrame:
    """Add the columns common to all flight files, plus the format-specific ``typed_columns``."""
    return with_pushdown_barrier(
        records.withColumnRenamed("file_id", "landing_id"),
        carrier_code=col("record.carrier_code"),
        destination_airport=col("record.destination_airport"),
        scheduled_time=validate_clock_time(col("record.scheduled_time")),
        **typed_columns,
    )


def _validate_flights(
    df: DataFrame, has_invalid_flight: Column, raw_delay: Column
) -> DataFrame:
    return judge(
        df,
        malformed=isnull("record"),
        date=isnull("date"),
        time=isnull("scheduled_time"),
        flight=has_invalid_flight,
        delay=unreadable(raw_delay, col("delay")),
    )


def _staged_source(file_name: Column) -> Column:
    """Derive the source from the file name alone, so a redelivered file gets the same source."""
    file_date = regexp_substr(file_name, lit("[0-9]{4}-[0-9]{2}-[0-9]{2}"))
    bucket = pmod(xxhash64(file_name), _NAME_BUCKETS).cast("string")
    return concat(lit(STAGED_PREFIX), coalesce(file_date, bucket))
