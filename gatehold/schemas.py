"""Input table schemas. Timestamps are wall-clock times without a time zone."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DOUBLES = ArrayType(DOUBLE)
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
READING = DecimalType(5, 1)


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by nullable ``columns``."""
    base_fields = [field for base in base_schemas for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


# Hourly weather readings, in table column order.
READINGS = (
    "temp",
    "feelslike",
    "dew",
    "humidity",
    "precip",
    "precipprob",
    "preciptype",
    "snow",
    "snowdepth",
    "windgust",
    "windspeed",
    "winddir",
    "sealevelpressure",
    "cloudcover",
    "visibility",
    "solarradiation",
    "solarenergy",
    "uvindex",
    "severerisk",
    "conditions",
    "icon",
)
TEXT_READINGS = ("preciptype", "conditions", "icon")
NUMERIC_READINGS = tuple(name for name in READINGS if name not in TEXT_READINGS)

# Columns that may appear in the header of a weather export or weather API response.
RAW_WEATHER_COLUMNS = ("name", "datetime", *READINGS, "stations")

# Positional fields of the three flight file formats.
EXPORT_FIELDS = (
    "carrier_code",
    "date",
    "flight",
    "tail_number",
    "destination_airport",
    "scheduled_time",
    "actual_time",
    "scheduled_elapsed",
    "actual_elapsed",
    "delay",
    "wheels_off_time",
    "taxi_out",
    "carrier_delay",
    "weather_delay",
    "air_system_delay",
    "security_delay",
    "late_aircraft_delay",
)
INITIAL_LOAD_FIELDS = (
    "carrier_code",
    "flight",
    "destination_airport",
    "scheduled_time",
    "delay",
    "date",
)
STAGED_FIELDS = (
    "row_index",
    "date",
    "flight",
    "carrier_code",
    "scheduled_time",
    "delay",
    "destination_airport",
)

# Human-readable flight identifiers. scheduled_datetime is a time of day (HH:mm:ss).
FLIGHT = schema(
    origin=TEXT,
    carrier_code=TEXT,
    flight=INT,
    destination_airport=TEXT,
    scheduled_datetime=TEXT,
    date=DATE,
)
# datetime_round is the scheduled time truncated to the hour; delay is in signed minutes.
DEPARTURES = schema(FLIGHT, datetime_round=TIMESTAMP, delay=INT)
OBSERVATION = schema(
    datetime=TIMESTAMP,
    **{name: TEXT if name in TEXT_READINGS else READING for name in READINGS},
)
WEATHER = schema(schema(origin=TEXT), OBSERVATION)
FILE_LINES = schema(file_id=LONG, origin=TEXT, line_no=INT, line=TEXT)

# Daily raw feeds, one row per fetch. The first column is an ID that increases with each retry.
DAILY_FEEDS = {
    "staged_flights": schema(
        file_id=LONG,
        origin=TEXT,
        feed=TEXT,
        file_name=TEXT,
        landed_at=TIMESTAMP,
        body=TEXT,
    ),
    "weather_payloads": schema(
        payload_id=LONG,
        origin=TEXT,
        feed=TEXT,
        fetch_date=DATE,
        request_date=DATE,
        body=TEXT,
    ),
    "listing_pages": schema(
        page_id=LONG, origin=TEXT, feed=TEXT, fetch_date=DATE, url=TEXT, html=TEXT
    ),
    "flight_pages": schema(
        page_id=LONG, origin=TEXT, fetch_date=DATE, url=TEXT, html=TEXT
    ),
}
INPUT_TABLES = {
    "departures": DEPARTURES,
    "departures_to_test": DEPARTURES,
    "weather": WEATHER,
    "weather_predict": WEATHER,
    "scored_flights": schema(
        schema(model=TEXT, run_date=DATE),
        DEPARTURES,
        prediction=DOUBLE,
        probability=DOUBLE,
    ),
    "departure_exports": FILE_LINES,
    "weather_exports": FILE_LINES,
    "initial_departures": FILE_LINES,
    "aircraft_condition": schema(
        schema(report_id=LONG, origin=TEXT, carrier_code=TEXT, flight=INT, date=DATE),
        tail_number=TEXT,
        open_faults=INT,
    ),
    **DAILY_FEEDS,
}

# Daily feeds are named for the day they cover, relative to the fetch date.
YESTERDAY = "yesterday"
TODAY = "today"
TOMORROW = "tomorrow"
