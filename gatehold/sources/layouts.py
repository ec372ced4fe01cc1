"""The warehouse tables that several jobs share."""

from gatehold import schemas
from gatehold.schemas import DATE, DOUBLE, INT, LONG, TEXT, schema
from gatehold.sources.table import Layout

# Row-level lineage. source identifies the load, which a rerun overwrites in full. delivery is the
# key shared by a file or API response and its retries, and landing_id identifies each attempt.
LINEAGE = schema(source=TEXT, delivery=TEXT, landing_id=LONG, line_no=INT)
_OPTIONAL_COLUMNS = ("delivery", "landing_id", "line_no")

DEPARTURES = Layout(
    "departures", schema(schemas.DEPARTURES, LINEAGE), "date", _OPTIONAL_COLUMNS
)
SCHEDULE = Layout("departures_to_test", DEPARTURES.schema, "date", _OPTIONAL_COLUMNS)
WEATHER = Layout(
    "weather", schema(schemas.WEATHER, LINEAGE), "datetime", _OPTIONAL_COLUMNS
)
FORECAST = Layout("weather_predict", WEATHER.schema, "datetime", _OPTIONAL_COLUMNS)
SCORED_FLIGHTS = Layout(
    "scored_flights", schemas.INPUT_TABLES["scored_flights"], "date"
)

# These tables are also job inputs, so a warehouse can be used as the input directory.
STORED_INPUTS = {
    layout.name: layout
    for layout in (DEPARTURES, SCHEDULE, WEATHER, FORECAST, SCORED_FLIGHTS)
}

QUARANTINE = Layout(
    "quarantine",
    schema(
        source=TEXT,
        origin=TEXT,
        landing_id=LONG,
        line_no=INT,
        reject_reason=TEXT,
        line=TEXT,
    ),
    optional=("landing_id", "line_no"),
)
METRIC_HISTORY = Layout(
    "metric_history",
    schema(model=TEXT, run_date=DATE, metric=TEXT, flights=LONG, value=DOUBLE),
)
