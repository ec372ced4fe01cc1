"""Feature engineering on flight and weather data."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, weekday, when

from gatehold.functions import delays
from gatehold.operators.census import NO_PRECIPITATION
from gatehold.operators.codebook import CodeBook
from gatehold.operators.joins import with_weather
from gatehold.schemas import READING

# Weather readings used by the models. The others are redundant or mostly null.
MODEL_READINGS = (
    "temp",
    "humidity",
    "precip",
    "preciptype",
    "snowdepth",
    "windgust",
    "windspeed",
    "winddir",
    "sealevelpressure",
    "cloudcover",
    "visibility",
    "solarradiation",
    "conditions",
)
# Downstream tables depend on these names, including the typo in the first one.
DERIVED_FEATURES = (
    "winspeed_greater_17",
    "is_freezing_rain",
    "is_first_day_half",
    "weekday",
    "is_weekend",
    "season",
)
FEATURES = (
    "carrier_code",
    "flight",
    "destination_airport",
    *MODEL_READINGS,
    *DERIVED_FEATURES,
)

TRAIN = "train"
VALIDATION = "validation"


def build_raw_features(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Flights with a clipped delay, ``MODEL_READINGS`` and ``DERIVED``; nothing is encoded yet.

    The weather service leaves out gusts, sunshine and precipitation when there are none, so for
    these three a null is filled in. Other nulls are real gaps and stay.
    """
    date, zero = col("date"), lit(0).cast(READING)
    columns = {
        "delay": delays.clipped(col("delay")),
        "winspeed_greater_17": delays.strong_wind_flag(col("windspeed")),
        "is_freezing_rain": delays.freezing_rain_flag(col("preciptype")),
        "is_first_day_half": delays.is_daytime(col("scheduled_datetime")),
        "weekday": weekday(date),
        "is_weekend": delays.is_weekend(date),
        "season": delays.season(date),
        "windgust": coalesce("windgust", zero),
        "solarradiation": coalesce("solarradiation", zero),
        "preciptype": coalesce("preciptype", lit(NO_PRECIPITATION)),
    }
    enriched = with_weather(flights, weather).withColumns(columns)
    return enriched.select(*flights.columns, *MODEL_READINGS, *DERIVED_FEATURES)


def with_feature_array(raw_features: DataFrame, codebook: CodeBook) -> DataFrame:
    """Add ``features``: ``FEATURES`` as doubles, with categoricals encoded and other nulls as 0."""
    encoded = codebook.encode(raw_features)
    numeric_cols = (
        f"{name}_code" if name in codebook.sizes else name for name in FEATURES
    )
    elements_sql = ", ".join(f"coalesce(double({name}), 0D)" for name in numeric_cols)
    return encoded.selectExpr(
        *raw_features.columns, f"array({elements_sql}) AS features"
    )


def with_labels(
    history: DataFrame,
    validation_day: dt.date | None,
    long_delay: int = delays.LONG_DELAY_MINUTES,
) -> DataFrame:
    """Add the ``role`` and both labels to flights with a date and a clipped delay."""
    return history.withColumns(
        {
            "role": when(col("date") == validation_day, VALIDATION).otherwise(TRAIN),
            "log_label": delays.log_delay(col("delay")),
            "is_long": delays.is_long(col("delay"), long_delay),
        }
    )


def build_schedule_matrix(
    schedule: DataFrame, forecast: DataFrame, codebook: CodeBook
) -> DataFrame:
    """Return scheduled flights with their raw features and the encoded ``features`` array."""
    return with_feature_array(build_raw_features(schedule, forecast), codebook)
