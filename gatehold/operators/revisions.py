"""Deduplication and upserts for retried, rerun and corrected data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    to_json,
    when,
)

from gatehold.operators.joins import match_actuals, find_duplicate_hours
from gatehold.operators.shaping import as_lookup, with_group_aggregates
from gatehold.schemas import READINGS

# Identifies a file or API response across retries.
DELIVERY_KEY = ("origin", "delivery")
# Natural key of a flight across loads, compared with null-safe equality.
FLIGHT_KEY = ("origin", "date", "carrier_code", "flight", "scheduled_datetime")
HOUR_KEY = ("origin", "datetime")


def newest(
    df: DataFrame, keys: Sequence[str] = DELIVERY_KEY, version_col: str = "landing_id"
) -> DataFrame:
    """Return all rows of the latest version for each key, including duplicates."""
    with_latest = with_group_aggregates(df, keys, _newest=F.max(version_col))
    return with_latest.filter(col(version_col) == col("_newest")).drop("_newest")


def upsert_latest(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str] = DELIVERY_KEY,
    version_col: str = "landing_id",
) -> DataFrame:
    """Upsert incoming rows, keeping the latest version per key and preferring incoming on ties.

    The upsert is therefore idempotent and independent of the order in which versions arrive.
    """
    is_incoming = col("_incoming")
    combined = existing.withColumn("_incoming", lit(False)).unionByName(
        incoming.select(*existing.columns, lit(True).alias("_incoming"))
    )
    with_latest = with_group_aggregates(
        combined,
        keys,
        _newest=F.max(version_col),
        _offered=F.max(when(is_incoming, col(version_col))),
    )
    incoming_is_latest = col("_offered").eqNullSafe(col("_newest"))
    should_keep = (col(version_col) == col("_newest")) & (
        is_incoming == incoming_is_latest
    )
    return with_latest.filter(should_keep).select(*existing.columns)


def latest_update_per_flight(updates: DataFrame) -> DataFrame:
    """Return the latest update for each flight, by ``landing_id`` and then ``line_no``."""
    payload = struct(*(name for name in updates.columns if name not in FLIGHT_KEY))
    latest = max_by(payload, struct("landing_id", "line_no"))
    return (
        updates.groupBy(*FLIGHT_KEY)
        .agg(latest.alias("update"))
        .select(*FLIGHT_KEY, "update.*")
    )


def match_flights(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Perform a null-safe semi or anti join on ``FLIGHT_KEY``."""
    keys = as_lookup(
        right.select(*(col(key).alias(f"_{key}") for key in FLIGHT_KEY)).distinct()
    )
    return left.join(
        keys, [col(key).eqNullSafe(col(f"_{key}")) for key in FLIGHT_KEY], how
    )


def upsert_weather_hours(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert the latest incoming row per airport and hour, replacing all its existing rows."""
    latest = max_by(struct(*READINGS), struct("landing_id", "line_no")).alias(
        "readings"
    )
    updates = incoming.groupBy(*HOUR_KEY).agg(latest).select(*HOUR_KEY, "readings.*")
    return match_actuals(existing, incoming, "datetime", "left_anti").unionByName(
        updates
    )


def split_by_hour_uniqueness(weather: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split weather into rows unique per airport and hour, and duplicate or null-hour rows."""
    with_counts = weather.join(find_duplicate_hours(weather), list(HOUR_KEY), "left")
    is_unique = isnull("matches") & isnotnull("datetime")
    return with_counts.filter(is_unique).drop("matches"), with_counts.filter(
        ~is_unique
    ).drop("matches")


def count_hour_versions(weather: DataFrame) -> DataFrame:
    """Return the distinct ``readings`` per airport and hour, with their number of ``copies``."""
    versions = weather.groupBy(*HOUR_KEY, *READINGS).agg(count("*").alias("copies"))
    return versions.select(*HOUR_KEY, struct(*READINGS).alias("readings"), "copies")


def select_best_versions(versions: DataFrame) -> DataFrame:
    """Select the most complete, then most frequent, ``count_hour_versions`` row for each hour.

    Remaining ties are broken by the reading values, so the result does not depend on input order.
    """
    best = F.max(
        struct(_count_non_null_readings().alias("filled"), "copies", "readings")
    )
    return (
        versions.filter(col("datetime").isNotNull())
        .groupBy(*HOUR_KEY)
        .agg(
            best["readings"].alias("readings"),
            F.sum("copies").alias("copies"),
            count("*").alias("versions"),
        )
    )


def get_discarded_versions(versions: DataFrame, best_versions: DataFrame) -> DataFrame:
    """Return the ``count_hour_versions`` rows not in ``best_versions``, as rejected rows."""
    conflicts = best_versions.filter(col("versions") > 1).selectExpr(
        *HOUR_KEY, "readings AS chosen"
    )
    has_null_datetime = col("datetime").isNull()
    return (
        versions.join(as_lookup(conflicts), list(HOUR_KEY), "left")
        .filter(has_null_datetime | (col("readings") != col("chosen")))
        .select(
            "origin",
            when(has_null_datetime, "datetime")
            .otherwise("other_version")
            .alias("reject_reason"),
            to_json(struct("datetime", "copies", "readings.*")).alias("line"),
        )
    )


def _count_non_null_readings() -> Column:
    return expr(" + ".join(f"int(readings.{name} IS NOT NULL)" for name in READINGS))
