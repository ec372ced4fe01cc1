"""Data quality and reconciliation metrics for raw input and stored tables."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    posexplode,
    try_divide,
    when,
)

from gatehold.functions.numbers import looks_numeric
from gatehold.operators.joins import (
    filter_dated,
    join_on_hour,
    labelled,
    count_rows_per_hour,
)
from gatehold.operators.rejects import REJECT_REASON
from gatehold.operators.revisions import FLIGHT_KEY
from gatehold.operators.weather_files import raw_numeric_readings
from gatehold.schemas import NUMERIC_READINGS, READING


def export_line_counts(exports: DataFrame, validated_df: DataFrame) -> DataFrame:
    """Count each airport's export lines by outcome. Airports without data lines get zeros."""
    outcome = (
        when(col(REJECT_REASON) == "malformed", "malformed")
        .when(col(REJECT_REASON).isNotNull(), "invalid")
        .when(col("too_old"), "before_cutoff")
        .otherwise("kept")
    )
    records = validated_df.groupBy("origin", "record", outcome.alias("outcome")).count()
    line_count = col("count")
    is_malformed = col("outcome") == "malformed"
    return (
        records.unionByName(exports.select("origin"), allowMissingColumns=True)
        .groupBy("origin")
        .agg(
            F.sum(line_count).alias("offered"),
            F.sum(when(is_malformed, line_count)).alias("malformed"),
            F.sum(when(~is_malformed, line_count - 1)).alias("duplicates"),
            *(
                count_if(col("outcome") == name).alias(name)
                for name in ("before_cutoff", "invalid", "kept")
            ),
        )
        .fillna(0)
    )


def column_profile(records: DataFrame, n_columns: int) -> DataFrame:
    """Count non-nulls and infer the type at each position of the deduplicated ``values`` arrays."""
    distinct_df = records.select("origin", "values").distinct()
    cells = distinct_df.select(posexplode("values").alias("index", "text"))
    value_counts = cells.groupBy("index", "text").count()
    positions = records.sparkSession.range(n_columns, numPartitions=1).selectExpr(
        "int(id) AS index"
    )
    text = col("text")

    def count_cells(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    non_null_count = count_cells(text.isNotNull())
    numeric_count = count_cells(text.rlike(r"\A-?[0-9]++(?:\.[0-9]++)?\z"))
    inferred_type = (
        when(non_null_count == 0, "empty")
        .when(numeric_count < non_null_count, "text")
        .when(count_cells(text.contains(".")) > 0, "decimal")
        .otherwise("integer")
    )
    return (
        value_counts.unionByName(positions, allowMissingColumns=True)
        .groupBy((col("index") + 1).alias("position"))
        .agg(
            count_cells(lit(True)).alias("records"),
            non_null_count.alias("non_null"),
            numeric_count.alias("numeric_values"),
            inferred_type.alias("kind"),
        )
    )


def coercion_counts(aligned_df: DataFrame) -> DataFrame:
    """Summarise type coercion outcomes for aligned lines, per airport and numeric reading."""
    cells = aligned_df.select(
        "origin", posexplode(raw_numeric_readings()).alias("index", "text")
    )
    text = col("text")
    is_numeric = col("numeric")
    number = col("number")
    typed_df = cells.withColumn("numeric", looks_numeric(text)).withColumn(
        "number", when(is_numeric, text.try_cast(READING))
    )

    def sum_as_decimal(values: Column) -> Column:
        return coalesce(F.sum(values.cast("decimal(10,1)")), lit(0)).cast(
            "decimal(20,1)"
        )

    counts = typed_df.groupBy("origin", col("index").alias("reading")).agg(
        count_if(text.isNull()).alias("missing"),
        count(number).alias("numbers"),
        count_if(is_numeric & number.isNull()).alias("unreadable"),
        count_if(~is_numeric).alias("zeroed"),
        count_if(number < 0).alias("negatives"),
        sum_as_decimal(number).alias("signed_sum"),
        sum_as_decimal(when(number > 0, number)).alias("unsigned_sum"),
    )
    return counts.withColumn("reading", lit(list(NUMERIC_READINGS))[col("reading")])


def weather_match_counts(departures: DataFrame, weather: DataFrame) -> DataFrame:
    """Count labelled flights that join to zero or multiple weather rows, per airport and day."""
    hourly_df = (
        filter_dated(labelled(departures))
        .groupBy("origin", "date", "datetime_round")
        .count()
    )
    flight_count = col("count")
    match_count = coalesce("matches", lit(0))
    return (
        join_on_hour(hourly_df, count_rows_per_hour(weather))
        .groupBy("origin", "date")
        .agg(
            F.sum(flight_count).alias("flights"),
            F.sum(when(match_count == 0, flight_count).otherwise(0)).alias(
                "without_weather"
            ),
            F.sum(when(match_count > 1, flight_count).otherwise(0)).alias("multiplied"),
            F.sum(flight_count * greatest(match_count, lit(1))).alias("joined_rows"),
        )
    )


def table_coverage(
    departures: DataFrame, weather: DataFrame, schedule: DataFrame, forecast: DataFrame
) -> DataFrame:
    """Return loaded day and hour counts and each table's latest date or timestamp, per airport."""
    days = departures.groupBy("origin", col("date").alias("actual")).agg(
        F.max(when(col("delay").isNotNull(), col("date"))).alias("labelled")
    )
    time_dfs = [
        days,
        weather.select("origin", col("datetime").alias("observed")).distinct(),
        schedule.select("origin", col("date").alias("scheduled")),
        forecast.select("origin", col("datetime").alias("forecast")),
    ]
    union_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), time_dfs
    )
    time_cols = ("actual", "labelled", "scheduled", "observed", "forecast")
    return union_df.groupBy("origin").agg(
        count("actual").alias("actual_days"),
        count("observed").alias("observed_hours"),
        *(F.max(name).alias(f"latest_{name}") for name in time_cols),
    )


def reconcile_schedule_with_actuals(
    schedule: DataFrame, departures: DataFrame
) -> DataFrame:
    """Count matched and unmatched flights for each airport and day present in both tables."""
    planned, flown = col("planned"), col("flown")
    union_df = schedule.withColumn("planned", lit(True)).unionByName(
        departures.withColumn("planned", lit(False))
    )
    flights = (
        filter_dated(union_df)
        .groupBy(*FLIGHT_KEY)
        .agg(bool_or(planned).alias("planned"), bool_or(~planned).alias("flown"))
    )
    matched_count = count_if(planned & flown)
    daily_counts = flights.groupBy("origin", "date").agg(
        matched_count.alias("matched"),
        count_if(~flown).alias("schedule_only"),
        count_if(~planned).alias("actual_only"),
        try_divide(matched_count, count_if(planned)).alias("matched_share"),
        (bool_or(planned) & bool_or(flown)).alias("in_both"),
    )
    return daily_counts.filter("in_both").drop("in_both")
