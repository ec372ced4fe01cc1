"""DuckDB reference queries for the exact (non-approximate) reports in ``exploration``."""

from gatehold.plans.features_sql import DATED_HISTORY, TRAINING_FEATURES
from gatehold.plans.parsing_sql import FLIGHT_COLUMNS

_TRAIN = f"FROM ({DATED_HISTORY}) WHERE NOT held_out"
_VALIDATION = f"FROM ({DATED_HISTORY}) WHERE held_out"


def histogram_sql(source_sql: str, bins: int) -> str:
    """Build a query for an equal-width histogram of ``x`` per ``model`` in ``source_sql``."""
    return f"""
        WITH points AS ({source_sql}), bins AS (
            SELECT model, min(x) AS low, max(x) AS high,
                unnest(generate_series(1, if(min(x) < max(x), {bins}, 1))) AS bin
            FROM points GROUP BY model
        ), edges AS (
            SELECT model, CAST(bin AS INT) AS bin, bin = {bins} OR low = high AS is_last,
                low + (high - low) * (bin - 1) / {bins} AS lower_edge,
                low + (high - low) * bin / {bins} AS upper_edge
            FROM bins
        )
        SELECT model, bin, lower_edge, upper_edge, count(*) FILTER (
            x + 1e-9 >= lower_edge AND (is_last OR x + 1e-9 < upper_edge)
        ) AS flights
        FROM edges JOIN points USING (model) GROUP BY ALL"""


def _airport_and_overall_sql(agg_exprs: str, source_sql: str) -> str:
    return f"""
        SELECT 'airport' AS scope, origin, {agg_exprs} FROM ({source_sql}) GROUP BY origin
        UNION ALL SELECT 'all', '*', {agg_exprs} FROM ({source_sql})"""


CLASS_BALANCE = _airport_and_overall_sql(
    """count(*) AS flights, count(*) FILTER (delay > 60) AS long_flights,
    avg(CAST(delay > 60 AS INT)) AS long_share""",
    _TRAIN,
)

UNDERSAMPLE_MAJORITY = f"""
SELECT {FLIGHT_COLUMNS}, delay, delay > 60 AS is_long FROM ({_TRAIN})
QUALIFY row_number() OVER (
    PARTITION BY delay > 60
    ORDER BY date, scheduled_datetime, origin, carrier_code, flight, destination_airport, delay
) <= count(*) FILTER (delay > 60) OVER ()
"""

VALIDATION_DELAY_QUANTILE = _airport_and_overall_sql(
    "count(*) AS flights, quantile_cont(delay, 0.95) AS delay_p95", _VALIDATION
)

_LOG_LABELS = f"SELECT 0 AS model, ln(delay + 1e0) AS x FROM ({_TRAIN})"

LOG_DELAY_HISTOGRAM = (
    f"SELECT * EXCLUDE (model) FROM ({histogram_sql(_LOG_LABELS, 10)})"
)

DELAY_BY_FEATURE = f"""
WITH texts AS (
    SELECT delay, CAST(COLUMNS([
        'carrier_code', 'preciptype', 'conditions', 'winspeed_greater_17', 'is_freezing_rain',
        'is_first_day_half', 'weekday', 'season'
    ]) AS VARCHAR) FROM ({TRAINING_FEATURES})
)
SELECT feature, value, count(*) AS flights, avg(delay) AS mean_delay,
    avg(CAST(delay > 60 AS INT)) AS long_share
FROM (UNPIVOT texts ON COLUMNS(* EXCLUDE (delay)) INTO NAME feature VALUE value) GROUP BY ALL
"""
