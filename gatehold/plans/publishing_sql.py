"""DuckDB SQL equivalents of the ``publishing`` plans."""

from gatehold.plans.evaluation_sql import FLIGHT_RESIDUALS
from gatehold.plans.parsing_sql import FLIGHT_COLUMNS

PUBLISH_PREDICTIONS = f"""
SELECT {FLIGHT_COLUMNS}, datetime_round, minutes AS delay, prediction, model, run_date
FROM (SELECT *, TRY_CAST(round(prediction) AS INT) AS minutes FROM scored_flights)
WHERE model = 'boosted' AND date IS NOT NULL AND minutes IS NOT NULL
QUALIFY run_date = max(run_date) OVER (PARTITION BY origin, date)
"""

PREDICTION_DASHBOARD = f"""
SELECT origin, date, if(grouping(hour) = 1, 'all', coalesce(hour, 'unknown')) AS hour_slot,
    count(*) AS flights, avg(prediction) AS mean_prediction, max(prediction) AS max_prediction,
    count(*) FILTER (prediction > 60) AS long_flights
FROM (SELECT *, strftime(datetime_round, '%H') AS hour FROM ({PUBLISH_PREDICTIONS}))
GROUP BY origin, date, ROLLUP (hour)
"""

METRIC_HISTORY = f"""
WITH runs AS (
    SELECT model, run_date, count(*) AS flights, avg(residual ** 2) AS mse, sqrt(mse) AS rmse,
        avg(abs(residual)) AS mae
    FROM ({FLIGHT_RESIDUALS}) GROUP BY model, run_date
)
SELECT model, run_date, metric, flights, value,
    lag(value) OVER (PARTITION BY model, metric ORDER BY run_date) AS previous_value,
    CASE WHEN previous_value IS NULL THEN 'first'
        WHEN abs(value - previous_value) < 0.000001 THEN 'hold'
        WHEN value > previous_value THEN 'rise' ELSE 'fall' END AS trend
FROM runs UNPIVOT (value FOR metric IN (mse, rmse, mae))
"""
