"""DuckDB SQL equivalents of the final tables produced by ``aggregates``."""

from gatehold.plans.evaluation_sql import FLIGHT_RESIDUALS

STREAM_MEAN_STATE = """
SELECT origin, CAST(sum(greatest(delay, 0)) AS BIGINT) AS total_sum, count(*) AS total_rows,
    total_sum / total_rows AS mean_delay, max(date) AS latest_date
FROM departures WHERE delay IS NOT NULL GROUP BY origin
"""

STREAM_MODEL_ERRORS = f"""
SELECT model, date, count(*) AS flights, avg(abs(residual)) AS mae, sqrt(avg(residual ** 2)) AS rmse
FROM ({FLIGHT_RESIDUALS}) WHERE date IS NOT NULL GROUP BY model, date
"""
