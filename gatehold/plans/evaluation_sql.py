"""DuckDB reference queries for ``evaluation``."""

from gatehold.plans.exploration_sql import histogram_sql
from gatehold.plans.parsing_sql import FLIGHT_COLUMNS

FLIGHT_RESIDUALS = f"""
SELECT model, run_date, {FLIGHT_COLUMNS}, greatest(delay, 0) AS actual, prediction,
    actual - prediction AS residual
FROM scored_flights WHERE delay IS NOT NULL AND isfinite(prediction)
"""

REGRESSION_ERRORS = f"""
SELECT model, count(*) AS flights, avg(residual ** 2) AS mse, sqrt(mse) AS rmse,
    avg(abs(residual)) AS mae, avg(abs(residual) / (actual + 1e0)) AS shifted_mape
FROM ({FLIGHT_RESIDUALS}) GROUP BY model
"""

SHORT_DELAY_ERRORS = f"""
SELECT model, count(*) AS flights, sqrt(avg(residual ** 2)) AS rmse, avg(abs(residual)) AS mae,
    sqrt(avg((trunc(prediction) - actual) ** 2)) AS whole_rmse,
    avg(abs(trunc(prediction) - actual)) AS whole_mae
FROM ({FLIGHT_RESIDUALS}) WHERE actual < 60 GROUP BY model
"""

RESIDUAL_HISTOGRAM = histogram_sql(
    f"SELECT model, residual AS x FROM ({FLIGHT_RESIDUALS})", 20
)

_CLASSIFIER_SCORES = (
    "FROM scored_flights WHERE delay IS NOT NULL AND probability BETWEEN 0 AND 1"
)
_CONFUSION_METRICS = """
    count(*) FILTER (probability > threshold AND delay > 60) AS true_long,
    count(*) FILTER (probability > threshold AND delay <= 60) AS false_long,
    count(*) FILTER (probability <= threshold AND delay <= 60) AS true_short,
    count(*) FILTER (probability <= threshold AND delay > 60) AS false_short,
    true_short / nullif(true_short + false_long, 0) AS specificity
"""

CLASSIFIER_METRICS = f"""
SELECT model, threshold, {_CONFUSION_METRICS}, (true_long + true_short) / count(*) AS accuracy
FROM ({_CLASSIFIER_SCORES})
JOIN (VALUES ('weighted', 0.7e0), ('balanced', 0.6e0)) thresholds(model, threshold) USING (model)
GROUP BY model, threshold
"""

THRESHOLD_SWEEP = f"""
WITH steps AS (SELECT *, unnest(generate_series(5, 95, 5)) AS step FROM ({_CLASSIFIER_SCORES}))
SELECT model, CAST(step AS INT) AS threshold_percent, {_CONFUSION_METRICS},
    true_long / nullif(true_long + false_short, 0) AS recall
FROM (SELECT *, step / 100 AS threshold FROM steps) GROUP BY model, step
"""

TWO_STAGE_DELAY = f"""
SELECT run_date, {FLIGHT_COLUMNS}, probability, probability > 0.6 AS flagged,
    if(probability > 0.6, (
        SELECT avg(d.delay) FROM departures d WHERE d.delay > 60 AND d.date < s.run_date
    ), 0) AS predicted_minutes
FROM scored_flights s WHERE model = 'balanced' AND probability BETWEEN 0 AND 1
"""

MODEL_STALENESS = f"""
WITH aged AS (
    SELECT *, max(run_date) OVER (PARTITION BY model) - run_date < 7 AS recent
    FROM ({FLIGHT_RESIDUALS})
)
SELECT model, max(run_date) AS latest_run, count(*) FILTER (recent) AS recent_flights,
    count(*) FILTER (NOT recent) AS earlier_flights,
    avg(abs(residual)) FILTER (recent) AS recent_mae,
    avg(abs(residual)) FILTER (NOT recent) AS earlier_mae,
    (recent_mae > 1.25 * earlier_mae) IS TRUE AS is_stale
FROM aged GROUP BY model
"""

MODEL_LEADERBOARD = f"""
SELECT origin, model, count(*) AS flights, avg(abs(residual)) AS mae,
    sqrt(avg(residual ** 2)) AS rmse,
    CAST(row_number() OVER (PARTITION BY origin ORDER BY round(mae, 6), model) AS INT) AS place
FROM ({FLIGHT_RESIDUALS}) GROUP BY origin, model
"""
