"""Independent DuckDB reference queries used in tests to validate the request plans that produce exact results."""

from tideloom.plans.common_sql import (
    features_sql,
    holdout_sql,
    holt_winters_sql,
    interpolation_sql,
    profile_sql,
)

LATEST_SAMPLES = """
SELECT balancer_id, ts, requests, received_at
FROM (SELECT * REPLACE (CASE WHEN isfinite(requests) THEN requests END AS requests) FROM request_counts)
QUALIFY row_number() OVER (PARTITION BY balancer_id, ts ORDER BY received_at DESC, requests DESC NULLS LAST) = 1
"""

_STEPS = f"""
SELECT balancer_id, ts, requests AS observed, received_at IS NOT NULL AS has_row
FROM (
    SELECT balancer_id, unnest(generate_series(min(ts), max(ts), INTERVAL 5 MINUTE)) AS ts
    FROM request_counts GROUP BY balancer_id
) LEFT JOIN ({LATEST_SAMPLES}) USING (balancer_id, ts)
"""

INTERPOLATED_STEPS = interpolation_sql(_STEPS, "balancer_id")

REQUEST_GRID = f"SELECT balancer_id, ts, observed, y FROM ({INTERPOLATED_STEPS})"

HOURLY_TOTALS = f"""
SELECT balancer_id, date_trunc('hour', ts) AS ts, coalesce(sum(y), 0) AS y FROM ({REQUEST_GRID}) GROUP BY 1, 2
"""

REQUEST_HOURLY_SERIES = holdout_sql(HOURLY_TOTALS, "balancer_id", "ts", 48)

REQUEST_PROFILE = profile_sql(REQUEST_GRID, "balancer_id")

REQUEST_GRID_AUDIT = f"""
WITH steps AS ({_STEPS}),
times AS (
    SELECT balancer_id, ts, count(*) AS n, count(DISTINCT requests) FILTER (isfinite(requests)) AS n_values
    FROM request_counts GROUP BY ALL
),
raw AS (
    SELECT balancer_id, sum(n)::BIGINT AS n_rows, sum(n - 1)::BIGINT AS repeated_rows,
           count(*) FILTER (n_values > 1) AS conflicting_times, count(*) FILTER (has_row IS NULL) AS off_grid_times
    FROM times LEFT JOIN steps USING (balancer_id, ts) GROUP BY ALL
),
grid AS (
    SELECT balancer_id, count(*) AS grid_steps, count(*) FILTER (NOT has_row) AS absent_steps,
           count(*) FILTER (has_row AND observed IS NULL) AS null_steps
    FROM steps GROUP BY ALL
),
runs AS (
    SELECT balancer_id, run, count(*) FILTER (observed IS NULL) AS run_length
    FROM (SELECT *, count(observed) OVER (PARTITION BY balancer_id ORDER BY ts) AS run FROM steps) GROUP BY ALL
)
SELECT balancer_id, n_rows, repeated_rows, conflicting_times, grid_steps, off_grid_times, absent_steps,
       null_steps, longest_gap
FROM raw JOIN grid USING (balancer_id)
JOIN (SELECT balancer_id, max(run_length) AS longest_gap FROM runs GROUP BY ALL) USING (balancer_id)
"""

REQUEST_DAILY_CYCLE = f"""
WITH series AS ({HOURLY_TOTALS}),
hours AS (
    SELECT balancer_id, hour(ts)::INT AS hour, count(*) AS n_hours, avg(y) AS y_mean, max(y) AS y_max,
           max(avg(y)) OVER (PARTITION BY balancer_id) AS top
    FROM series GROUP BY 1, 2
)
SELECT balancer_id, hour, n_hours, y_mean, y_max, y_mean / nullif(overall, 0) AS cycle_index,
       hour = min(hour) FILTER (top - y_mean <= 1e-9 * abs(top)) OVER (PARTITION BY balancer_id) AS is_peak
FROM hours JOIN (SELECT balancer_id, avg(y) AS overall FROM series GROUP BY ALL) USING (balancer_id)
"""

REQUEST_FEATURES = features_sql(
    REQUEST_HOURLY_SERIES,
    "balancer_id",
    "ts",
    (1, 2, 3, 6, 12, 24, 48),
    (6, 24),
    ("hour", "dow"),
)

REQUEST_TRAINING_ROWS = f"""
SELECT balancer_id, ts, y AS label, * EXCLUDE (balancer_id, ts, y, is_test)
FROM ({REQUEST_FEATURES}) WHERE NOT is_test AND lag_48 IS NOT NULL
"""

REQUEST_NAIVE_FORECAST = f"""
WITH series AS ({REQUEST_HOURLY_SERIES}),
origins AS (SELECT balancer_id, max(ts) AS origin, arg_max(y, ts) AS yhat FROM series WHERE NOT is_test GROUP BY ALL)
SELECT balancer_id, date_diff('hour', origin, ts)::INT AS h, ts, y, yhat
FROM series JOIN origins USING (balancer_id) WHERE is_test
"""

_TRAINING_HOURS = f"SELECT * FROM ({REQUEST_HOURLY_SERIES}) WHERE NOT is_test"

REQUEST_HOLT_WINTERS_FIXED = f"""
SELECT balancer_id, h, origin + to_hours(h) AS ts, yhat, sse
FROM ({holt_winters_sql(_TRAINING_HOURS, "balancer_id", "ts", 24, 48, [0.3], [0.01], [0.2])})
"""
