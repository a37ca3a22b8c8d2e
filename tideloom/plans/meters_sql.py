"""Independent DuckDB reference queries used in tests to validate the meter plans that produce exact results."""

from tideloom.plans.common_sql import (
    MAE,
    RMSE,
    WAPE,
    day_first_time_sql,
    features_sql,
    holdout_sql,
    interpolation_sql,
    plain_decimal_sql,
    profile_sql,
)

CLEAN_METER_READINGS = f"""
SELECT * FROM (
    SELECT meter_id, {day_first_time_sql("reading_date", "reading_time")} AS ts,
           {plain_decimal_sql("global_active_power")} AS kw
    FROM meter_readings
) WHERE ts IS NOT NULL AND kw IS NOT NULL
"""

METER_HOURLY_MEANS = f"""
SELECT meter_id, date_trunc('hour', ts) AS ts, count(*) AS n_readings, avg(kw::DECIMAL(30, 12)) AS y
FROM ({CLEAN_METER_READINGS}) GROUP BY 1, 2
"""

_RECENT_HOURS = f"""
WITH kept AS (
    SELECT * FROM ({METER_HOURLY_MEANS}) QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY ts DESC) <= 2160
)
SELECT meter_id, ts, y AS observed
FROM (SELECT meter_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts FROM kept GROUP BY meter_id)
LEFT JOIN kept USING (meter_id, ts)
"""

METER_RECENT_SERIES = holdout_sql(
    f"SELECT meter_id, ts, y, is_filled FROM ({interpolation_sql(_RECENT_HOURS, 'meter_id')})",
    "meter_id",
    "ts",
    48,
)

METER_LOAD_PROFILE = profile_sql(METER_HOURLY_MEANS, "meter_id")

METER_OUTAGES = f"""
SELECT meter_id, ts + INTERVAL 1 HOUR AS first_ts, lead(ts) OVER w - INTERVAL 1 HOUR AS last_ts,
       date_diff('hour', ts, lead(ts) OVER w) - 1 AS n_hours, y AS y_before, lead(y) OVER w AS y_after
FROM ({METER_HOURLY_MEANS}) WINDOW w AS (PARTITION BY meter_id ORDER BY ts) QUALIFY n_hours > 0
"""

METER_LAG_CORRELATIONS = f"""
WITH centred AS MATERIALIZED (
    SELECT meter_id, ts, y, y - avg(y) OVER (PARTITION BY meter_id) AS d FROM ({METER_RECENT_SERIES}) WHERE NOT is_test
),
spread AS (SELECT meter_id, CASE WHEN min(y) < max(y) THEN sum(d * d) END AS squares FROM centred GROUP BY ALL)
SELECT now.meter_id, k::INT AS lag_hours, count(*) AS n_pairs, sum(now.d * earlier.d) / squares AS autocorrelation
FROM (SELECT *, unnest(generate_series(1, 168)) AS k FROM centred) now
JOIN centred earlier ON earlier.meter_id = now.meter_id AND earlier.ts = now.ts - to_hours(k)
JOIN spread ON spread.meter_id = now.meter_id
GROUP BY now.meter_id, k, squares
"""

METER_FEATURES = features_sql(
    METER_RECENT_SERIES,
    "meter_id",
    "ts",
    (1, 2, 3, 6, 12, 24, 48, 168),
    (6, 24),
    ("hour", "dow", "is_weekend"),
)

METER_DIRECT_TRAINING_SET = f"""
WITH hours AS MATERIALIZED ({METER_FEATURES})
SELECT now.meter_id, now.ts, h::INT AS h, later.ts AS target_ts, later.y AS target, later.is_test AS target_in_test,
       now.* EXCLUDE (meter_id, ts, y, is_test, h)
FROM (SELECT *, unnest(generate_series(1, 48)) AS h FROM hours WHERE NOT is_test AND lag_168 IS NOT NULL) now
JOIN hours later ON later.meter_id = now.meter_id AND later.ts = now.ts + to_hours(h)
"""

METER_ORIGIN_FEATURES = f"""
SELECT meter_id, h::INT AS h, ts AS origin_ts, ts + to_hours(h) AS target_ts, lag_168 IS NOT NULL AS is_complete,
       * EXCLUDE (meter_id, ts, y, is_test, h)
FROM (
    SELECT * FROM ({METER_FEATURES}) WHERE NOT is_test
    QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY ts DESC) = 1
), generate_series(1, 48) steps(h)
"""

METER_DAY_EARLIER_FORECAST = f"""
WITH series AS MATERIALIZED ({METER_RECENT_SERIES})
SELECT now.meter_id, now.ts, now.y, earlier.y AS yhat
FROM series now LEFT JOIN series earlier ON earlier.meter_id = now.meter_id AND earlier.ts = now.ts - INTERVAL 24 HOUR
WHERE now.is_test
"""

ROLLING_ORIGIN_BACKTEST = f"""
WITH origins AS (
    SELECT meter_id, ts AS origin_ts,
           list(y) OVER (PARTITION BY meter_id ORDER BY ts ROWS BETWEEN 23 PRECEDING AND 48 FOLLOWING) AS ys
    FROM ({METER_RECENT_SERIES}) QUALIFY hour(ts) = 23 AND len(ys) = 72
),
pairs AS (
    SELECT meter_id, origin_ts, model, ys[24 + h] AS y, ys[if(model = 'naive', 24, (h - 1) % 24 + 1)] AS yhat
    FROM origins, generate_series(1, 48) steps(h), unnest(['naive', 'seasonal_naive']) models(model)
)
SELECT meter_id, origin_ts, model, {MAE} AS mae, {RMSE} AS rmse, {WAPE} AS wape FROM pairs GROUP BY ALL
"""

# The lists hold the latest values (ys), twice-differenced values (w) and residuals (e), newest first.
METER_SARIMA_FIXED = f"""
WITH RECURSIVE points AS MATERIALIZED (
    SELECT meter_id, ts, y, is_test, row_number() OVER (PARTITION BY meter_id ORDER BY ts) AS t
    FROM ({METER_RECENT_SERIES}) QUALIFY count(*) FILTER (NOT is_test) OVER (PARTITION BY meter_id) >= 52
),
states AS (
    SELECT meter_id, 51::BIGINT AS t, NULL::TIMESTAMP AS ts, 0 AS h, 0::DOUBLE AS css, ys,
           list_transform(generate_series(1, 26), lambda i: ys[i] - ys[i + 1] - ys[i + 24] + ys[i + 25]) AS w,
           list_transform(generate_series(1, 26), lambda i: 0::DOUBLE) AS e
    FROM (SELECT meter_id, list(y ORDER BY t DESC) AS ys FROM points WHERE t <= 51 GROUP BY ALL)
    UNION ALL
    SELECT meter_id, t, ts, h + is_test::INT, css + shock * shock, list_prepend(carried + expected + shock, ys[:25]),
           list_prepend(expected + shock, w[:25]), list_prepend(shock, e[:25])
    FROM (
        SELECT points.*, h, css, ys, w, e, ys[1] + ys[24] - ys[25] AS carried,
               0.4 * w[1] + 0.1 * w[2] + 0.1 * w[24] - 0.04 * w[25] - 0.01 * w[26]
               - 0.8 * e[1] - 0.1 * e[2] - 0.8 * e[24] + 0.64 * e[25] + 0.08 * e[26] AS expected,
               if(is_test, 0, y - carried - expected) AS shock
        FROM states JOIN points ON points.meter_id = states.meter_id AND points.t = states.t + 1
    )
)
SELECT meter_id, h, ts, ys[1] AS yhat, css FROM states WHERE h > 0
"""
