"""Independent DuckDB reference queries used in tests to validate the Spark checks and scores for demand plans."""

from tideloom.plans.common_sql import MAE, MAPE, RMSE, WAPE
from tideloom.plans.retail_sql import PRODUCT_DAILY_SERIES

_PLAN_KEYS = "stock_code, planner, origin_date"

_PLAN_ROWS = """
SELECT *, (target_date - origin_date)::INT AS h, CASE WHEN isfinite(planned_units) THEN planned_units END AS yhat
FROM demand_plans
"""

_ACTUALS = (
    f"SELECT stock_code, sale_date AS target_date, y FROM ({PRODUCT_DAILY_SERIES})"
)

PLAN_ALIGNMENT_CHECK = f"""
WITH faults AS (
    SELECT {_PLAN_KEYS}, count(*) AS n_rows, 14 - count(DISTINCT h) FILTER (h BETWEEN 1 AND 14) AS missing_days,
           count(*) FILTER (h NOT BETWEEN 1 AND 14) AS stray_rows, count(*) - count(DISTINCT h) AS repeated_rows,
           count(*) - count(yhat) AS null_rows
    FROM ({_PLAN_ROWS}) GROUP BY ALL
),
uncovered AS (
    SELECT {_PLAN_KEYS}, count(*) - count(y) AS days_without_actual
    FROM (SELECT {_PLAN_KEYS}, origin_date + h::INT AS target_date FROM faults, generate_series(1, 14) steps(h))
    LEFT JOIN ({_ACTUALS}) USING (stock_code, target_date) GROUP BY ALL
)
SELECT *, missing_days + stray_rows + repeated_rows + null_rows + days_without_actual = 0 AS is_usable
FROM faults JOIN uncovered USING ({_PLAN_KEYS})
"""

_USABLE_PAIRS = f"""
SELECT {_PLAN_KEYS}, target_date, h, y, yhat
FROM ({_PLAN_ROWS}) JOIN ({PLAN_ALIGNMENT_CHECK}) USING ({_PLAN_KEYS}) JOIN ({_ACTUALS}) USING (stock_code, target_date)
WHERE is_usable
"""

PLAN_SCORES = f"""
SELECT {_PLAN_KEYS}, is_usable, mae, rmse, mape, wape
FROM ({PLAN_ALIGNMENT_CHECK}) LEFT JOIN (
    SELECT {_PLAN_KEYS}, {MAE} AS mae, {RMSE} AS rmse, {MAPE} AS mape, {WAPE} AS wape FROM ({_USABLE_PAIRS}) GROUP BY ALL
) USING ({_PLAN_KEYS})
"""

PLAN_FLOOR_EFFECT = f"""
SELECT planner, origin_date, count(*) AS n_rows, count(*) - count(yhat) AS null_rows,
       count(*) FILTER (yhat < 0) AS negative_rows, {MAE} AS raw_mae, avg(abs(y - if(yhat < 0, 0, yhat))) AS floored_mae
FROM ({_PLAN_ROWS}) JOIN ({_ACTUALS}) USING (stock_code, target_date) GROUP BY ALL
"""

PLAN_LEADERBOARD = f"""
WITH pairs AS MATERIALIZED ({_USABLE_PAIRS}),
scores AS (SELECT {_PLAN_KEYS}, {MAE} AS mae, {WAPE} AS wape FROM pairs GROUP BY ALL),
baselines AS (
    SELECT {_PLAN_KEYS}, {MAE} AS baseline_mae, {WAPE} AS baseline_wape
    FROM (SELECT {_PLAN_KEYS}, y, origin_date - 6 + (h - 1) % 7 AS sale_date FROM pairs)
    JOIN (SELECT stock_code, sale_date, y AS yhat FROM ({PRODUCT_DAILY_SERIES})) USING (stock_code, sale_date)
    GROUP BY ALL HAVING count(*) = 14
)
SELECT {_PLAN_KEYS}, mae, wape, rank() OVER (PARTITION BY stock_code, origin_date ORDER BY round(mae, 6))::INT AS place,
       baseline_mae, baseline_wape, round(mae, 6) < round(baseline_mae, 6) AS beats_baseline
FROM scores LEFT JOIN baselines USING ({_PLAN_KEYS})
"""

PLAN_ERROR_BY_STEP = f"""
SELECT planner, h, count(*) AS n, {MAE} AS mae, {RMSE} AS rmse, {WAPE} AS wape FROM ({_USABLE_PAIRS}) GROUP BY ALL
"""

FORECAST_COMPARISON_TABLE = f"""
WITH series AS MATERIALIZED ({PRODUCT_DAILY_SERIES})
SELECT stock_code, if(is_test, 'actual', 'history') AS curve, sale_date, y AS units FROM series
QUALIFY row_number() OVER (PARTITION BY stock_code, is_test ORDER BY sale_date DESC) <= 60
UNION ALL
SELECT stock_code, 'plan:' || planner, target_date, yhat
FROM ({_USABLE_PAIRS})
JOIN (SELECT stock_code, max(sale_date) AS origin_date FROM series WHERE NOT is_test GROUP BY ALL)
USING (stock_code, origin_date)
"""
