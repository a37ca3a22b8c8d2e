"""Independent DuckDB SQL reference implementations of the exact retail queries, used to test the Spark plans."""

from tideloom.plans.common_sql import (
    MAE,
    MAPE,
    WAPE,
    features_sql,
    holdout_sql,
    holt_winters_sql,
    is_finite_sql,
    last_week_forecast_sql,
    profile_sql,
    zero_filled_days_sql,
)

CLEAN_INVOICE_LINES = f"""
SELECT * FROM invoice_lines
WHERE invoice NOT LIKE 'C%' AND quantity > 0 AND price > 0 AND {is_finite_sql("price")} AND invoice_date IS NOT NULL
"""

INVOICE_CLEANING_AUDIT = """
SELECT coalesce(strftime(invoice_date, '%Y-%m'), 'unknown') AS sale_month,
       CASE WHEN invoice IS NULL THEN 'no_invoice'
            WHEN invoice LIKE 'C%' THEN 'cancelled'
            WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity'
            WHEN price IS NULL OR isnan(price) OR price <= 0 THEN 'bad_price'
            WHEN invoice_date IS NULL THEN 'no_date'
            ELSE 'kept' END AS outcome,
       count(*) AS n_lines, coalesce(sum(quantity), 0)::BIGINT AS units, count(DISTINCT invoice_date::DATE) AS n_days
FROM invoice_lines GROUP BY ALL
"""

SHEET_OVERLAP_REPORT = f"""
WITH per_sheet AS (SELECT *, count(*) AS copies FROM ({CLEAN_INVOICE_LINES}) GROUP BY ALL),
per_line AS (
    SELECT * EXCLUDE (sheet, copies), sum(copies) AS n, sum(copies) - max(copies) AS surplus FROM per_sheet GROUP BY ALL
)
SELECT invoice_date::DATE AS sale_date, sum(n)::BIGINT AS n_lines, sum(n * quantity)::BIGINT AS units,
       sum(surplus)::BIGINT AS surplus_lines, sum(surplus * quantity)::BIGINT AS surplus_units
FROM per_line GROUP BY ALL HAVING sum(surplus) > 0
"""


def _daily_series_sql(*keys: str) -> str:
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    sales_sql = f"SELECT *, 'total' AS scope, invoice_date::DATE AS sale_date FROM ({CLEAN_INVOICE_LINES}) WHERE {keys_not_null}"
    daily_sql = zero_filled_days_sql(
        sales_sql, ", ".join(keys), "2010-01-01", "2011-11-30"
    )
    return holdout_sql(daily_sql, ", ".join(keys), "sale_date", 14)


TOTAL_DAILY_SERIES = f"SELECT sale_date, y, is_test FROM ({_daily_series_sql('scope')})"

PRODUCT_DAILY_SERIES = _daily_series_sql("stock_code")

_ZERO_DAYS = "count(*) FILTER (y = 0) AS zero_days"

PRODUCT_DEMAND_PROFILE = profile_sql(PRODUCT_DAILY_SERIES, "stock_code", _ZERO_DAYS)

TOTAL_DEMAND_PROFILE = f"SELECT * EXCLUDE (scope) FROM ({profile_sql(_daily_series_sql('scope'), 'scope', _ZERO_DAYS)})"

WEEKDAY_SALES_PATTERN = f"""
SELECT stock_code, (isodow(sale_date) - 1)::INT AS dow, count(*) AS n_days, {_ZERO_DAYS}, avg(y) AS mean_units,
       sum(y) / nullif(sum(sum(y)) OVER (PARTITION BY stock_code), 0) AS unit_share, bool_and(y = 0) AS never_sold
FROM ({PRODUCT_DAILY_SERIES}) GROUP BY 1, 2
"""

PRODUCT_FEATURES = features_sql(
    PRODUCT_DAILY_SERIES,
    "stock_code",
    "sale_date",
    (1, 2, 3, 7, 14, 21, 28),
    (7, 14),
    ("dow", "is_weekend", "month", "day"),
)

PRODUCT_DIRECT_TRAINING_SET = f"""
WITH train AS MATERIALIZED (SELECT * FROM ({PRODUCT_FEATURES}) WHERE NOT is_test)
SELECT now.stock_code, now.sale_date, h::INT AS h, later.sale_date AS target_date, later.y AS target,
       now.* EXCLUDE (stock_code, sale_date, y, is_test, h)
FROM (SELECT *, unnest(generate_series(1, 14)) AS h FROM train WHERE lag_28 IS NOT NULL) now
JOIN train later ON later.stock_code = now.stock_code AND later.sale_date = now.sale_date + h::INT
"""

PRODUCT_FEATURE_SCREENING = f"""
WITH cells AS (
    UNPIVOT (
        SELECT y, COLUMNS('^(lag_.*|dow|is_weekend|month|day)$')::DOUBLE
        FROM ({PRODUCT_FEATURES}) WHERE NOT is_test AND lag_28 IS NOT NULL
    ) ON COLUMNS(* EXCLUDE (y)) INTO NAME feature VALUE threshold
),
sides AS (
    SELECT feature, threshold, sum(count(*)) OVER upto AS n_left, sum(sum(y)) OVER upto AS y_left,
           sum(count(*)) OVER whole AS n, sum(sum(y)) OVER whole AS y_all
    FROM cells GROUP BY feature, threshold
    WINDOW whole AS (PARTITION BY feature), upto AS (PARTITION BY feature ORDER BY threshold)
),
gains AS (
    SELECT *, n - n_left AS n_right, y_left / n_left AS mean_left, (y_all - y_left) / n_right AS mean_right,
           n_left * pow(mean_left - y_all / n, 2) + n_right * pow(mean_right - y_all / n, 2) AS gain
    FROM sides WHERE n_left < n
)
SELECT feature, threshold, gain, n_left::BIGINT AS n_left, n_right::BIGINT AS n_right, mean_left, mean_right
FROM (SELECT * FROM gains QUALIFY gain >= (1 - 1e-9) * max(gain) OVER (PARTITION BY feature))
QUALIFY row_number() OVER (PARTITION BY feature ORDER BY threshold) = 1
"""

PRODUCT_SEASONAL_NAIVE_FORECAST = f"""
SELECT stock_code, h, sale_date, y, yhat FROM ({last_week_forecast_sql(PRODUCT_DAILY_SERIES, "stock_code")})
"""

ZERO_DEMAND_METRIC_AUDIT = f"""
SELECT stock_code, {_ZERO_DAYS}, count(*) FILTER (y = 0 AND yhat <> 0) AS missed_zero_days, {MAPE} AS mape,
       {MAPE} FILTER (y > 0) AS nonzero_mape, {WAPE} AS wape
FROM ({PRODUCT_SEASONAL_NAIVE_FORECAST}) GROUP BY ALL
"""

_SMOOTHED_CANDIDATES = holt_winters_sql(
    f"SELECT * FROM ({PRODUCT_DAILY_SERIES}) WHERE NOT is_test",
    "stock_code",
    "sale_date",
    season=7,
    horizon=14,
    alphas=[0.05, 0.2, 0.5],
    betas=[0.0, 0.01, 0.1],
    gammas=[0.05, 0.2, 0.4],
)

PRODUCT_HOLT_WINTERS_SEARCH = f"""
SELECT stock_code, h, origin + h AS sale_date, alpha, beta, gamma, round(sse, 6) AS sse, round(yhat, 6) AS yhat
FROM (SELECT *, min(sse) OVER (PARTITION BY stock_code) AS lowest FROM ({_SMOOTHED_CANDIDATES})) candidates
WHERE candidates.sse <= lowest + 1e-9 * (1 + lowest)
QUALIFY row_number() OVER (PARTITION BY stock_code, h ORDER BY alpha, beta, gamma) = 1
"""

PRODUCT_COUNTRY_BASELINE_BACKTEST = f"""
SELECT stock_code, country, n_train, sum(y)::BIGINT AS test_units, avg(abs(y - last_y)) AS naive_mae,
       {MAE} AS seasonal_mae, 100 * sum(abs(y - last_y)) / nullif(sum(y), 0) AS naive_wape, {WAPE} AS seasonal_wape,
       CASE WHEN naive_mae < seasonal_mae THEN 'naive' WHEN naive_mae > seasonal_mae THEN 'seasonal_naive'
            ELSE 'tie' END AS winner
FROM ({last_week_forecast_sql(_daily_series_sql("stock_code", "country"), "stock_code, country")})
GROUP BY stock_code, country, n_train
"""
