"""Independent DuckDB reference queries used in tests to validate the cross-feed Spark reports."""

from tideloom.plans.meters_sql import CLEAN_METER_READINGS, METER_RECENT_SERIES
from tideloom.plans.requests_sql import INTERPOLATED_STEPS, REQUEST_HOURLY_SERIES
from tideloom.plans.retail_sql import CLEAN_INVOICE_LINES, PRODUCT_DAILY_SERIES


def _extent_sql(
    feed: str, table: str, key_col: str, usable_rows_sql: str, time_col: str
) -> str:
    return f"""
    SELECT '{feed}' AS feed, {key_col}::VARCHAR AS series_id, n_raw, coalesce(n, 0) AS n_usable, first_ts, last_ts
    FROM (SELECT {key_col}, count(*) AS n_raw FROM {table} WHERE {key_col} IS NOT NULL GROUP BY ALL)
    LEFT JOIN (
        SELECT {key_col}, count(*) AS n, min({time_col}) AS first_ts, max({time_col}) AS last_ts FROM ({usable_rows_sql}) GROUP BY ALL
    ) USING ({key_col})
    """


FEED_EXTENTS = " UNION ALL ".join(
    [
        _extent_sql(
            "requests",
            "request_counts",
            "balancer_id",
            "FROM request_counts WHERE isfinite(requests)",
            "ts",
        ),
        _extent_sql(
            "retail", "invoice_lines", "stock_code", CLEAN_INVOICE_LINES, "invoice_date"
        ),
        _extent_sql("meters", "meter_readings", "meter_id", CLEAN_METER_READINGS, "ts"),
    ]
)

HOLDOUT_SPLIT_SUMMARY = f"""
WITH periods AS (
    SELECT 'requests' AS feed, balancer_id::VARCHAR AS series_id, ts, is_test, is_filled
    FROM ({REQUEST_HOURLY_SERIES}) JOIN (
        SELECT balancer_id, date_trunc('hour', ts) AS ts, arg_max(is_filled, ts) AS is_filled
        FROM ({INTERPOLATED_STEPS}) GROUP BY 1, 2
    ) USING (balancer_id, ts)
    UNION ALL SELECT 'retail', stock_code, sale_date::TIMESTAMP, is_test, false FROM ({PRODUCT_DAILY_SERIES})
    UNION ALL SELECT 'meters', meter_id::VARCHAR, ts, is_test, is_filled FROM ({METER_RECENT_SERIES})
)
SELECT feed, series_id, count(*) FILTER (NOT is_test) AS n_train, count(*) FILTER (is_test) AS n_test,
       max(ts) FILTER (NOT is_test) AS origin_ts, min(ts) FILTER (is_test) AS test_start,
       max(ts) FILTER (is_test) AS test_end,
       coalesce(arg_max(is_filled, ts) FILTER (NOT is_test), false) AS gap_at_origin
FROM periods GROUP BY ALL
"""
