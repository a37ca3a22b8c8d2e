"""DuckDB reference queries that give tests the expected state of each live table after all input has arrived."""

from tideloom.jobs.loads_sql import METER_FILES_LOAD
from tideloom.plans.common_sql import holt_winters_sql
from tideloom.plans.meters_sql import METER_HOURLY_MEANS
from tideloom.plans.requests_sql import HOURLY_TOTALS, LATEST_SAMPLES
from tideloom.plans.retail_sql import CLEAN_INVOICE_LINES

REQUEST_HOURLY_TOTALS = f"""
SELECT balancer_id, date_trunc('hour', ts) AS hour_ts, count(*) AS n_samples, count(requests) AS n_values,
       coalesce(sum(requests), 0) AS total_requests
FROM ({LATEST_SAMPLES}) GROUP BY ALL
"""

REQUEST_GAPS = """
SELECT balancer_id, ts AS gap_start, lead(ts) OVER (PARTITION BY balancer_id ORDER BY ts) AS gap_end,
       ceil(epoch(gap_end - ts) / 300)::BIGINT - 1 AS missing_steps
FROM (SELECT DISTINCT balancer_id, ts FROM request_counts WHERE isfinite(requests))
QUALIFY gap_end > ts + INTERVAL 5 MINUTE
"""

REQUEST_HOLT_WINTERS_FORECAST = f"""
SELECT balancer_id, h, origin + to_hours(h) AS ts, n AS n_hours, yhat
FROM ({holt_winters_sql(HOURLY_TOTALS, "balancer_id", "ts", 24, 48, [0.3], [0.01], [0.2])})
"""

METER_SEASONAL_NAIVE_FORECAST = f"""
WITH hours AS MATERIALIZED ({METER_HOURLY_MEANS}),
steps AS (
    SELECT meter_id, h::INT AS h, origin + to_hours(h) AS ts
    FROM (SELECT meter_id, max(ts) AS origin FROM hours GROUP BY ALL), generate_series(1, 48) ahead(h)
)
SELECT steps.meter_id, h, steps.ts, max(hours.ts) AS source_ts, arg_max(y, hours.ts) AS yhat
FROM steps LEFT JOIN hours ON hours.meter_id = steps.meter_id AND hour(hours.ts) = hour(steps.ts) GROUP BY ALL
"""

METER_DAILY_COVERAGE = f"""
SELECT meter_id, ts::DATE AS reading_day, count(DISTINCT file_id) AS n_files, count(*) AS n_lines,
       count(*) - count(global_active_power) AS n_missing, avg(global_active_power) AS kw_mean,
       max(global_active_power) AS kw_max
FROM ({METER_FILES_LOAD}) GROUP BY ALL
"""

DAILY_UNITS = f"""
SELECT stock_code, invoice_date::DATE AS sale_date, count(*) AS n_lines, sum(quantity)::BIGINT AS units
FROM ({CLEAN_INVOICE_LINES}) WHERE stock_code IS NOT NULL GROUP BY ALL
"""

PLAN_ERRORS = f"""
SELECT planner, target_date, count(*) AS n, sum(coalesce(units, 0))::BIGINT AS actual_units,
       sum(abs(coalesce(units, 0) - planned_units)) AS abs_error, 100 * abs_error / nullif(actual_units, 0) AS wape
FROM demand_plans plans LEFT JOIN ({DAILY_UNITS}) sold ON sold.stock_code = plans.stock_code AND sale_date = target_date
WHERE isfinite(planned_units) GROUP BY planner, target_date
"""
