"""Check that every query expressible in SQL returns the same rows as its reference SQL in DuckDB."""

import pytest

from tests.comparison import assert_same_rows, run_sql
from tideloom.jobs import (
    consolidation,
    consolidation_sql,
    incremental,
    incremental_sql,
    loads,
    loads_sql,
)
from tideloom.plans import (
    meters,
    meters_sql,
    overview,
    overview_sql,
    planners,
    planners_sql,
    requests,
    requests_sql,
    retail,
    retail_sql,
    shipments,
    shipments_sql,
)
from tideloom.streaming import final_state_sql
from tideloom.streaming import meters as live_meters
from tideloom.streaming import requests as live_requests
from tideloom.streaming import sales as live_sales

SQL_BY_QUERY = {
    requests.request_grid: requests_sql.REQUEST_GRID,
    requests.request_hourly_series: requests_sql.REQUEST_HOURLY_SERIES,
    requests.request_profile: requests_sql.REQUEST_PROFILE,
    requests.request_grid_audit: requests_sql.REQUEST_GRID_AUDIT,
    requests.request_daily_cycle: requests_sql.REQUEST_DAILY_CYCLE,
    requests.request_features: requests_sql.REQUEST_FEATURES,
    requests.request_training_rows: requests_sql.REQUEST_TRAINING_ROWS,
    requests.request_naive_forecast: requests_sql.REQUEST_NAIVE_FORECAST,
    requests.request_holt_winters_fixed: requests_sql.REQUEST_HOLT_WINTERS_FIXED,
    retail.clean_invoice_lines: retail_sql.CLEAN_INVOICE_LINES,
    retail.invoice_cleaning_audit: retail_sql.INVOICE_CLEANING_AUDIT,
    retail.sheet_overlap_report: retail_sql.SHEET_OVERLAP_REPORT,
    retail.total_daily_series: retail_sql.TOTAL_DAILY_SERIES,
    retail.product_daily_series: retail_sql.PRODUCT_DAILY_SERIES,
    retail.total_demand_profile: retail_sql.TOTAL_DEMAND_PROFILE,
    retail.product_demand_profile: retail_sql.PRODUCT_DEMAND_PROFILE,
    retail.weekday_sales_pattern: retail_sql.WEEKDAY_SALES_PATTERN,
    retail.product_features: retail_sql.PRODUCT_FEATURES,
    retail.product_direct_training_set: retail_sql.PRODUCT_DIRECT_TRAINING_SET,
    retail.product_feature_screening: retail_sql.PRODUCT_FEATURE_SCREENING,
    retail.product_seasonal_naive_forecast: retail_sql.PRODUCT_SEASONAL_NAIVE_FORECAST,
    retail.zero_demand_metric_audit: retail_sql.ZERO_DEMAND_METRIC_AUDIT,
    retail.product_country_baseline_backtest: retail_sql.PRODUCT_COUNTRY_BASELINE_BACKTEST,
    retail.product_holt_winters_search: retail_sql.PRODUCT_HOLT_WINTERS_SEARCH,
    shipments.shipped_units_baseline_backtest: shipments_sql.SHIPPED_UNITS_BASELINE_BACKTEST,
    meters.clean_meter_readings: meters_sql.CLEAN_METER_READINGS,
    meters.meter_hourly_means: meters_sql.METER_HOURLY_MEANS,
    meters.meter_recent_series: meters_sql.METER_RECENT_SERIES,
    meters.meter_load_profile: meters_sql.METER_LOAD_PROFILE,
    meters.meter_outages: meters_sql.METER_OUTAGES,
    meters.meter_lag_correlations: meters_sql.METER_LAG_CORRELATIONS,
    meters.meter_features: meters_sql.METER_FEATURES,
    meters.meter_direct_training_set: meters_sql.METER_DIRECT_TRAINING_SET,
    meters.meter_origin_features: meters_sql.METER_ORIGIN_FEATURES,
    meters.meter_day_earlier_forecast: meters_sql.METER_DAY_EARLIER_FORECAST,
    meters.rolling_origin_backtest: meters_sql.ROLLING_ORIGIN_BACKTEST,
    meters.meter_sarima_fixed: meters_sql.METER_SARIMA_FIXED,
    planners.plan_alignment_check: planners_sql.PLAN_ALIGNMENT_CHECK,
    planners.plan_scores: planners_sql.PLAN_SCORES,
    planners.plan_floor_effect: planners_sql.PLAN_FLOOR_EFFECT,
    planners.plan_leaderboard: planners_sql.PLAN_LEADERBOARD,
    planners.plan_error_by_step: planners_sql.PLAN_ERROR_BY_STEP,
    planners.forecast_comparison_table: planners_sql.FORECAST_COMPARISON_TABLE,
    overview.feed_extents: overview_sql.FEED_EXTENTS,
    overview.holdout_split_summary: overview_sql.HOLDOUT_SPLIT_SUMMARY,
    loads.request_files_load: loads_sql.REQUEST_FILES_LOAD,
    loads.meter_files_load: loads_sql.METER_FILES_LOAD,
    loads.text_files_validation: loads_sql.TEXT_FILES_VALIDATION,
    loads.rejected_export_lines: loads_sql.REJECTED_EXPORT_LINES,
    consolidation.invoice_csv_round_trip: consolidation_sql.INVOICE_CSV_ROUND_TRIP,
    incremental.request_samples_upsert: incremental_sql.REQUEST_SAMPLES_UPSERT,
    incremental.meter_hourly_refresh: incremental_sql.METER_HOURLY_REFRESH,
    live_requests.stream_request_hourly_totals: final_state_sql.REQUEST_HOURLY_TOTALS,
    live_requests.stream_request_gaps: final_state_sql.REQUEST_GAPS,
    live_requests.stream_request_holt_winters: final_state_sql.REQUEST_HOLT_WINTERS_FORECAST,
    live_meters.stream_meter_hourly_means: meters_sql.METER_HOURLY_MEANS,
    live_meters.stream_meter_seasonal_forecast: final_state_sql.METER_SEASONAL_NAIVE_FORECAST,
    live_meters.stream_meter_files: final_state_sql.METER_DAILY_COVERAGE,
    live_sales.stream_daily_units: final_state_sql.DAILY_UNITS,
    live_sales.stream_plan_errors: final_state_sql.PLAN_ERRORS,
}


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    expected = run_sql(SQL_BY_QUERY[query], data_dir)
    assert len(expected) > 0
    assert_same_rows(query(spark, data_dir), expected)
