"""Independent DuckDB SQL reference implementation of the shipment backtest, used to test the Spark plan."""

from tideloom.plans.common_sql import (
    MAE,
    RMSE,
    WAPE,
    holdout_sql,
    is_finite_sql,
    last_week_forecast_sql,
    zero_filled_days_sql,
)

_SHIPMENTS = f"""
SELECT l_linestatus, l_shipdate::DATE AS sale_date, l_quantity AS quantity FROM lineitem
WHERE l_returnflag NOT LIKE 'R%' AND l_quantity > 0 AND {is_finite_sql("l_quantity")} AND l_extendedprice > 0
  AND {is_finite_sql("l_extendedprice")} AND l_shipdate IS NOT NULL AND l_linestatus IS NOT NULL
"""

_SHIPPED_SERIES = holdout_sql(
    zero_filled_days_sql(_SHIPMENTS, "l_linestatus", "1995-02-01", "2001-10-31"),
    "l_linestatus",
    "sale_date",
    14,
)

SHIPPED_UNITS_BASELINE_BACKTEST = f"""
SELECT l_linestatus, count(*) AS n, round({MAE}, 4) AS mae, round({RMSE}, 4) AS rmse, round({WAPE}, 4) AS wape
FROM ({last_week_forecast_sql(_SHIPPED_SERIES, "l_linestatus")}) GROUP BY ALL
"""
