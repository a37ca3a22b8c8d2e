"""DuckDB SQL for the transformations shared by all feeds, written for clarity over performance."""

from collections.abc import Sequence

_CALENDAR_EXPRESSIONS = {
    "hour": "hour({time})",
    "dow": "isodow({time}) - 1",
    "is_weekend": "isodow({time}) >= 6",
    "month": "month({time})",
    "day": "day({time})",
}

MAE = "avg(abs(y - yhat))"
RMSE = "sqrt(avg((y - yhat) * (y - yhat)))"
MAPE = "100 * avg(abs(y - yhat) / greatest(abs(y), 0.001))"
WAPE = "100 * sum(abs(y - yhat)) / nullif(sum(abs(y)), 0)"


def is_finite_sql(expr: str) -> str:
    """Build a predicate that rejects NaN but accepts both finite and infinite values.

    ``NOT isnan`` is equivalent, but DuckDB optimises it away based on Parquet statistics, which ignore NaN.
    """
    return f"(isfinite({expr}) OR isinf({expr}))"


def plain_decimal_sql(expr: str) -> str:
    return rf"CASE WHEN regexp_full_match({expr}, '-?[0-9]+(\.[0-9]+)?') THEN try_cast({expr} AS DOUBLE) END"


def day_first_time_sql(date: str, time: str) -> str:
    return f"""
    CASE WHEN regexp_full_match({date}, '[0-9][0-9]?/[0-9][0-9]?/[0-9]{{4}}') AND {date} NOT LIKE '%/0000'
          AND regexp_full_match({time}, '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
         THEN try_strptime({date} || ' ' || {time}, '%d/%m/%Y %H:%M:%S') END"""


def holdout_sql(series_sql: str, keys: str, time_col: str, horizon: int) -> str:
    return f"""
    SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {time_col} DESC) <= {horizon} AS is_test FROM ({series_sql})
    """


def zero_filled_days_sql(sales_sql: str, keys: str, start: str, end: str) -> str:
    """Build a query for zero-filled daily totals of ``sales_sql`` (keys, sale_date, quantity) in a date range."""
    return f"""
    WITH totals AS (SELECT {keys}, sale_date, sum(quantity)::DOUBLE AS y FROM ({sales_sql}) GROUP BY ALL),
    days AS (
        SELECT {keys}, unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
        FROM totals GROUP BY {keys}
    )
    SELECT {keys}, sale_date, coalesce(y, 0) AS y FROM days LEFT JOIN totals USING ({keys}, sale_date)
    WHERE sale_date BETWEEN DATE '{start}' AND DATE '{end}'
    """


def interpolation_sql(grid_sql: str, key: str) -> str:
    """Build a query that adds interpolated ``y`` and ``is_filled`` to a complete grid (key, ts, observed)."""
    return f"""
    SELECT *, observed IS NULL AND y0 IS NOT NULL AND y1 IS NOT NULL AS is_filled,
           CASE WHEN observed IS NOT NULL OR y1 IS NULL THEN y0
                ELSE y0 + (y1 - y0) * epoch(ts - t0) / epoch(t1 - t0) END AS y
    FROM (
        SELECT *, last_value(observed IGNORE NULLS) OVER up AS y0, last_value(observed IGNORE NULLS) OVER down AS y1,
               max(ts) FILTER (observed IS NOT NULL) OVER up AS t0,
               min(ts) FILTER (observed IS NOT NULL) OVER down AS t1
        FROM ({grid_sql})
        WINDOW up AS (PARTITION BY {key} ORDER BY ts), down AS (PARTITION BY {key} ORDER BY ts DESC)
    )
    """


def profile_sql(series_sql: str, key: str, extra_aggs: str = "") -> str:
    return f"""
    SELECT {key}, count(y) AS n, avg(y) AS y_mean, stddev_samp(y) AS y_std, min(y) AS y_min,
           quantile_cont(y, 0.25) AS y_p25, quantile_cont(y, 0.5) AS y_p50, quantile_cont(y, 0.75) AS y_p75,
           max(y) AS y_max, {extra_aggs}
    FROM ({series_sql}) GROUP BY {key}
    """


def features_sql(
    series_sql: str,
    key: str,
    time_col: str,
    lags: Sequence[int],
    widths: Sequence[int],
    calendar: Sequence[str],
) -> str:
    columns = [f"lag(y, {lag}) OVER w AS lag_{lag}" for lag in lags]
    for width in widths:
        frame = f"OVER (w ROWS BETWEEN {width} PRECEDING AND 1 PRECEDING)"
        for name, agg_fn in (("mean", "avg"), ("std", "stddev_samp")):
            columns.append(
                f"if(count(y) {frame} = {width}, {agg_fn}(y) {frame}, NULL) AS roll_{name}_{width}"
            )
    columns += [
        f"({_CALENDAR_EXPRESSIONS[name].format(time=time_col)})::INT AS {name}"
        for name in calendar
    ]
    return f"""
    SELECT {key}, {time_col}, y, is_test, {", ".join(columns)}
    FROM ({series_sql}) WINDOW w AS (PARTITION BY {key} ORDER BY {time_col})
    """


def last_week_forecast_sql(series_sql: str, keys: str) -> str:
    """Build a query that forecasts each test day from the last training week and adds the last training value."""
    return f"""
    WITH series AS ({series_sql}),
    history AS (
        SELECT {keys}, max(sale_date) AS origin, list(y ORDER BY sale_date) AS ys
        FROM series WHERE NOT is_test GROUP BY ALL HAVING count(*) >= 7
    )
    SELECT {keys}, (sale_date - origin)::INT AS h, sale_date, y, ys[(sale_date - origin - 1) % 7 - 7] AS yhat,
           ys[-1] AS last_y, len(ys) AS n_train
    FROM series JOIN history USING ({keys}) WHERE is_test
    """


def holt_winters_sql(
    history_sql: str,
    key: str,
    time_col: str,
    season: int,
    horizon: int,
    alphas: list[float],
    betas: list[float],
    gammas: list[float],
) -> str:
    """Build a recursive Holt-Winters query for every combination of weights; ``s`` is a queue of seasonal terms."""
    return f"""
    WITH RECURSIVE points AS MATERIALIZED (
        SELECT {key}, {time_col}, y, row_number() OVER (PARTITION BY {key} ORDER BY {time_col}) AS t FROM ({history_sql})
    ),
    starts AS MATERIALIZED (
        SELECT {key}, count(*) AS n, max({time_col}) AS origin, list(y ORDER BY t) FILTER (t <= {season}) AS head,
               (avg(y) FILTER (t > {season} AND t <= {2 * season}) - list_avg(head)) / {season} AS b0,
               list_avg(head) - b0 * {season + 1} / 2 AS l0
        FROM points GROUP BY {key} HAVING count(*) >= {2 * season}
    ),
    states AS (
        SELECT {key}, alpha, beta, gamma, 0::BIGINT AS t, l0 AS l, b0 AS b,
               list_transform(head, lambda v, i: v - l0 - i * b0) AS s, 0::DOUBLE AS sse
        FROM starts, unnest({alphas}::DOUBLE[]) a(alpha), unnest({betas}::DOUBLE[]) b(beta),
             unnest({gammas}::DOUBLE[]) g(gamma)
        UNION ALL
        SELECT {key}, alpha, beta, gamma, t + 1, l + b + alpha * e, b + alpha * beta * e,
               list_append(s[2:], s[1] + gamma * e), sse + e * e
        FROM (
            SELECT states.*, y - l - b - s[1] AS e
            FROM states JOIN points ON points.{key} = states.{key} AND points.t = states.t + 1
        )
    )
    SELECT states.{key}, h::INT AS h, origin, n, alpha, beta, gamma, sse, l + h * b + s[(h - 1) % {season} + 1] AS yhat
    FROM states JOIN starts ON starts.{key} = states.{key} AND t = n, generate_series(1, {horizon}) steps(h)
    """
