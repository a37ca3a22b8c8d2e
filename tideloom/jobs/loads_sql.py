"""Independent DuckDB SQL reference implementation of the text export loads, used to test the Spark jobs."""

from collections.abc import Sequence

from tideloom.plans.common_sql import day_first_time_sql, plain_decimal_sql
from tideloom.sources.tables import METER_MEASURES


def _field_sql(column_name: str) -> str:
    return f"fields[list_position(header, '{column_name}')]"


def _classified_lines_sql(
    table: str, separator: str, required_columns: Sequence[str], time: str, is_junk: str
) -> str:
    return rf"""
    WITH files AS (
        SELECT * EXCLUDE (file_text), list_filter(
            string_split_regex(regexp_replace(file_text, '^' || chr(65279), ''), '\r?\n'), lambda line: line <> ''
        ) AS lines FROM {table}
    ),
    lines AS (
        SELECT * EXCLUDE (lines), string_split(lines[1], '{separator}') AS header,
               unnest(if(len(lines) > 1, lines[2:], [NULL])) AS line
        FROM files
    )
    SELECT *, {time} AS ts,
           CASE WHEN header IS NULL THEN 'empty' WHEN list_has_all(header, {list(required_columns)}) THEN 'ok'
                ELSE 'bad_header' END AS status,
           CASE WHEN status <> 'ok' OR fields IS NULL THEN NULL WHEN len(fields) <> len(header) THEN 'bad_shape'
                WHEN ts IS NULL THEN 'bad_time' WHEN {is_junk} THEN 'bad_value' ELSE 'accepted' END AS outcome
    FROM (SELECT *, string_split(line, '{separator}') AS fields FROM lines)
    """


_STAMP = _field_sql("timestamp")
_VALUE = _field_sql("value")
_PARSED_TIMESTAMP = f"try_strptime({_STAMP}, '%Y-%m-%d %H:%M:%S')"

_REQUEST_LINES = _classified_lines_sql(
    "request_files",
    ",",
    ["timestamp", "value"],
    time=f"CASE WHEN len({_STAMP}) = 19 AND {_PARSED_TIMESTAMP}::VARCHAR = {_STAMP} THEN {_PARSED_TIMESTAMP} END",
    is_junk=f"{_VALUE} <> '' AND {plain_decimal_sql(_VALUE)} IS NULL",
)

_METER_LINES = _classified_lines_sql(
    "meter_files",
    ";",
    ["Date", "Time", "Global_active_power"],
    time=day_first_time_sql(_field_sql("Date"), _field_sql("Time")),
    is_junk="false",
)

REQUEST_FILES_LOAD = f"""
SELECT file_id, balancer_id, ts, {plain_decimal_sql(_VALUE)} AS requests FROM ({_REQUEST_LINES})
WHERE outcome = 'accepted'
"""

_MEASURES = ", ".join(
    f"{plain_decimal_sql(_field_sql(name.capitalize()))} AS {name}"
    for name in METER_MEASURES
)

METER_FILES_LOAD = f"SELECT file_id, meter_id, ts, {_MEASURES} FROM ({_METER_LINES}) WHERE outcome = 'accepted'"


def _validation_sql(feed: str, lines_sql: str, measure_column: str) -> str:
    return f"""
    SELECT '{feed}' AS feed, file_id, status, count(fields) AS data_lines,
           count(*) FILTER (outcome = 'bad_shape') AS bad_shape, count(*) FILTER (outcome = 'bad_time') AS bad_time,
           count(*) FILTER (outcome = 'bad_value') AS bad_value, count(*) FILTER (outcome = 'accepted') AS accepted,
           count(*) FILTER (outcome = 'accepted' AND {plain_decimal_sql(_field_sql(measure_column))} IS NULL)
               AS missing_values
    FROM ({lines_sql}) GROUP BY ALL
    """


TEXT_FILES_VALIDATION = " UNION ALL ".join(
    [
        _validation_sql("requests", _REQUEST_LINES, "value"),
        _validation_sql("meters", _METER_LINES, "Global_active_power"),
    ]
)

REJECTED_EXPORT_LINES = " UNION ALL ".join(f"""
    SELECT '{feed}' AS feed, file_id, file_name, coalesce(outcome, status) AS reason, line FROM ({lines_sql})
    WHERE line IS NOT NULL AND outcome IS DISTINCT FROM 'accepted'
    """ for feed, lines_sql in (("requests", _REQUEST_LINES), ("meters", _METER_LINES)))
