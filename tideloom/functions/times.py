"""Strict parsing of timezone-naive timestamps, and calendar feature expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_FIRST_DATE_PATTERN = r"\A[0-9][0-9]?/[0-9][0-9]?/(?!0000)[0-9]{4}\z"
_TIME_OF_DAY_PATTERN = r"\A(?:[01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def _to_year_first(date: Column) -> Column:
    month = F.substring_index(F.substring_index(date, "/", 2), "/", -1)
    year_first = F.concat_ws(
        "-", F.substring_index(date, "/", -1), month, F.substring_index(date, "/", 1)
    )
    return F.when(date.rlike(_DAY_FIRST_DATE_PATTERN), year_first)


def is_time_of_day(text: Column) -> Column:
    """Check whether the text is a time of day such as ``7:05:00`` or ``18:05:00``."""
    return text.rlike(_TIME_OF_DAY_PATTERN)


def parse_day_first(date: Column, time: Column) -> Column:
    """Parse a date like ``1/2/2024`` (1 February) and a time like ``18:05:00``; return null if either is invalid."""
    return F.when(
        is_time_of_day(time), F.concat(_to_year_first(date), F.lit(" "), time)
    ).try_cast("timestamp_ntz")


def parse_year_first(text: Column) -> Column:
    """Parse exactly ``yyyy-MM-dd HH:mm:ss``; return null for other formats and invalid timestamps."""
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text).try_cast("timestamp_ntz")


def is_weekend(time: Column) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return (F.weekday(time) >= 5).cast("int")


# Calendar features by column name; ``dow`` ranges from 0 (Monday) to 6 (Sunday).
CALENDAR_FIELDS: dict[str, Callable[[Column], Column]] = {
    "hour": F.hour,
    "dow": F.weekday,
    "is_weekend": is_weekend,
    "month": F.month,
    "day": F.dayofmonth,
}
