"""Time series specifications: key columns, frequency and forecast horizon.

A *series frame* has one row per series and period: the key columns, the time column and the value ``y``.
A *split* series frame also has ``is_test``, which marks the rows to forecast. Times are timezone-naive
wall-clock values, and no arithmetic here depends on the session's time zone.
"""

from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FixedFrequency:
    """Periods of a fixed number of seconds, labelled by their start as ``timestamp_ntz``."""

    seconds: int

    @property
    def interval(self) -> Column:
        return F.expr(f"INTERVAL {self.seconds} SECONDS")

    def floor(self, time_col: Column) -> Column:
        return F.window(time_col, f"{self.seconds} seconds")["start"]

    def shift(self, time_col: Column, steps: Column | int) -> Column:
        return time_col + self.interval * steps

    def steps_between(self, start: Column, end: Column) -> Column:
        return F.call_function("div", end - start, self.interval)


@dataclass(frozen=True)
class DailyFrequency:
    """Daily periods, labelled as ``date``."""

    def floor(self, time_col: Column) -> Column:
        return time_col.cast("date")

    def shift(self, time_col: Column, steps: Column | int) -> Column:
        return F.date_add(time_col, F.lit(steps).cast("int"))

    def steps_between(self, start: Column, end: Column) -> Column:
        return F.datediff(end, start).cast("bigint")


FIVE_MINUTES = FixedFrequency(300)
HOURLY = FixedFrequency(3600)
DAILY = DailyFrequency()


@dataclass(frozen=True)
class SeriesSpec:
    """The layout of a series frame. ``season`` and ``horizon`` are measured in periods."""

    keys: tuple[str, ...]
    time: str
    period: FixedFrequency | DailyFrequency
    season: int
    horizon: int

    def __post_init__(self) -> None:
        if not self.keys:
            raise ValueError(
                "a series needs a key; give a single series a constant one"
            )
        if self.season < 2 or self.horizon < 1:
            raise ValueError(
                "the season must span at least two periods and the horizon at least one"
            )

    @property
    def row_key(self) -> list[str]:
        return [*self.keys, self.time]

    @property
    def whole(self) -> WindowSpec:
        """Window over all rows of a series. Use it after a rollup, when the period count bounds the partition size."""
        return Window.partitionBy(*self.keys)

    @property
    def timeline(self) -> WindowSpec:
        return self.whole.orderBy(self.time)

    @property
    def whole_in_order(self) -> WindowSpec:
        """Time-ordered ``whole`` window for floating-point sums, whose rounding depends on the order of addition."""
        return self.timeline.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
