"""Parsing, validation and aggregation of numeric columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN_DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?+\z"

# Fixed-point scales: values are summed as an integer multiple of 10^-6 plus an integer multiple of 10^-18.
_COARSE, _FINE = 1e6, 1e18

PARTIAL_SUM_NAMES = ("n_rows", "coarse_sum", "fine_sum")
PARTIAL_SUM_SCHEMA = "n_rows bigint, coarse_sum double, fine_sum double"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def is_positive(value: Column) -> Column:
    """Check whether the value is greater than zero. Excludes NaN, which Spark orders above every number."""
    return (value > 0) & ~F.isnan(value)


def clip_lower(value: Column, lower: float = 0.0) -> Column:
    """Clip values to a minimum of ``lower``. Unlike ``greatest``, this preserves nulls."""
    return F.when(value < lower, lower).otherwise(value)


def is_plain_decimal(text: Column) -> Column:
    """Check whether the text is ASCII digits with an optional minus sign and an optional fractional part."""
    return text.rlike(_PLAIN_DECIMAL_PATTERN)


def parse_plain_decimal(text: Column) -> Column:
    """Parse a plain decimal as a double; return null for anything else, such as ``?``, ``1,250`` or ``1e3``."""
    return F.when(is_plain_decimal(text), text.cast("double"))


def partial_sums(value: Column) -> list[Column]:
    """Return partial aggregates from which ``merged_sum`` and ``merged_mean`` compute order-independent results.

    The last digit of a plain floating-point sum depends on row order, which is enough to change a tree split
    or a tie between models. Integers sum exactly, so the value is split into two integer-valued components
    (Demmel and Nguyen 2013). This is as fast as any sum of doubles and, unlike a decimal, cannot overflow.
    """
    coarse, fine = _split_fixed_point(value)
    return [
        F.count(value).alias("n_rows"),
        F.sum(coarse).alias("coarse_sum"),
        F.sum(fine).alias("fine_sum"),
    ]


def _split_fixed_point(value: Column) -> tuple[Column, Column]:
    coarse = F.rint(value * _COARSE)
    return coarse, F.rint((value - coarse / _COARSE) * _FINE)


def deterministic_sum(value: Column) -> Column:
    """Compute ``merged_sum`` of ``partial_sums`` in a single aggregate, for totals that need no further merging."""
    coarse, fine = _split_fixed_point(value)
    return F.sum(coarse) / _COARSE + F.sum(fine) / _FINE


def merged_partial_sums() -> list[Column]:
    """Return aggregates that merge rows of ``partial_sums`` into one."""
    return [F.sum(name).alias(name) for name in PARTIAL_SUM_NAMES]


def merged_sum() -> Column:
    """Compute the total from rows of ``partial_sums``."""
    return F.sum("coarse_sum") / _COARSE + F.sum("fine_sum") / _FINE


def merged_mean() -> Column:
    """Compute the mean from rows of ``partial_sums``, weighting every original value equally."""
    count = F.sum("n_rows")
    return F.try_divide(F.sum("coarse_sum"), count * _COARSE) + F.try_divide(
        F.sum("fine_sum"), count * _FINE
    )
