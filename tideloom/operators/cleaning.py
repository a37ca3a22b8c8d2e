"""Row-level cleaning. The filters are plain predicates, so they reach the scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideloom.functions.numbers import finite_or_null, is_positive


def drop_missing(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of the columns; the other columns may be null."""
    for name in columns:
        rows = rows.filter(F.col(name).isNotNull())
    return rows


def drop_cancellations(rows: DataFrame, column: str, prefix: str) -> DataFrame:
    """Drop rows whose marker is null or has the case-sensitive prefix. The sale that was cancelled stays."""
    return rows.filter(~F.col(column).startswith(prefix))


def keep_positive(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows in which every one of the columns is a number above zero."""
    for name in columns:
        rows = rows.filter(is_positive(F.col(name)))
    return rows


def delivery_sort_key(value: str, received_at: str = "received_at") -> Column:
    """A delivered value, ordered so that ``max`` picks the one that counts.

    The latest delivery wins, even without a value; ties go to the greatest value, null losing. As an aggregate
    this is reduced before the shuffle, so a sample resent a billion times costs no more than any other.
    """
    return F.struct(F.col(received_at), finite_or_null(F.col(value)).alias(value))


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add costly columns, each evaluated once per row.

    A later filter on a projected column, or the null check that a join implies, is pushed below the projection
    and repeats the whole expression. It cannot pass a generator, so the columns come out of a one-row ``inline``.
    """
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )
