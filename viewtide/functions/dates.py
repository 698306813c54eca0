"""Date and time expressions, evaluated in UTC regardless of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewtide.settings import CUTOFF

SECONDS_PER_DAY = 86400
BEFORE = "before"
AFTER = "after"


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def period(instant: Column, cutoff: datetime = CUTOFF) -> Column:
    """Label a timestamp as ``before`` or ``after`` the cutoff. The cutoff itself is ``after``."""
    return F.when(instant < F.lit(cutoff), BEFORE).otherwise(AFTER)


def period_counts() -> list[Column]:
    """Return the ``n_before`` and ``n_after`` count aggregates over the ``period`` column."""
    return [
        F.count_if(F.col("period") == label).alias(f"n_{label}")
        for label in (BEFORE, AFTER)
    ]


def minutes(seconds: Column) -> Column:
    """Convert seconds to minutes, rounded half to even to one decimal place.

    A tenth of a minute is six seconds, so ties are exactly representable in floating point.
    """
    return F.rint(seconds / 6) / 10


def is_within_bounds(
    instant: Column, lower_bound: Column, upper_bound: Column
) -> Column:
    """Check whether a timestamp is within inclusive bounds. A null bound means unbounded."""
    return (lower_bound.isNull() | (instant >= lower_bound)) & (
        upper_bound.isNull() | (instant <= upper_bound)
    )


def date_range(start: Column, end: Column) -> Column:
    """Return an array of all dates from ``start`` to ``end``, inclusive."""
    return F.transform(
        F.sequence(F.unix_date(start), F.unix_date(end)), F.date_from_unix_date
    )


def month_number(date_col: Column) -> Column:
    """Return the number of months since January of year 1, for use in month arithmetic."""
    return (F.year(date_col) - 1) * 12 + F.month(date_col) - 1


def month_start(month_index: Column) -> Column:
    """Return the first day of the month for an index from :func:`month_number`."""
    return F.add_months(F.make_date(F.lit(1), F.lit(1), F.lit(1)), month_index)
