"""Column expressions shared by the operators.

All of them are built-in Spark SQL expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday and month names for reports (Monday first, as ISO weekdays).
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: Column | str) -> Column:
    """Calendar date of a timestamp (the session time zone is UTC)."""
    return F.to_date(col_or_name(ts))


def month_start(ts: Column | str) -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(col_or_name(ts), "month")


def week_ending_sunday(ts: Column | str) -> Column:
    """The Sunday that closes the Monday-to-Sunday week holding ``ts``."""
    return F.next_day(F.date_sub(utc_day(ts), 1), "Sun")


def weekday_index(ts: Column | str) -> Column:
    """0 for Monday .. 6 for Sunday."""
    return F.weekday(utc_day(ts))


def whole_days_between(later: Column, earlier: Column) -> Column:
    """Whole days (floored) from ``earlier`` to ``later``, as int."""
    secs = F.unix_micros(later) - F.unix_micros(earlier)
    return F.floor(secs / F.lit(86_400_000_000)).cast("int")


def fractional_days_between(later: Column, earlier: Column) -> Column:
    secs = F.unix_micros(later) - F.unix_micros(earlier)
    return secs / F.lit(86_400_000_000.0)


def quartile_bucket(rank: Column, n: Column) -> Column:
    """Quartile 1..4 of a 1-based rank among ``n`` ordered items.

    Splits the ranks into four equal-width intervals of (r - 1) / (n - 1), the
    first closed on both sides; a single item gets 2.
    """
    return (
        F.when(n <= 1, F.lit(2))
        .otherwise(F.greatest(F.lit(1), F.ceil(F.lit(4.0) * (rank - 1) / (n - 1)).cast("int")))
        .cast("int")
    )


def quartile_ends(n: int) -> list[int]:
    """The last 1-based rank of the first, second and third quartile of ``n``
    ordered items, split as in ``quartile_bucket``."""
    return [quarter * (n - 1) // 4 + 1 for quarter in (1, 2, 3)]


def confidence_label(score: Column) -> Column:
    return (
        F.when(score >= 0.7, F.lit("High"))
        .when(score >= 0.4, F.lit("Medium"))
        .otherwise(F.lit("Low"))
    )


def null_if_not_finite(c: Column) -> Column:
    """NaN and +-Infinity become null, so results serialise as JSON."""
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None)).otherwise(c)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 or null (never raises under ANSI mode)."""
    return F.try_divide(num.cast("double"), den.cast("double"))
