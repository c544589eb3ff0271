"""UTC calendar fields derived from epoch seconds.

All fields are computed arithmetically, so they do not depend on the session time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SECONDS = 86_400
WEEK_SECONDS = 7 * DAY_SECONDS

# Bounds just inside Spark's date and timestamp ranges, in days and seconds since the epoch.
_MAX_EPOCH_DAYS = 2**31 - 400
_MAX_TIMESTAMP_SECONDS = 2**63 // 10**6


def epoch_day(seconds: Column | str) -> Column:
    """Return the days since 1970-01-01, rounded down so that second -1 falls on day -1."""
    return F.floor(F.try_divide(seconds, F.lit(DAY_SECONDS)))


def period(seconds: str, length: int) -> Column:
    """Return the index of the ``length``-second period containing a time; exact for all 64-bit values."""
    return F.expr(f"({seconds}) div {length} - int(({seconds}) % {length} < 0)")


def day_to_date(day: Column) -> Column:
    """Convert an epoch day to a date. Days outside Spark's date range (millions of years) raise an error."""
    range_error = F.raise_error(
        F.format_string(
            "Epoch day %d is beyond the calendar; times must be in seconds", day
        )
    )
    return F.when(F.abs(day) > _MAX_EPOCH_DAYS, range_error).otherwise(
        F.date_from_unix_date(day.try_cast("int"))
    )


def utc_date(seconds: Column | str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return day_to_date(epoch_day(seconds))


def utc_time(seconds: Column | str) -> Column:
    """Convert epoch seconds to a timestamp, or null if out of range (about 292,000 years either side of 1970)."""
    clamped = F.least(
        F.greatest(seconds, F.lit(-_MAX_TIMESTAMP_SECONDS)),
        F.lit(_MAX_TIMESTAMP_SECONDS),
    )
    return F.when(F.equal_null(clamped, seconds), F.timestamp_seconds(clamped))


def utc_month(seconds: Column | str) -> Column:
    """Return the first day of the UTC month."""
    return F.trunc(utc_date(seconds), "month")


def utc_year(seconds: Column | str) -> Column:
    """Return the UTC year."""
    return F.year(utc_date(seconds))


def month_label(month: Column | str) -> Column:
    """Format a date as a year-month string, such as ``2003-07``."""
    return F.when(
        F.isnotnull(month), F.format_string("%04d-%02d", F.year(month), F.month(month))
    )


def year_start(year: int) -> int:
    """Return the start of a UTC year in epoch seconds."""
    return (date(year, 1, 1) - date(1970, 1, 1)).days * DAY_SECONDS
