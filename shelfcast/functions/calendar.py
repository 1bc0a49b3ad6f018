"""Column expressions for week arithmetic and date and timestamp truncation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKS_PER_YEAR = 52


def week_monday(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return F.trunc(day, "week")


def week_prior_sunday(day: Column | str) -> Column:
    """Return the last Sunday strictly before ``day``, i.e. the day before its Monday-to-Sunday week starts."""
    return F.date_sub(week_monday(day), 1)


def add_weeks(week: Column | str, n_weeks: Column | int) -> Column:
    return F.date_add(week, n_weeks * 7)


def weeks_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole weeks from ``start`` to ``end``, or 0 for the same week."""
    return (F.datediff(end, start) / 7).cast("int")


def weeks_from(start: Column | str, n_weeks: int) -> Column:
    """Return an array of ``n_weeks`` consecutive weeks beginning at ``start``."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(n_weeks - 1)),
        lambda offset: add_weeks(start, offset),
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour, regardless of the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / 3600) * 3600)


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return week_monday(utc_date(timestamp))
