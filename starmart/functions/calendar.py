"""Date and time arithmetic on ``timestamp_ntz`` columns.

``date_format``, ``date_trunc`` and ``timestamp_diff`` convert these values via the session time
zone, shifting any that fall in a daylight-saving gap. These helpers are time zone independent.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    dayofmonth,
    floor,
    get,
    lit,
    make_dt_interval,
    minute,
    month,
    second,
    trunc,
    weekday,
    when,
    year,
)

SECONDS_PER_DAY = 86_400

_MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()
_DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()


def month_start(timestamp: Column) -> Column:
    """Return the first day of the month as a date."""
    return trunc(timestamp.cast("date"), "month")


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=F.hour(timestamp))


def month_name(date: Column) -> Column:
    """Return the full English month name."""
    return get(lit(_MONTH_NAMES), month(date) - 1)


def day_name(date: Column) -> Column:
    """Return the full English weekday name."""
    return get(lit(_DAY_NAMES), weekday(date))


def date_key(timestamp: Column) -> Column:
    """Encode the date as a yyyyMMdd integer."""
    return year(timestamp) * 10_000 + month(timestamp) * 100 + dayofmonth(timestamp)


def time_key(timestamp: Column) -> Column:
    """Encode the time as an HHmmss integer, e.g. 00:05:09 becomes 509."""
    return F.hour(timestamp) * 10_000 + minute(timestamp) * 100 + second(timestamp)


def time_of_day(hour: Column) -> Column:
    """Bucket an hour into Morning (5-11), Afternoon (12-16), Evening (17-20) or Night (21-4)."""
    return (
        when(hour.between(5, 11), "Morning")
        .when(hour.between(12, 16), "Afternoon")
        .when(hour.between(17, 20), "Evening")
        .when(hour.isNotNull(), "Night")
    )


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (end - start).cast("bigint")


def elapsed_days(start: Column, end: Column) -> Column:
    """Return 24-hour days from ``start`` to ``end``, floored: -1 hour is -1 and 23 hours is 0."""
    return floor(elapsed_seconds(start, end) / SECONDS_PER_DAY)


def elapsed_months(start: Column, end: Column) -> Column:
    """Return calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)
