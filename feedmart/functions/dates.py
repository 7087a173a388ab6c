"""UTC date and time expressions.

Values are computed from Unix time, so they do not depend on the session time zone.
"""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND

# Weekday names used in reports, from Sunday (0) to Saturday (6).
WEEKDAY_NAMES = (
    "domingo",
    "segunda-feira",
    "terca-feira",
    "quarta-feira",
    "quinta-feira",
    "sexta-feira",
    "sabado",
)


def utc_midnight(day: date) -> Column:
    """Return a timestamp literal for midnight UTC on the given day."""
    return F.lit(datetime.combine(day, time.min, timezone.utc))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of day, 0 to 23."""
    return F.pmod(_hours_since_epoch(timestamp), F.lit(24)).cast("int")


def utc_hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(_hours_since_epoch(timestamp) * 3_600)


def utc_weekday(timestamp: Column | str) -> Column:
    """Return the UTC weekday, from Sunday (0) to Saturday (6)."""
    return F.dayofweek(utc_date(timestamp)) - 1


def weekday_name(weekday: Column) -> Column:
    """Return the display name for a weekday number."""
    return F.get(F.lit(list(WEEKDAY_NAMES)), weekday)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds, negative if `end` is before `start`."""
    return F.unix_micros(end) - F.unix_micros(start)


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    """Shift a timestamp by a fixed duration. Adding an interval would apply the session time zone's DST rules."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + offset // timedelta(microseconds=1)
    )


def _hours_since_epoch(timestamp: Column | str) -> Column:
    return F.floor(F.unix_seconds(timestamp) / 3_600)
