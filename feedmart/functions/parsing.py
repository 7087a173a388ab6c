"""Parse exported strings into typed values.

Spark's built-in casts are more lenient than the export format (`yes` as a boolean, `2025` as a timestamp,
`NaN` as a number), so each parser validates the format first. Unparseable input returns null.
"""

from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted formats for exported values. In Java, \d is an ASCII digit. The subsequent cast
# rejects well-formed but nonexistent timestamps, and UTC offsets beyond 18 hours.
_COUNT_PATTERN = r"[+-]?\d{1,15}"
_NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_EPOCH_PATTERN = r"\d{1,10}(?:\.\d{1,6})?"
_DATE_PATTERN = r"(?:2\d|19)\d\d-\d\d-\d\d"
_TIME_PATTERN = r"[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_TIMEZONE_PATTERN = r"(?: UTC|Z|[+-]\d\d(?::\d\d)?)"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern. Java's `$` would allow a trailing line break."""
    return text.rlike(rf"\A{pattern}\z")


def clean_text(raw: Column) -> Column:
    """Trim spaces (not tabs) and convert empty strings to null."""
    return F.nullif(F.trim(raw), F.lit(""))


def is_blank(raw: Column) -> Column:
    """Check whether a value is null, empty or only spaces. Never returns null."""
    return raw.isNull() | (F.trim(raw) == "")


def parse_count(raw: Column) -> Column:
    """Parse an optional sign and up to 15 digits as a 64-bit integer."""
    text = F.trim(raw)
    return F.when(is_full_match(text, _COUNT_PATTERN), text).cast("long")


def parse_number(raw: Column) -> Column:
    """Parse a finite number with optional sign, decimal point and exponent as a double."""
    text = F.trim(raw)
    value = text.try_cast("double")
    return F.when(
        is_full_match(text, _NUMBER_PATTERN) & (F.abs(value) < float("inf")), value
    )


def parse_flag(raw: Column) -> Column:
    """Parse `true` or `false` (case-insensitive) as a boolean."""
    text = F.trim(raw)
    return F.when(is_full_match(text, "(?i:true|false)"), text).cast("boolean")


def parse_time(raw: Column) -> Column:
    """Parse a valid ISO date with optional time and zone. Defaults to UTC regardless of the session time zone."""
    text = F.trim(raw)
    text_with_zone = (
        F.when(
            is_full_match(text, _DATE_PATTERN + _TIME_PATTERN + _TIMEZONE_PATTERN), text
        )
        .when(
            is_full_match(text, _DATE_PATTERN + _TIME_PATTERN),
            F.concat(text, F.lit("Z")),
        )
        .when(is_full_match(text, _DATE_PATTERN), F.concat(text, F.lit(" 00:00:00Z")))
    )
    return text_with_zone.try_cast("timestamp")


def parse_epoch(raw: Column) -> Column:
    """Parse Unix seconds with up to six decimal places. Casting via decimal preserves microsecond precision."""
    text = F.trim(raw)
    return F.timestamp_seconds(
        F.when(is_full_match(text, _EPOCH_PATTERN), text).cast("decimal(16,6)")
    )


class ColumnKind(Enum):
    """The logical type of a source column."""

    TEXT = "text"
    COUNT = "count"
    NUMBER = "number"
    FLAG = "flag"
    TIME = "time"
    EPOCH = "epoch"

    def parse(self, raw: Column) -> Column:
        """Return the typed value, or null if the input is blank or unparseable."""
        return _PARSERS[self](raw)


_PARSERS = {
    ColumnKind.TEXT: clean_text,
    ColumnKind.COUNT: parse_count,
    ColumnKind.NUMBER: parse_number,
    ColumnKind.FLAG: parse_flag,
    ColumnKind.TIME: parse_time,
    ColumnKind.EPOCH: parse_epoch,
}
