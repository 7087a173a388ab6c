"""The date range covered by reports and analyses."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedmart.errors import ConfigurationError
from feedmart.functions.dates import utc_midnight


@dataclass(frozen=True)
class Period:
    """A range of UTC dates from `start` (inclusive) to `end` (exclusive)."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start >= self.end:
            raise ConfigurationError(
                f"a period must start before it ends, got {self.start} to {self.end}"
            )

    @classmethod
    def month_of(cls, day: date) -> "Period":
        """Return the calendar month containing `day`."""
        month_start = day.replace(day=1)
        return cls(month_start, (month_start + timedelta(days=31)).replace(day=1))

    @property
    def last_day(self) -> date:
        return self.end - timedelta(days=1)

    def contains(self, timestamp: Column | str) -> Column:
        """Return a predicate for timestamps within the period that can be pushed down to Parquet scans."""
        timestamp = F.col(timestamp) if isinstance(timestamp, str) else timestamp
        return (timestamp >= utc_midnight(self.start)) & (
            timestamp < utc_midnight(self.end)
        )

    def contains_date(self, date_col: str) -> Column:
        """Return a predicate for dates within the period."""
        return F.col(date_col).between(self.start, self.last_day)

    def days(self) -> Column:
        """Return an array of every date in the period."""
        return F.sequence(F.lit(self.start), F.lit(self.last_day))

    def months(self) -> Column:
        """Return an array with the first day of every month that overlaps the period."""
        return F.sequence(
            F.lit(self.start.replace(day=1)),
            F.lit(self.last_day),
            F.expr("INTERVAL 1 MONTH"),
        )


ANALYSIS_PERIOD = Period(date(2025, 3, 1), date(2026, 4, 1))
