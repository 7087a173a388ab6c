"""Exceptions caused by data or configuration problems, as opposed to bugs."""


class FeedmartError(Exception):
    """Base class for errors that the CLI prints before exiting with a non-zero status."""


class ConfigurationError(FeedmartError):
    """A required setting is missing or invalid."""


class MissingTableError(FeedmartError):
    """A required input table does not exist."""


class MissingColumnsError(FeedmartError):
    """A raw table is missing columns required by staging."""


class UnreadableValueError(FeedmartError):
    """A strict build encountered a count, number or timestamp that cannot be parsed."""


class RowCountError(FeedmartError):
    """A table's row count does not match the number of rows written to it."""


class DataTestError(FeedmartError):
    """Tables failed their data tests and were not published."""


class ConcurrentWriteError(FeedmartError):
    """Another job committed to the same warehouse first."""


class StaleTablesError(FeedmartError):
    """Stored models are out of date with their upstream tables."""


class RejectedDeliveryError(FeedmartError):
    """An all-or-nothing load received an invalid delivery or no deliveries."""

    def __init__(self, message: str, rejected_deliveries: int):
        super().__init__(message)
        self.rejected_deliveries = rejected_deliveries
