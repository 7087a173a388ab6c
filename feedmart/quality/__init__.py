"""Data quality: the raw table audit, data tests, violation reports and source monitoring."""
