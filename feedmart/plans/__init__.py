"""Batch jobs that write tables: ingest, build, test, report and publish."""
