"""Publish valid mart rows and quarantine the rest, so that a few bad rows do not block reporting."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.concurrency import map_concurrently
from feedmart.errors import ConfigurationError, DataTestError
from feedmart.functions.sentiment import has_accepted_label, has_valid_confidence
from feedmart.models import layers, marts
from feedmart.models.layers import Models, StoredModels
from feedmart.models.staging import CONTENT_KEY
from feedmart.operators.frames import union_all
from feedmart.operators.joins import salted_join
from feedmart.plans.build import build_sentiment_counts
from feedmart.quality import violations
from feedmart.quality.data_tests import run_tests
from feedmart.sources.scratch import materialize
from feedmart.sources.warehouse import Snapshot, Table, Transaction

PUBLISHED = "published"

VALIDATED_MARTS = (layers.CONTENT_PERFORMANCE, layers.COMMENT_SENTIMENT)


def quarantine_table(mart: Table) -> Table:
    """Return the table that stores a mart's quarantined rows with their `outcome`."""
    return Table(f"quarantined_{mart.name}")


def validate_content(content: DataFrame, negative_metrics: DataFrame) -> DataFrame:
    """Add an `outcome` to each content row: the first rule it fails, or 'published'."""
    flagged_keys = negative_metrics.select(
        *CONTENT_KEY, F.lit(True).alias("has_negative_metric")
    ).distinct()
    outcome = (
        F.when(_any_null(violations.REQUIRED_CONTENT_COLUMNS), "incomplete")
        .when(_is_on_both_platforms("content_id"), "shared_id")
        .when(F.col("has_negative_metric"), "negative_metric")
        .otherwise(PUBLISHED)
    )
    return content.join(flagged_keys, CONTENT_KEY, "left").select(
        *content.columns, outcome.alias("outcome")
    )


def validate_comments(
    comments: DataFrame, published_content: DataFrame, census: DataFrame | None = None
) -> DataFrame:
    """Add an `outcome` to each comment: the first rule it fails, or 'published'."""
    parents = published_content.select(*CONTENT_KEY, F.lit(True).alias("has_parent"))
    outcome = (
        F.when(_any_null(violations.REQUIRED_COMMENT_COLUMNS), "incomplete")
        .when(_is_on_both_platforms("comment_id"), "shared_id")
        .when(~has_accepted_label(), "bad_label")
        .when(~has_valid_confidence(), "bad_confidence")
        .when(F.isnull("has_parent"), "no_parent")
        .otherwise(PUBLISHED)
    )
    joined = salted_join(
        comments,
        parents,
        CONTENT_KEY,
        spread_by=["comment_id"],
        how="left",
        census=census,
    )
    return joined.select(*comments.columns, outcome.alias("outcome"))


def publish_clean_marts(transaction: Transaction, models: Models) -> None:
    """Overwrite the three marts with valid rows and the two quarantine tables with invalid rows.

    Raises if the published rows fail any mart test, so that nothing is committed.
    """
    if layers.STAGED_MEDIA.name in transaction:
        raise ConfigurationError(
            "publish to a warehouse of its own: merges into built marts need every row"
        )
    negative_metrics = violations.negative_metrics(models.media, models.posts)
    validated = validate_content(models.content_performance, negative_metrics)
    content = _publish_and_quarantine(
        transaction, layers.CONTENT_PERFORMANCE, validated
    )
    validated = validate_comments(
        models.comment_sentiment, content, models.comment_versions
    )
    _publish_and_quarantine(transaction, layers.COMMENT_SENTIMENT, validated)
    combined = marts.content_with_sentiment(
        content, build_sentiment_counts(transaction)
    )
    transaction.replace(layers.CONTENT_WITH_SENTIMENT, combined)

    failed = (
        run_tests(transaction.spark, StoredModels(transaction), ["marts"])
        .filter(F.col("failures") > 0)
        .collect()
    )
    if failed:
        test_names = ", ".join(
            f"{row.test} of {row.model}.{row.column_name}" for row in failed
        )
        raise DataTestError(f"the screened marts fail {test_names}")


def outcome_counts(snapshot: Snapshot) -> DataFrame:
    """Count the stored rows per mart, platform and outcome."""
    return (
        union_all(
            df.select(F.lit(mart.name).alias("mart"), "platform", "outcome")
            for mart in VALIDATED_MARTS
            for df in (
                snapshot.read(mart.name).withColumn("outcome", F.lit(PUBLISHED)),
                snapshot.read(quarantine_table(mart).name),
            )
        )
        .groupBy("mart", "platform", "outcome")
        .agg(F.count("*").alias("row_count"))
    )


def _publish_and_quarantine(
    transaction: Transaction, mart: Table, validated: DataFrame
) -> DataFrame:
    validated = materialize(validated)
    is_valid = F.col("outcome") == PUBLISHED
    writes = [
        (mart, validated.filter(is_valid).drop("outcome")),
        (quarantine_table(mart), validated.filter(~is_valid)),
    ]
    published, _ = map_concurrently(
        transaction.spark, lambda write: transaction.replace(*write), writes
    )
    return published


def _any_null(columns: Iterable[str]) -> Column:
    return reduce(or_, map(F.isnull, columns))


def _is_on_both_platforms(id_column: str) -> Column:
    """Flag ids found on both platforms. Mart ids are unique per platform, so a window has at most two rows."""
    return F.count("*").over(Window.partitionBy(id_column)) > 1
