"""Entry points for querying the models of a data folder.

Marts are written to the `output` warehouse, by default a new one in the shared scratch folder, and read back.
Overwriting one mart of a built warehouse makes it inconsistent with the others, so readers then require a rebuild.
"""

from pyspark.sql import DataFrame, SparkSession

from feedmart.models import layers, staging
from feedmart.models.layers import Models, open_models
from feedmart.sources.raw import RawFolder
from feedmart.sources.tables import INSTAGRAM_COMMENTS, LINEAGE_COLUMNS, TIKTOK_COMMENTS
from feedmart.sources.warehouse import Warehouse


def stage_instagram_media(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record for each Instagram post, reel or story, cleaned and typed."""
    return open_models(spark, folder).media


def stage_instagram_insights(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest metrics for each Instagram content item, cleaned and typed."""
    return open_models(spark, folder).insights


def stage_tiktok_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record for each TikTok video with its watch and click metrics, cleaned and typed."""
    return open_models(spark, folder).posts


def stage_instagram_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each Instagram comment, without reading the TikTok export."""
    versions = staging.platform_comment_versions(
        RawFolder(spark, folder), INSTAGRAM_COMMENTS
    )
    return staging.newest_comments(versions).drop(*LINEAGE_COLUMNS)


def stage_tiktok_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each TikTok comment, without reading the Instagram export."""
    versions = staging.platform_comment_versions(
        RawFolder(spark, folder), TIKTOK_COMMENTS
    )
    return staging.newest_comments(versions).drop(*LINEAGE_COLUMNS)


def instagram_content_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return every Instagram content item with all of its insight counters."""
    return open_models(spark, folder).instagram_metrics


def unified_content(spark: SparkSession, folder: str) -> DataFrame:
    """Return both platforms' content in a common schema, with every input to the engagement formula."""
    return open_models(spark, folder).unified_content


def sentiment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return sentiment counts for each content id that has comments, including ids with no matching content."""
    return open_models(spark, folder).sentiment_counts


def content_performance(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Overwrite the content mart: every post, reel, story and video with comparable engagement metrics."""
    df = Models(RawFolder(spark, folder)).content_performance
    return Warehouse(spark, output).replace(layers.CONTENT_PERFORMANCE, df)


def comment_sentiment(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Overwrite the comment mart: the latest version of every comment, with a normalised sentiment label."""
    df = staging.newest_comments(staging.comment_versions(RawFolder(spark, folder)))
    return Warehouse(spark, output).replace(layers.COMMENT_SENTIMENT, df)


def content_with_sentiment(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Overwrite the combined mart: every content item with its engagement rate and sentiment counts."""
    df = Models(RawFolder(spark, folder)).content_with_sentiment
    return Warehouse(spark, output).replace(layers.CONTENT_WITH_SENTIMENT, df)
