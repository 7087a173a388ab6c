"""Entry points that replay a data folder's full history through each streaming job in several batches.

Tables and checkpoints are written to the `output` warehouse, by default a new one in the shared scratch folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.models.layers import open_models
from feedmart.period import ANALYSIS_PERIOD, Period
from feedmart.sources.deliveries import EXPORTS_TABLE, read_exports
from feedmart.sources.raw import RawFolder
from feedmart.sources.warehouse import Warehouse
from feedmart.streaming.alerts import CommentBursts, NegativeAlerts
from feedmart.streaming.audit import LoadAudit
from feedmart.streaming.deliveries import DeliveryIngest
from feedmart.streaming.job import StreamJob
from feedmart.streaming.marts import (
    LiveAccountSentiment,
    LiveContentMart,
    LiveLeaderboard,
)
from feedmart.streaming.reception import EarlyComments, HourlySentiment
from feedmart.streaming.replay import replay


def stream_ingest_deliveries(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest each complete, valid delivery exactly once as its files arrive, and return ingestion counts."""
    # The table has no file arrival times, so files are replayed in arbitrary (hash) order.
    arrival_order = F.hash("delivery_id", "file_name")
    exports = {EXPORTS_TABLE: read_exports(spark, folder)}
    return replay(
        DeliveryIngest(), exports, Warehouse(spark, output), arrival=arrival_order
    )


def stream_content_performance(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Update the content mart as media, insights and TikTok rows arrive."""
    return _replay_from_folder(LiveContentMart(), spark, folder, output)


def stream_account_sentiment(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain sentiment totals per account and platform, correcting them for re-scored comments."""
    return _replay_from_folder(
        LiveAccountSentiment(open_models(spark, folder).publications),
        spark,
        folder,
        output,
    )


def stream_top_content(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    period: Period = ANALYSIS_PERIOD,
) -> DataFrame:
    """Maintain each account's top three content items as metrics are revised."""
    return _replay_from_folder(LiveLeaderboard(period), spark, folder, output)


def stream_hourly_sentiment(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Count comments by sentiment per hour as they arrive, quarantining late and invalid rows."""
    return _replay_from_folder(HourlySentiment(), spark, folder, output)


def stream_negative_alerts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Alert when at least half of a content item's comments in a six-hour window are negative."""
    return _replay_from_folder(NegativeAlerts(), spark, folder, output)


def stream_comment_bursts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Detect comment bursts per content item and report their length and negative comment count."""
    return _replay_from_folder(CommentBursts(), spark, folder, output)


def stream_early_comments(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Report comment metrics for the first 24 hours after each content item is published."""
    return _replay_from_folder(EarlyComments(), spark, folder, output)


def stream_load_audit(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    period: Period = ANALYSIS_PERIOD,
) -> DataFrame:
    """Audit each load's raw rows as they arrive."""
    return _replay_from_folder(LoadAudit(period), spark, folder, output)


def _replay_from_folder(
    job: StreamJob, spark: SparkSession, folder: str, output: str | None
) -> DataFrame:
    raw = RawFolder(spark, folder)
    return replay(
        job,
        {source.name: raw[source.name] for source in job.sources},
        Warehouse(spark, output),
    )
