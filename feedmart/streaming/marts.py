"""Streaming marts and aggregates. The latest version of each record is kept regardless of arrival order."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.incremental.changes import increment_counts, to_signed_rows
from feedmart.incremental.merge import (
    compute_count_deltas,
    merge_comments,
    merge_content,
)
from feedmart.models.layers import CONTENT_PERFORMANCE
from feedmart.models.marts import COMMENT_COUNTS
from feedmart.models.selections import filter_rated_content
from feedmart.models.staging import CONTENT_KEY
from feedmart.operators.joins import join_null_safe
from feedmart.operators.ranking import keep_latest
from feedmart.period import ANALYSIS_PERIOD, Period
from feedmart.reports.questions import (
    rounded_engagement_rate,
    get_top_content_per_account,
)
from feedmart.sources.scratch import materialize
from feedmart.sources.tables import COMMENT_SOURCES, CONTENT_SOURCES, RawTables
from feedmart.sources.warehouse import Snapshot, Table, Transaction
from feedmart.streaming.job import RawStreamJob

LEADERBOARD = Table("leaderboard", ["account_name"])
LEADERBOARD_CANDIDATES = Table("leaderboard_contenders", ["account_name", *CONTENT_KEY])
CONTENT_OWNERS = Table("content_owners", CONTENT_KEY)
ACCOUNT_SENTIMENT = Table("account_sentiment", ["account_name", "platform"])


class LiveContentMart(RawStreamJob):
    """Incrementally updates the content mart from the media, insights and TikTok streams."""

    name = "content_performance"
    sources = CONTENT_SOURCES

    def merge(self, transaction: Transaction, raw: RawTables) -> None:
        merge_content(transaction, raw)

    def result(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.read(CONTENT_PERFORMANCE.name)


@dataclass
class LiveLeaderboard(RawStreamJob):
    """Maintains each account's top three content items as metrics are revised up or down.

    A top item can drop in rank, so all of an account's candidates are retained. They are stored
    sorted by account, and each batch reads and ranks only the candidates of affected accounts.
    """

    period: Period = ANALYSIS_PERIOD

    name = "top_content"
    sources = CONTENT_SOURCES

    def merge(self, transaction: Transaction, raw: RawTables) -> None:
        changes = filter_rated_content(
            to_signed_rows(merge_content(transaction, raw)), self.period
        )
        # Content removed from an account leaves a tombstone row with a negative sign.
        updates = changes.select(
            *LEADERBOARD_CANDIDATES.key,
            "published_at",
            "engagement_total",
            "reach",
            "sign"
        )
        upserted = transaction.upsert(
            LEADERBOARD_CANDIDATES,
            keep_latest(updates, LEADERBOARD_CANDIDATES.key, ["sign"]),
        )
        affected_accounts = upserted.select("account_name").distinct()
        candidates = transaction.candidates(
            LEADERBOARD_CANDIDATES.name, affected_accounts
        ).filter(F.col("sign") > 0)
        entry = F.struct(
            "position",
            "platform",
            "content_id",
            rounded_engagement_rate().alias("engagement_rate"),
        )
        leaderboards = (
            get_top_content_per_account(candidates)
            .groupBy("account_name")
            .agg(F.collect_list(entry).alias("leaders"))
        )
        transaction.upsert(
            LEADERBOARD,
            join_null_safe(affected_accounts, leaderboards, ["account_name"], "left"),
        )

    def result(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.read(LEADERBOARD.name).select(
            "account_name", F.inline("leaders")
        )


@dataclass
class LiveAccountSentiment(RawStreamJob):
    """Maintains comment totals per platform and account, retracting superseded versions.

    `publications` maps content to accounts. It is stored with the first batch and never updated,
    so that a comment is always retracted from the account it was added to.
    """

    publications: DataFrame

    name = "account_sentiment"
    sources = COMMENT_SOURCES

    def merge(self, transaction: Transaction, raw: RawTables) -> None:
        if CONTENT_OWNERS.name not in transaction:
            transaction.replace(
                CONTENT_OWNERS, self.publications.select(*CONTENT_KEY, "account_name")
            )
        deltas = materialize(compute_count_deltas(merge_comments(transaction, raw)))
        account_deltas = deltas.join(
            transaction.candidates(CONTENT_OWNERS.name, deltas), CONTENT_KEY
        )
        increment_counts(
            transaction,
            ACCOUNT_SENTIMENT,
            account_deltas.select("platform", "account_name", *COMMENT_COUNTS),
        )

    def result(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.read(ACCOUNT_SENTIMENT.name).filter(F.col("total_comments") > 0)
