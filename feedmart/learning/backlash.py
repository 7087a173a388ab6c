"""Predict the risk of negative reception for new content from its account's history."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.functions.ratios import ratio
from feedmart.learning.linear import Features, LinearModel, one_hot_encode
from feedmart.models.selections import filter_known_account_content
from feedmart.models.staging import CONTENT_KEY
from feedmart.operators.joins import salted_join
from feedmart.period import Period
from feedmart.sources.tables import TIKTOK
from feedmart.sources.warehouse import Snapshot, Table, Transaction

RISK_WEIGHTS = Table("backlash_model_weights")
ACCOUNT_HISTORY = Table("backlash_model_accounts")

MIN_COMMENTS = 5
NEGATIVE_PERCENT_THRESHOLD = 30

# Comment count at which an item's negative share gets weight 0.5. The weight approaches 1 as the count grows.
HALF_WEIGHT_COMMENTS = 20
# Weight of the prior that shrinks each account's negative share towards the market average.
PRIOR_WEIGHT = 1.0


def build_examples(
    publications: DataFrame, sentiment_counts: DataFrame, period: Period
) -> DataFrame:
    """Return the period's content with at least `MIN_COMMENTS` comments, labeled with `badly_received`."""
    total = F.col("total_comments")
    negative = F.col("negative_comments")
    return (
        filter_known_account_content(publications, period)
        .join(sentiment_counts.filter(total >= MIN_COMMENTS), CONTENT_KEY)
        .select(
            "platform",
            "content_id",
            "account_name",
            "published_at",
            (100 * negative >= NEGATIVE_PERCENT_THRESHOLD * total).alias(
                "badly_received"
            ),
            ratio(negative, total).alias("negative_share"),
            (total / (total + HALF_WEIGHT_COMMENTS)).alias("weight"),
        )
    )


@dataclass(frozen=True)
class BacklashModel:
    """Logistic regression on the platform and the account's negative share in excess of the market average."""

    odds: LinearModel
    accounts: DataFrame

    @classmethod
    def train(cls, transaction: Transaction, train_df: DataFrame) -> "BacklashModel":
        """Fit the model on the output of `build_examples` and save it."""
        mean_negative_share = train_df.agg(
            F.zeroifnull(F.avg("negative_share"))
        ).first()[0]
        train_df = train_df.withColumn(
            "excess", F.col("weight") * (F.col("negative_share") - mean_negative_share)
        )
        account_totals = train_df.groupBy("account_name").agg(
            F.sum("excess").alias("account_excess"),
            F.sum("weight").alias("account_weight"),
        )
        accounts = transaction.replace(ACCOUNT_HISTORY, account_totals)
        # Leave-one-out encoding: exclude each row from its account's totals to avoid target leakage.
        features = _build_features(
            F.col("account_excess") - F.col("excess"),
            F.col("account_weight") - F.col("weight"),
        )
        model = LinearModel.logistic(
            _join_account_history(train_df, accounts), features, F.col("badly_received")
        )
        transaction.replace(RISK_WEIGHTS, model.to_table(transaction.spark))
        return cls(model, accounts)

    @classmethod
    def load(cls, snapshot: Snapshot) -> "BacklashModel":
        """Load the model saved by `train`."""
        return cls(
            LinearModel.from_table(snapshot.read(RISK_WEIGHTS.name)),
            snapshot.read(ACCOUNT_HISTORY.name),
        )

    def predict(self, content: DataFrame) -> DataFrame:
        """Add a `risk` column. Requires only `content_id`, `platform` and `account_name`."""
        log_odds = self.odds.score(
            _build_features(
                F.zeroifnull("account_excess"), F.zeroifnull("account_weight")
            )
        )
        return _join_account_history(content, self.accounts).select(
            *content.columns, (1 / (1 + F.exp(-log_odds))).alias("risk")
        )


def _join_account_history(content: DataFrame, accounts: DataFrame) -> DataFrame:
    return salted_join(
        content, accounts, ["account_name"], spread_by=["content_id"], how="left"
    )


def _build_features(excess: Column, weight: Column) -> Features:
    return {"account_excess_share": excess / (weight + PRIOR_WEIGHT)} | one_hot_encode(
        "platform", [TIKTOK]
    )
