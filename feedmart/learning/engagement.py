"""Predict engagement from pre-publication features and recommend posting slots.

The model is additive in ln(1 + rate). A regression fits the market-wide effects of format, media
type, duration and time. Its residuals are averaged per account, and within each account per format,
weekday and time of day. These averages are shrunk towards 0, so accounts with little history stay
close to the market prediction. They are kept in a table because the account count grows with the data.
"""

from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions.dates import utc_hour
from feedmart.learning.linear import Features, LinearModel, one_hot_encode
from feedmart.models.selections import filter_known_account_content
from feedmart.models.staging import CONTENT_KEY
from feedmart.operators.joins import salted_join
from feedmart.operators.ranking import top_n_per_group
from feedmart.period import Period
from feedmart.sources.warehouse import Snapshot, Table, Transaction

MARKET_WEIGHTS = Table("engagement_model_weights")
ACCOUNT_EFFECTS = Table("engagement_model_accounts")

FORMATS = ("FEED", "REELS", "STORY", "VIDEO")
MEDIA_TYPES = ("IMAGE", "VIDEO", "CAROUSEL_ALBUM")
WEEKDAYS = range(7)
SLOT_HOURS = 6
START_HOURS = range(0, 24, SLOT_HOURS)

# A mean over n content items is scaled by n / (n + shrinkage).
ACCOUNT_SHRINKAGE = 2
TRAIT_SHRINKAGE = 8
CATEGORICAL_FEATURES = ("format", "weekday", "start_hour")


def examples(content: DataFrame, media: DataFrame, period: Period) -> DataFrame:
    """Return the period's content with a known account and a non-negative rate, with its pre-publication features."""
    return (
        filter_known_account_content(content, period)
        .filter(F.col("engagement_rate") >= 0)
        .join(media.select(*CONTENT_KEY, "media_type"), CONTENT_KEY, "left")
        .select(
            "platform",
            "content_id",
            "account_name",
            "published_at",
            F.when(F.col("content_format").isin(*FORMATS), F.col("content_format"))
            .otherwise("OTHER")
            .alias("format"),
            "media_type",
            "video_duration",
            "weekday",
            (utc_hour("published_at") - utc_hour("published_at") % SLOT_HOURS).alias(
                "start_hour"
            ),
            "engagement_rate",
        )
    )


@dataclass(frozen=True)
class EngagementModel:
    """A market-wide linear model plus one row of effects per account."""

    market: LinearModel
    accounts: DataFrame

    @classmethod
    def train(cls, transaction: Transaction, train_df: DataFrame) -> "EngagementModel":
        """Fit the model on the output of `examples` and save it."""
        features = _content_features() | _slot_features()
        label = F.log1p("engagement_rate")
        market_model = LinearModel.least_squares(train_df, features, label)
        transaction.replace(MARKET_WEIGHTS, market_model.to_table(transaction.spark))
        residuals = train_df.withColumn(
            "residual", label - market_model.score(features)
        )
        return cls(
            market_model,
            transaction.replace(ACCOUNT_EFFECTS, _fit_account_effects(residuals)),
        )

    @classmethod
    def load(cls, snapshot: Snapshot) -> "EngagementModel":
        """Load the model saved by `train`."""
        return cls(
            LinearModel.from_table(snapshot.read(MARKET_WEIGHTS.name)),
            snapshot.read(ACCOUNT_EFFECTS.name),
        )

    def predict(self, content: DataFrame) -> DataFrame:
        """Add `predicted_rate` to rows with the `examples` schema. Unseen accounts get the market prediction."""
        market_score = self.market.score(_content_features() | _slot_features())
        log_rate = (
            market_score
            + F.zeroifnull("account_effect")
            + sum(map(_category_effect, CATEGORICAL_FEATURES))
        )
        return salted_join(
            content,
            self.accounts,
            ["account_name"],
            spread_by=["content_id"],
            how="left",
        ).select(
            *content.columns,
            F.expm1(F.greatest(log_rate, F.lit(0.0))).alias("predicted_rate"),
        )

    def best_slots(self, n: int = 3) -> DataFrame:
        """Return each account's top `n` weekly slots by predicted engagement.

        Weekday and time of day have separate effects, so a slot the account has never used can rank first.
        """
        slots = ", ".join(
            f"{weekday}, {hour}" for weekday, hour in product(WEEKDAYS, START_HOURS)
        )
        candidates = self.accounts.selectExpr(
            "*",
            f"stack({len(WEEKDAYS) * len(START_HOURS)}, {slots}) AS (weekday, start_hour)",
        )
        slot_score = (
            self.market.score(_slot_features())
            + _category_effect("weekday")
            + _category_effect("start_hour")
        )
        ranked = top_n_per_group(
            candidates,
            ["account_name"],
            [slot_score.desc(), "weekday", "start_hour"],
            n,
        )
        return ranked.select("account_name", "position", "weekday", "start_hour")


def evaluate_predictions(predictions: DataFrame, train_df: DataFrame) -> DataFrame:
    """Compute the mean absolute error in ln(1 + rate) for the model and a training-mean baseline."""
    actual = F.log1p("engagement_rate")
    training_mean = train_df.agg(F.zeroifnull(F.avg(actual))).first()[0]
    return predictions.agg(
        F.count("*").alias("contents"),
        F.avg(F.abs(F.log1p("predicted_rate") - actual)).alias("model_error"),
        F.avg(F.abs(training_mean - actual)).alias("baseline_error"),
    )


def _content_features() -> Features:
    # Cap the duration at one hour so that an outlier cannot distort the fit or a prediction.
    seconds = F.least(F.greatest("video_duration", F.lit(0.0)), F.lit(3600.0))
    duration_features = {
        "has_duration": (seconds > 0).cast("double"),
        "log_duration": F.log1p(seconds),
    }
    return (
        one_hot_encode("format", FORMATS)
        | one_hot_encode("media_type", MEDIA_TYPES)
        | duration_features
    )


def _slot_features() -> Features:
    return one_hot_encode("weekday", WEEKDAYS) | one_hot_encode(
        "start_hour", START_HOURS
    )


def _category_key(column: str) -> Column:
    return F.concat_ws("=", F.lit(column), column)


def _category_effect(column: str) -> Column:
    return F.zeroifnull(F.try_element_at("trait_effects", _category_key(column)))


def _fit_account_effects(residuals: DataFrame) -> DataFrame:
    """Return each account's effect and a map of its per-category effects (at most 16 entries)."""
    account_window = Window.partitionBy("account_name")
    account_count, account_total = (
        F.sum(name).over(account_window) / len(CATEGORICAL_FEATURES)
        for name in ("contents", "total")
    )
    centered_total = F.col("total") - F.col("contents") * account_total / account_count
    return (
        residuals.withColumn(
            "trait", F.explode(F.array(*map(_category_key, CATEGORICAL_FEATURES)))
        )
        .groupBy("account_name", "trait")
        .agg(F.count("*").alias("contents"), F.sum("residual").alias("total"))
        .withColumns(
            {
                "account_effect": account_total / (account_count + ACCOUNT_SHRINKAGE),
                "effect": centered_total / (F.col("contents") + TRAIT_SHRINKAGE),
            }
        )
        .groupBy("account_name")
        .agg(
            F.max("account_effect").alias("account_effect"),
            F.map_from_entries(F.collect_list(F.struct("trait", "effect"))).alias(
                "trait_effects"
            ),
        )
    )
