"""Audience reception analyses based on comment sentiment."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions.dates import MICROS_PER_HOUR, micros_between, utc_date
from feedmart.functions.ratios import ratio, widen_to_decimal
from feedmart.functions.sentiment import LABEL_COUNTS, is_negative
from feedmart.models.marts import with_sentiment_counts
from feedmart.models.selections import filter_known_account_content
from feedmart.models.staging import CONTENT_KEY
from feedmart.operators.distribution import centred_rank, value_distribution
from feedmart.operators.joins import salted_join
from feedmart.operators.ranking import top_n_per_group
from feedmart.period import Period
from feedmart.sources.scratch import materialize

WILSON_Z = 1.96

BASELINE_DAYS = 28
SPIKE_MIN_NEGATIVE = 5
SPIKE_MIN_BASELINE = 30
SPIKE_FACTOR = 2

# Maps each delay band to its exclusive upper bound in hours.
DELAY_BANDS = {"before": 0, "hour": 1, "six_hours": 6, "day": 24, "week": 168}
LAST_DELAY_BAND = "later"


def account_sentiment(
    publications: DataFrame, sentiment_counts: DataFrame
) -> DataFrame:
    """Compute the distribution of comment sentiment labels per platform and account."""
    total = F.sum("total_comments")
    label_totals = {
        name.replace("_comments", "_share"): F.sum(name) for name in LABEL_COUNTS
    }
    return (
        with_sentiment_counts(publications, sentiment_counts)
        .groupBy("platform", "account_name")
        .agg(
            F.count("*").alias("contents"),
            F.count_if(F.col("total_comments") > 0).alias("commented_contents"),
            total.alias("total_comments"),
            *(
                ratio(label_total, total).alias(name)
                for name, label_total in label_totals.items()
            ),
            ratio(total - sum(label_totals.values()), total).alias("unlabelled_share"),
        )
    )


def rank_by_negative_share(
    publications: DataFrame, sentiment_counts: DataFrame, period: Period, n: int = 3
) -> DataFrame:
    """Return each account's top `n` content items by the Wilson lower bound of their negative comment share.

    The bound penalises small samples, so an item whose only comment is negative does not outrank a widely criticised one.
    """
    total = F.col("total_comments").cast("double")
    negative = F.col("negative_comments")
    z = WILSON_Z
    margin = z * F.sqrt(negative * (total - negative) / total + z**2 / 4)
    scored = (
        filter_known_account_content(publications, period)
        .join(sentiment_counts.filter(negative > 0), CONTENT_KEY)
        .withColumn("score", (negative + z**2 / 2 - margin) / (total + z**2))
    )
    return top_n_per_group(
        scored, ["account_name"], [F.desc("score"), "platform", "content_id"], n
    ).select(
        "account_name",
        "position",
        "platform",
        "content_id",
        "total_comments",
        "negative_comments",
        "score",
    )


def count_daily_comments(
    publications: DataFrame, comments: DataFrame, period: Period
) -> DataFrame:
    """Count total and negative comments per platform and known account for each day in the period with comments.

    Comments are pre-aggregated by content item and day before the join to avoid skew from viral posts.
    """
    return (
        comments.filter(period.contains("comment_timestamp"))
        .groupBy(*CONTENT_KEY, utc_date("comment_timestamp").alias("comment_date"))
        .agg(
            F.count("*").alias("comments"),
            F.count_if(is_negative()).alias("negative_comments"),
        )
        .join(publications.filter(F.isnotnull("account_name")), CONTENT_KEY)
        .groupBy("platform", "account_name", "comment_date")
        .agg(*(F.sum(name).alias(name) for name in ("comments", "negative_comments")))
    )


def detect_negative_spikes(
    publications: DataFrame, comments: DataFrame, period: Period
) -> DataFrame:
    """Find days when an account's negative comment share was at least twice that of the previous 28 days."""
    extended_period = Period(period.start - timedelta(days=BASELINE_DAYS), period.end)
    day_window = Window.partitionBy("platform", "account_name").orderBy(
        F.unix_date("comment_date")
    )
    baseline_window = day_window.rangeBetween(-BASELINE_DAYS, -1)
    daily_counts = count_daily_comments(
        publications, comments, extended_period
    ).withColumns(
        {
            "baseline_comments": F.sum("comments").over(baseline_window),
            "baseline_negative": F.sum("negative_comments").over(baseline_window),
        }
    )
    # Cross-multiply to compare the two shares without rounding error.
    scaled_daily_share = widen_to_decimal(F.col("negative_comments")) * F.col(
        "baseline_comments"
    )
    scaled_baseline_share = widen_to_decimal(F.col("baseline_negative")) * F.col(
        "comments"
    )
    return daily_counts.filter(
        period.contains_date("comment_date")
        & (F.col("negative_comments") >= SPIKE_MIN_NEGATIVE)
        & (F.col("baseline_comments") >= SPIKE_MIN_BASELINE)
        & (scaled_daily_share >= SPIKE_FACTOR * scaled_baseline_share)
    )


def compute_comment_delay_distribution(
    publications: DataFrame,
    comments: DataFrame,
    period: Period,
    census: DataFrame | None = None,
) -> DataFrame:
    """Compute comment counts and negative share by time since publication, per platform and format."""
    delay = micros_between("published_at", "comment_timestamp")
    band_index = sum(
        (delay >= hours * MICROS_PER_HOUR).cast("int") for hours in DELAY_BANDS.values()
    )
    joined = salted_join(
        comments.filter(F.isnotnull("comment_timestamp") & F.isnotnull("content_id")),
        publications.filter(period.contains("published_at")),
        CONTENT_KEY,
        spread_by=["comment_id"],
        census=census,
    )
    window = Window.partitionBy("platform", "content_format")
    return (
        joined.groupBy("platform", "content_format", band_index.alias("band"))
        .agg(
            F.count("*").alias("comments"),
            F.count_if(is_negative()).alias("negative_comments"),
        )
        .select(
            "platform",
            "content_format",
            F.get(F.lit([*DELAY_BANDS, LAST_DELAY_BAND]), "band").alias("delay_band"),
            "comments",
            (F.col("negative_comments") / F.col("comments")).alias("negative_share"),
            (
                F.sum("comments").over(window.orderBy("band"))
                / F.sum("comments").over(window)
            ).alias("cumulative_share"),
        )
    )


def compute_engagement_correlation(
    content: DataFrame, sentiment_counts: DataFrame, period: Period
) -> DataFrame:
    """Compute Spearman's correlation between engagement rate and negative comment share per platform and account."""
    account_keys = ["platform", "account_name"]
    content_metrics = materialize(
        filter_known_account_content(content, period)
        .filter(F.isnotnull("engagement_rate"))
        .join(sentiment_counts, CONTENT_KEY)
        .select(
            *account_keys,
            "content_id",
            "engagement_rate",
            ratio(F.col("engagement_total"), F.col("reach")).alias("engaged"),
            ratio(F.col("negative_comments"), F.col("total_comments")).alias(
                "negative"
            ),
        )
    )
    ranked = content_metrics
    for metric in ("engaged", "negative"):
        ranks = value_distribution(content_metrics, account_keys, metric).select(
            *account_keys, metric, centred_rank().alias(f"{metric}_rank")
        )
        ranked = salted_join(
            ranked,
            ranks,
            [metric, *account_keys],
            spread_by=["content_id"],
            census=content_metrics,
        )

    x = F.col("engaged_rank")
    y = F.col("negative_rank")
    denominator = F.sqrt(F.sum(x * x) * F.sum(y * y))
    correlation = F.greatest(
        F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(F.sum(x * y), denominator))
    )
    return ranked.groupBy(*account_keys).agg(
        F.count("*").alias("contents"),
        F.avg("engagement_rate").alias("mean_rate"),
        F.avg("negative").alias("mean_negative_rate"),
        F.when((F.count("*") >= 3) & (denominator > 0), correlation).alias(
            "rank_correlation"
        ),
    )
