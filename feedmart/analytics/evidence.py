"""Significance tests, confidence intervals and sensitivity checks for the reports, plus content benchmarks."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions.ratios import ratio, sum_or_zero
from feedmart.functions.sentiment import has_valid_confidence, is_negative
from feedmart.models.selections import (
    filter_known_account_content,
    filter_rated_content,
)
from feedmart.models.staging import CONTENT_KEY
from feedmart.operators.bootstrap import bootstrap_mean
from feedmart.operators.distribution import value_distribution, median, cumulative_share
from feedmart.operators.joins import salted_join
from feedmart.operators.ranking import first_per_group
from feedmart.period import Period
from feedmart.reports.questions import round_mean_for_ranking, negative_share_sort_order
from feedmart.sources.scratch import materialize

ERROR_TOLERANCE = 1e-9
CONFIDENCE_THRESHOLDS = (0, 50, 60, 70, 80, 90)
MIN_CONTENTS_FOR_INTERVAL = 30


def best_weekday_evidence(content: DataFrame, period: Period) -> DataFrame:
    """Test whether each account's best weekday outperforms its other days by more than two standard errors.

    The other days are pooled from their counts, means and variances, so `content` is scanned only once.
    """
    account_window = Window.partitionBy("account_name")
    count, mean = F.col("contents"), F.col("mean")
    is_best = F.col("position") == 1

    def get_best_day_value(value: Column) -> Column:
        return F.max(F.when(is_best, value))

    def sum_other_days(value: Column) -> Column:
        return F.sum(F.when(~is_best, value))

    def variance_of_mean(sum_of_squares: Column, sample_size: Column) -> Column:
        return F.try_divide(
            sum_of_squares, (sample_size - 1) * sample_size.cast("double")
        )

    weekday_stats = (
        filter_rated_content(content, period)
        .groupBy("account_name", "weekday")
        .agg(
            F.count("*").alias("contents"),
            F.avg("engagement_rate").alias("mean"),
            (F.var_pop("engagement_rate") * F.count("*")).alias("squares"),
        )
        .withColumn(
            "position",
            F.row_number().over(
                account_window.orderBy(round_mean_for_ranking("mean").desc(), "weekday")
            ),
        )
        .withColumn(
            "pooled_mean",
            sum_other_days(count * mean).over(account_window)
            / sum_other_days(count).over(account_window),
        )
    )
    pooled_sum_of_squares = sum_other_days(
        F.col("squares") + count * (mean - F.col("pooled_mean")) ** 2
    )
    standard_error = F.sqrt(
        variance_of_mean(
            get_best_day_value(F.col("squares")), get_best_day_value(count)
        )
        + variance_of_mean(pooled_sum_of_squares, sum_other_days(count))
    )
    comparison = weekday_stats.groupBy("account_name").agg(
        get_best_day_value(F.col("weekday")).alias("weekday"),
        get_best_day_value(count).alias("best_contents"),
        get_best_day_value(mean).alias("best_mean"),
        sum_or_zero(F.when(~is_best, count)).alias("other_contents"),
        F.max("pooled_mean").alias("other_mean"),
        F.when(standard_error < ERROR_TOLERANCE, 0.0)
        .otherwise(standard_error)
        .alias("standard_error"),
    )
    mean_diff = F.col("best_mean") - F.col("other_mean")
    is_significant = (F.col("standard_error") > 0) & (
        mean_diff > 2 * F.col("standard_error")
    )
    return comparison.withColumn("clear_lead", F.coalesce(is_significant, F.lit(False)))


def bootstrap_engagement_intervals(content: DataFrame, period: Period) -> DataFrame:
    """Compute the mean rate per account and format, with a 95% bootstrap interval if the sample is large enough."""
    intervals = bootstrap_mean(
        filter_rated_content(content, period),
        ["account_name", "content_format"],
        "engagement_rate",
        identity=CONTENT_KEY,
        min_size=MIN_CONTENTS_FOR_INTERVAL,
    )
    column_mapping = {
        "size": "contents",
        "mean": "mean_rate",
        "low": "low_rate",
        "high": "high_rate",
    }
    return intervals.withColumnsRenamed(column_mapping)


def confidence_threshold_sweep(
    publications: DataFrame, comments: DataFrame, period: Period
) -> DataFrame:
    """Find each account's most negative platform at each minimum sentiment confidence threshold.

    Each comment is counted once, under the highest threshold it meets. Only the account-level
    totals are then exploded across the lower thresholds.
    """
    no_threshold = -1
    thresholds_met = [
        F.when(
            has_valid_confidence() & (F.col("confidence_sentiment") >= percent / 100),
            percent,
        )
        for percent in CONFIDENCE_THRESHOLDS
    ]
    sum_exprs = [
        F.sum(name).alias(name) for name in ("total_comments", "negative_comments")
    ]
    threshold = F.col("min_confidence_pct")
    totals = (
        comments.groupBy(
            *CONTENT_KEY,
            F.greatest(F.lit(no_threshold), *thresholds_met).alias("highest_met")
        )
        .agg(
            F.count("*").alias("total_comments"),
            F.count_if(is_negative()).alias("negative_comments"),
        )
        .join(publications.filter(period.contains("published_at")), CONTENT_KEY)
        .groupBy("account_name", "platform", "highest_met")
        .agg(*sum_exprs)
        .withColumn(
            "min_confidence_pct",
            F.explode(F.lit([no_threshold, *CONFIDENCE_THRESHOLDS])),
        )
        .filter(threshold <= F.col("highest_met"))
        .groupBy("min_confidence_pct", "account_name", "platform")
        .agg(*sum_exprs)
    )
    baseline_platform = F.min_by("platform", threshold).over(
        Window.partitionBy("account_name")
    )
    return (
        first_per_group(
            totals, ["account_name", "min_confidence_pct"], negative_share_sort_order()
        )
        .withColumn(
            "negative_comment_rate",
            ratio(F.col("negative_comments"), F.col("total_comments")),
        )
        .withColumn("same_platform", F.col("platform") == baseline_platform)
        .filter(threshold != no_threshold)
    )


def content_benchmarks(content: DataFrame, period: Period) -> DataFrame:
    """Compute each item's exact rate percentile in its market (platform and format) and among same-account peers."""
    market_keys = ["platform", "content_format"]
    peer_keys = ["account_name", *market_keys]
    columns = [
        "platform",
        "content_id",
        "account_name",
        "content_format",
        "engagement_rate",
    ]
    # A single correctly rounded division ensures that equal fractions produce identical doubles.
    rated_content = materialize(
        filter_known_account_content(content, period)
        .filter(F.isnotnull("engagement_rate"))
        .select(
            *columns, ratio(F.col("engagement_total"), F.col("reach")).alias("fraction")
        )
    )
    peer_distribution = value_distribution(rated_content, peer_keys, "fraction")
    market_ranks = value_distribution(rated_content, market_keys, "fraction").select(
        *market_keys, "fraction", cumulative_share().alias("market_percentile")
    )
    peer_ranks = peer_distribution.select(
        *peer_keys, "fraction", cumulative_share().alias("peer_percentile")
    )
    peer_stats = peer_distribution.groupBy(*peer_keys).agg(
        F.max("size").alias("peers"),
        (100 * median("fraction")).alias("peer_median_rate"),
    )
    join_stats = partial(salted_join, spread_by=["content_id"], census=rated_content)
    return (
        rated_content.transform(join_stats, market_ranks, ["fraction", *market_keys])
        .transform(join_stats, peer_ranks, ["fraction", *peer_keys])
        .transform(join_stats, peer_stats, peer_keys)
        .drop("fraction")
    )
