"""Engagement and reach aggregations by account, time and formula."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions.dates import utc_month
from feedmart.functions.engagement import (
    ENGAGEMENT_TERMS,
    engagement_rate,
    engagement_total,
)
from feedmart.functions.ratios import sum_or_zero
from feedmart.models import harmonised
from feedmart.models.selections import filter_known_account_content
from feedmart.operators.distribution import value_distribution
from feedmart.operators.joins import salted_join
from feedmart.operators.running import sum_after, sum_overall, with_running_aggregates
from feedmart.period import Period
from feedmart.sources.scratch import materialize
from feedmart.sources.tables import INSTAGRAM

ROLLING_WINDOW_DAYS = (7, 28)


def compare_engagement_formulas(
    instagram_metrics: DataFrame, posts: DataFrame, period: Period
) -> DataFrame:
    """Compute each account's mean rate under the standard formula and three single-change variants."""
    content = harmonised.unify_content(instagram_metrics, posts, instagram_shares=True)
    reported_total = F.col("total_interactions")
    reach = F.col("reach")
    standard_shares = F.when(F.col("platform") == INSTAGRAM, 0).otherwise(
        F.col("shares")
    )
    terms = [
        standard_shares if term == "shares" else F.col(term)
        for term in ENGAGEMENT_TERMS
    ]
    rates = {
        "standard": engagement_rate(engagement_total(reported_total, terms), reach),
        "with_shares": F.col("engagement_rate"),
        "null_as_zero": engagement_rate(
            engagement_total(reported_total, map(F.zeroifnull, terms)), reach
        ),
        "per_view": engagement_rate(
            engagement_total(reported_total, terms), F.col("views")
        ),
    }
    variants = [
        F.struct(
            F.lit(name).alias("variant"),
            F.count(rate).alias("rated_contents"),
            F.avg(rate).alias("mean_rate"),
        )
        for name, rate in rates.items()
    ]
    return (
        content.filter(period.contains("published_at"))
        .groupBy("platform", "account_name")
        .agg(F.array(*variants).alias("variants"))
        .select("platform", "account_name", F.inline("variants"))
    )


def rollup(content: DataFrame, period: Period) -> DataFrame:
    """Aggregate reach and engagement by account, platform and format, including all subtotals.

    Pre-aggregates at the finest grain, so the cube's 8x row expansion applies to groups, not content rows.
    """
    dimensions = {
        "account_name": "by_account",
        "platform": "by_platform",
        "content_format": "by_format",
    }
    has_rate = F.isnotnull("engagement_rate")
    pre_aggregated = (
        content.filter(period.contains("published_at"))
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("contents"),
            F.sum("engagement_total").alias("engagement_total"),
            F.count_if(has_rate).alias("rated_contents"),
            sum_or_zero(F.when(has_rate, F.col("reach"))).alias("reach"),
            F.sum("engagement_rate").alias("rate_sum"),
            F.sum(F.when(has_rate, F.col("engagement_total"))).alias(
                "rated_engagement"
            ),
        )
    )
    sum_cols = ("contents", "engagement_total", "rated_contents", "reach")
    return (
        pre_aggregated.cube(*dimensions)
        .agg(
            *(
                (F.grouping(dimension) == 0).alias(flag)
                for dimension, flag in dimensions.items()
            ),
            *(F.sum(name).alias(name) for name in sum_cols),
            F.try_divide(F.sum("rate_sum"), F.sum("rated_contents")).alias("mean_rate"),
            engagement_rate(F.sum("rated_engagement"), F.sum("reach")).alias(
                "pooled_rate"
            ),
        )
        .select(
            *dimensions.values(), *dimensions, *sum_cols, "mean_rate", "pooled_rate"
        )
    )


def compute_monthly_trend(content: DataFrame, period: Period) -> DataFrame:
    """Compute each account's content count, reach and rate for every month of the period, including inactive months."""
    monthly = (
        filter_known_account_content(content, period)
        .groupBy("account_name", utc_month("published_at").alias("publish_month"))
        .agg(
            F.struct(
                F.count("*").alias("contents"),
                F.sum("reach").alias("reach"),
                F.avg("engagement_rate").alias("rate"),
            ).alias("totals")
        )
    )
    totals = F.try_element_at("active_months", "publish_month")
    reach = F.coalesce(totals["reach"], F.lit(0))
    month_window = Window.partitionBy("account_name").orderBy("publish_month")
    trend = materialize(
        monthly.groupBy("account_name")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("publish_month", "totals"))
            ).alias("active_months")
        )
        .withColumn("publish_month", F.explode(period.months()))
        .select(
            "account_name",
            "publish_month",
            F.coalesce(totals["contents"], F.lit(0)).alias("contents"),
            reach.alias("reach"),
            F.sum(reach).over(month_window).alias("cumulative_reach"),
            totals["rate"].alias("mean_rate"),
            F.lag(totals["rate"]).over(month_window).alias("previous_mean_rate"),
        )
    )
    ranks = value_distribution(trend, ["publish_month"], "reach").select(
        "publish_month",
        "reach",
        (F.col("size") - F.col("below") - F.col("ties") + 1).alias("reach_rank"),
    )
    ranked = salted_join(
        trend, ranks, ["reach", "publish_month"], spread_by=["account_name"]
    )
    return ranked.select(*trend.columns, "reach_rank")


def compute_rolling_engagement(content: DataFrame, period: Period) -> DataFrame:
    """Compute each account's pooled rate over the trailing 7 and 28 calendar days for each publish date."""
    account_keys = ["platform", "account_name"]
    daily = (
        filter_known_account_content(content, period)
        .filter(F.col("reach") > 0)
        .groupBy(*account_keys, "publish_date")
        .agg(
            F.count("*").alias("contents"),
            F.sum("engagement_total").alias("total"),
            F.sum("reach").alias("reach"),
        )
        .withColumn("day", F.unix_date("publish_date"))
    )
    rolling_cols = []
    for days in ROLLING_WINDOW_DAYS:
        window = (
            Window.partitionBy(*account_keys).orderBy("day").rangeBetween(1 - days, 0)
        )
        content_count, total, reach = (
            F.sum(name).over(window) for name in ("contents", "total", "reach")
        )
        rolling_cols += [
            content_count.alias(f"contents_{days}d"),
            engagement_rate(total, reach).alias(f"rate_{days}d"),
        ]
    return daily.select(*account_keys, "publish_date", *rolling_cols)


def compute_reach_concentration(content: DataFrame, period: Period) -> DataFrame:
    """Find each account's highest-reach content item and the minimum number of items covering 80% of its reach."""
    account_keys = ["platform", "account_name"]
    reach_groups = (
        filter_known_account_content(content, period)
        .filter(F.col("reach") > 0)
        .groupBy(*account_keys, "reach")
        .agg(
            F.count("*").alias("ties"),
            F.sum("reach").alias("level_reach"),
            F.min("content_id").alias("first_id"),
        )
    )
    running_totals = with_running_aggregates(
        reach_groups,
        account_keys,
        ["reach"],
        above=sum_after("level_reach"),
        total=sum_overall("level_reach"),
    )
    # In descending reach order, each group of tied items contributes only as many as are needed to hit the target.
    remaining_reach = F.expr("total - total DIV 5 - above")
    items_needed = F.call_function(
        "div", remaining_reach + F.col("reach") - 1, F.col("reach")
    )
    return running_totals.groupBy(*account_keys).agg(
        F.sum("ties").alias("contents"),
        F.max("total").alias("total_reach"),
        F.max_by("first_id", "reach").alias("top_content_id"),
        (F.max("reach") / F.max("total")).alias("top_share"),
        F.sum(F.when(remaining_reach > 0, F.least(items_needed, "ties"))).alias(
            "contents_for_80_pct"
        ),
    )
