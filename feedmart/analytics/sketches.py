"""Approximate aggregations using fixed-size sketches, where exact results would shuffle every value."""

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions.dates import utc_date
from feedmart.functions.parsing import is_blank
from feedmart.models.selections import filter_rated_content
from feedmart.operators.frames import union_all
from feedmart.period import Period
from feedmart.sources.tables import COMMENT_SOURCES, RawTables, Source
from feedmart.sources.warehouse import Table

PERCENTILES = (25, 50, 75, 90, 99)
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

DAILY_ACTIVITY = Table("daily_comment_activity")
# 2^15 HyperLogLog registers give a standard error of about 0.6%.
REGISTER_BITS = 15

HOT_POST_SHARE = 0.002
# Per-partition sketches are merged in this many parallel groups.
SKETCH_GROUPS = 256
# Enough counters to keep the sketch error below a third of the support threshold.
COUNTERS_PER_CANDIDATE = 8


def estimate_engagement_quantiles(content: DataFrame, period: Period) -> DataFrame:
    """Estimate engagement rate percentiles per platform and format."""
    estimates = F.percentile_approx(
        "engagement_rate", [p / 100 for p in PERCENTILES], QUANTILE_ACCURACY
    )
    return (
        filter_rated_content(content, period)
        .groupBy("platform", "content_format")
        .agg(
            F.count("*").alias("contents"),
            F.map_from_arrays(F.lit(list(PERCENTILES)), estimates).alias("rates"),
        )
        .select("*", F.explode("rates").alias("percentile", "engagement_rate"))
        .select(
            "platform", "content_format", "percentile", "contents", "engagement_rate"
        )
    )


def build_daily_sketches(comment_versions: DataFrame, period: Period) -> DataFrame:
    """Count comment rows and build mergeable HLL sketches of content and comment IDs per platform and day."""
    return (
        comment_versions.filter(
            F.isnotnull("content_id") & period.contains("comment_timestamp")
        )
        .groupBy("platform", utc_date("comment_timestamp").alias("day"))
        .agg(
            F.count("*").alias("raw_rows"),
            F.hll_sketch_agg("content_id", REGISTER_BITS).alias("contents"),
            F.hll_sketch_agg("comment_id", REGISTER_BITS).alias("comments"),
        )
    )


def roll_up_activity(daily_sketches: DataFrame, period: Period) -> DataFrame:
    """Estimate distinct content and comment counts per day, month and period from `build_daily_sketches` output."""
    span_starts = {
        "day": F.col("day"),
        "month": F.trunc("day", "month"),
        "period": F.lit(period.start),
    }
    spans = [
        F.struct(F.lit(grain).alias("grain"), start.alias("span_start"))
        for grain, start in span_starts.items()
    ]
    return (
        daily_sketches.filter(period.contains_date("day"))
        .select("*", F.inline(F.array(*spans)))
        .groupBy("platform", "grain", "span_start")
        .agg(
            F.sum("raw_rows").alias("raw_rows"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in ("contents", "comments")
            ),
        )
    )


def find_hot_posts(raw: RawTables, min_share: float = HOT_POST_SHARE) -> DataFrame:
    """Return the posts that account for at least `min_share` of a platform's raw comment rows.

    Any such post also reaches that share in at least one of the `SKETCH_GROUPS`, so no global merge
    is needed: each group's frequent-items sketch yields at most 2 / `min_share` candidates. A second
    scan counts only those, so neither scan shuffles the long tail of posts.
    """
    counts_df = union_all(
        _count_candidates(source, raw[source.name], min_share / 2)
        for source in COMMENT_SOURCES
    )
    return counts_df.withColumn(
        "platform_rows", F.sum("estimated_rows").over(Window.partitionBy("platform"))
    ).filter(
        F.isnotnull("content_id")
        & (F.col("estimated_rows") / F.col("platform_rows") >= min_share)
    )


def _count_candidates(
    source: Source, comments: DataFrame, min_support: float
) -> DataFrame:
    """Count comment rows per candidate post, grouping all other posts under a null ID."""
    posts = comments.filter(~is_blank(F.col("post_id"))).select(
        source.typed("post_id").alias("post")
    )
    k = ceil(1 / min_support)
    top_k = F.call_function(
        "approx_top_k", F.col("post"), F.lit(k), F.lit(k * COUNTERS_PER_CANDIDATE)
    )
    grouped = posts.withColumn("group", F.spark_partition_id() % SKETCH_GROUPS).groupBy(
        "group"
    )
    candidates = (
        grouped.agg(top_k.alias("top"))
        .select(F.explode("top.item").alias("content_id"))
        .distinct()
    )
    return (
        posts.join(
            F.broadcast(candidates), F.col("post") == F.col("content_id"), "left"
        )
        .groupBy(F.lit(source.platform).alias("platform"), "content_id")
        .agg(F.count("*").alias("estimated_rows"))
    )
