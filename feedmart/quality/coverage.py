"""Measure how much of the exported data reaches the reports and where the rest is dropped."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions.engagement import ENGAGEMENT_TERMS, engagement_rate
from feedmart.functions.parsing import is_blank
from feedmart.models.layers import Models
from feedmart.models.selections import filter_rated_content
from feedmart.models.staging import CONTENT_KEY
from feedmart.operators.frames import explode_non_null, union_all
from feedmart.period import Period
from feedmart.sources.tables import (
    COMMENT_SOURCES,
    INSIGHTS,
    SOURCES,
    RawTables,
    Source,
)

SUPERSEDED = "superseded"


def row_funnel(raw: RawTables, period: Period) -> DataFrame:
    """Count raw rows by their first matching `outcome`, with each count's share of its table.

    Row-level outcomes come first: 'blank_key', 'superseded' (by another version) and 'no_content'. Content-level
    outcomes follow: 'undated', 'out_of_period' and 'unrated' (not applied to comments). The rest are 'reported'.
    """
    # Count every keyed row as superseded, then subtract the rows that remain after deduplication.
    loaded = union_all(
        raw[source.name].select(
            F.lit(source.name).alias("table_name"),
            F.when(is_blank(F.col(source.key)), "blank_key")
            .otherwise(SUPERSEDED)
            .alias("outcome"),
            F.lit(1).alias("row_count"),
        )
        for source in SOURCES
    )
    outcomes = explode_non_null(
        _count_staged_rows_by_content(Models(raw)),
        (_funnel_outcome(source, period) for source in SOURCES),
    )
    count_deltas = F.create_map(
        "outcome", "row_count", F.lit(SUPERSEDED), -F.col("row_count")
    )
    return (
        loaded.unionByName(
            outcomes.select(
                "table_name", F.explode(count_deltas).alias("outcome", "row_count")
            )
        )
        .groupBy("table_name", "outcome")
        .agg(F.sum("row_count").alias("row_count"))
        .filter(F.col("row_count") > 0)
        .withColumn(
            "share",
            F.col("row_count")
            / F.sum("row_count").over(Window.partitionBy("table_name")),
        )
    )


def zeroed_engagement(unified_content: DataFrame, period: Period) -> DataFrame:
    """Return rated content whose engagement defaults to 0 only because some engagement terms are null.

    These rows bias every mean in the reports downwards. `known_total` and `known_rate` use the non-null terms.
    """
    unknown_terms = F.concat_ws(
        ", ", *(F.when(F.isnull(term), term) for term in ENGAGEMENT_TERMS)
    )
    known_total = sum(map(F.zeroifnull, ENGAGEMENT_TERMS))
    return (
        filter_rated_content(unified_content, period)
        .filter(F.isnull("total_interactions") & (unknown_terms != ""))
        .select(
            "platform",
            "content_id",
            "account_name",
            "content_format",
            unknown_terms.alias("unknown_terms"),
            known_total.alias("known_total"),
            engagement_rate(known_total, F.col("reach")).alias("known_rate"),
        )
    )


def _count_staged_rows_by_content(models: Models) -> DataFrame:
    """Count staged content, insight and comment rows per content id, including ids with no content row."""
    one = F.lit(1).cast("long")
    content = models.content_performance.withColumn("content_rows", one)
    insights = models.insights.select(*CONTENT_KEY, one.alias("insight_rows"))
    comments = models.comment_sentiment.groupBy(*CONTENT_KEY).agg(
        F.count("*").alias("comment_rows")
    )
    return content.join(insights, CONTENT_KEY, "full").join(
        comments, CONTENT_KEY, "full"
    )


def _funnel_outcome(source: Source, period: Period) -> Column:
    """Return a source's outcome and count for one `_count_staged_rows_by_content` row; null if it has no rows."""
    is_comment_source = source in COMMENT_SOURCES
    row_count = F.col(
        "comment_rows"
        if is_comment_source
        else "insight_rows" if source is INSIGHTS else "content_rows"
    )
    outcome = (
        F.when(F.isnull("content_rows"), "no_content")
        .when(F.isnull("published_at"), "undated")
        .when(~period.contains("published_at"), "out_of_period")
        .when(F.isnotnull("engagement_rate") | F.lit(is_comment_source), "reported")
        .otherwise("unrated")
    )
    result = F.struct(
        F.lit(source.name).alias("table_name"),
        outcome.alias("outcome"),
        row_count.alias("row_count"),
    )
    return F.when(
        (F.col("platform") == source.platform) & row_count.isNotNull(), result
    )
