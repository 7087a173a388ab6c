"""Queries that return the rows failing the data tests, for debugging and remediation."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.functions.sentiment import has_accepted_label, has_valid_confidence
from feedmart.models import views
from feedmart.models.layers import COMMENT_SENTIMENT, CONTENT_PERFORMANCE
from feedmart.models.staging import CONTENT_KEY
from feedmart.operators.frames import explode_non_null, union_all
from feedmart.operators.joins import salted_join
from feedmart.quality import data_tests
from feedmart.sources.tables import INSTAGRAM, PLATFORMS

REQUIRED_CONTENT_COLUMNS = ("account_name", "published_at", "content_format")
REQUIRED_COMMENT_COLUMNS = ("content_id", "comment_timestamp", "sentiment")

IDS_PER_TASK = 400_000


def missing_required_values(content: DataFrame, comments: DataFrame) -> DataFrame:
    """Return one row for each null in a required column of a mart record."""
    return union_all(
        explode_non_null(
            df,
            (
                F.when(F.isnull(column), F.struct(F.lit(column).alias("column_name")))
                for column in required_columns
            ),
            F.lit(mart.name).alias("mart"),
            "platform",
            F.col(id_column).alias("record_id"),
        )
        for mart, df, id_column, required_columns in (
            (CONTENT_PERFORMANCE, content, "content_id", REQUIRED_CONTENT_COLUMNS),
            (COMMENT_SENTIMENT, comments, "comment_id", REQUIRED_COMMENT_COLUMNS),
        )
    )


def shared_ids(content: DataFrame, comments: DataFrame) -> DataFrame:
    """Return content and comment ids that occur on both platforms, with their `row_count` in the mart.

    A mart has one row per id and platform whichever version is kept, so the inputs need no deduplication.

    Nearly every id forms its own group and needs many times its shuffle size in memory, so the
    partition count scales with the number of ids.
    """
    ids = union_all(
        df.select(
            F.lit(column == "comment_id").alias("of_comment"),
            F.col(column).alias("id_value"),
            "platform",
        )
        for df, column in ((content, "content_id"), (comments, "comment_id"))
    )
    num_partitions = max(
        ids.sparkSession.sparkContext.defaultParallelism,
        ceil(ids.count() / IDS_PER_TASK),
    )
    platform_count = sum(
        F.max((F.col("platform") == platform).cast("long")) for platform in PLATFORMS
    )
    column_name = F.when(F.col("of_comment"), "comment_id").otherwise("content_id")
    # Deduplicate per input partition first, so a hot key does not send all its rows to one task.
    deduplicated = (
        ids.withColumn("origin", F.spark_partition_id())
        .repartition(num_partitions, "id_value", "origin")
        .distinct()
    )
    return (
        deduplicated.repartition(num_partitions, "id_value")
        .groupBy("id_value", "of_comment")
        .agg(platform_count.alias("row_count"))
        .filter(F.col("row_count") > 1)
        .select(column_name.alias("column_name"), "id_value", "row_count")
    )


def unaccepted_labels(comments: DataFrame) -> DataFrame:
    """Return the count and time range of each label outside the three accepted values, per platform."""
    return (
        comments.filter(~has_accepted_label())
        .groupBy("platform", "sentiment")
        .agg(
            F.count("*").alias("comments"),
            F.min("comment_timestamp").alias("first_comment_at"),
            F.max("comment_timestamp").alias("last_comment_at"),
        )
    )


def staged_orphans(
    publications: DataFrame,
    insights: DataFrame,
    comments: DataFrame,
    census: DataFrame | None = None,
) -> DataFrame:
    """Return insights and comments that have no matching content on their platform."""
    comment_model = F.when(
        F.col("platform") == INSTAGRAM, views.STG_INSTAGRAM_COMMENTS
    ).otherwise(views.STG_TIKTOK_COMMENTS)
    children = union_all(
        df.select(
            model.alias("model"), F.col(id_column).alias("record_id"), *CONTENT_KEY
        )
        for df, model, id_column in (
            (insights, F.lit(views.STG_INSIGHTS), "content_id"),
            (
                comments.filter(F.col("content_id").isNotNull()),
                comment_model,
                "comment_id",
            ),
        )
    )
    parents = publications.select(*CONTENT_KEY, F.lit(True).alias("known"))
    return (
        salted_join(
            children,
            parents,
            CONTENT_KEY,
            spread_by=["record_id"],
            how="left",
            census=census,
        )
        .filter(F.col("known").isNull())
        .select("model", "record_id", "content_id")
    )


def confidence_out_of_range(comments: DataFrame) -> DataFrame:
    """Return comments whose confidence is below 0 or above 1."""
    return comments.filter(~has_valid_confidence()).select(
        "platform", "comment_id", "confidence_sentiment"
    )


def negative_metrics(media: DataFrame, posts: DataFrame) -> DataFrame:
    """Return one row for each negative value in a tested metric of the staged content."""
    return union_all(
        df.filter(F.least(*data_tests.NON_NEGATIVE_METRICS[model]) < 0)
        .withColumn("source", F.lit(model))
        .unpivot(
            ["source", "platform", "content_id"],
            data_tests.NON_NEGATIVE_METRICS[model],
            "metric",
            "value",
        )
        for model, df in ((views.STG_MEDIA, media), (views.STG_POSTS, posts))
    ).filter(F.col("value") < 0)
