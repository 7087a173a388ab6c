"""Column profiling and cross-source consistency checks for the exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.models import harmonised, marts
from feedmart.operators.frames import explode_non_null, create_local_df, union_all
from feedmart.sources.tables import SOURCES, RawTables


def profile_columns(spark: SparkSession, raw: RawTables) -> DataFrame:
    """Compute null, blank, padded and exact distinct counts and the maximum length of each source column.

    Each table is scanned once. Values are pre-aggregated before the shuffle, so each is checked only once.
    """
    columns = [(source.name, column) for source in SOURCES for column in source.columns]
    # Key each cell by its column index, which is cheaper to hash than the table and column names.
    tables = [table for table, _ in columns]
    cells = union_all(
        raw[source.name]
        .select(F.posexplode(F.array(*source.columns)).alias("number", "value"))
        .withColumn("number", F.col("number") + tables.index(source.name))
        for source in SOURCES
    )
    value, trimmed = F.col("value"), F.trim("value")
    count_conditions = {
        "row_count": F.lit(True),
        "null_values": value.isNull(),
        "blank_values": trimmed == "",
        "padded_values": (trimmed != "") & (trimmed != value),
    }
    profile = (
        cells.groupBy("number", "value")
        .agg(F.count("*").alias("rows"))
        .groupBy("number")
        .agg(
            *(
                F.sum(F.when(condition, F.col("rows"))).alias(name)
                for name, condition in count_conditions.items()
            ),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
        )
    )
    column_lookup = create_local_df(
        spark,
        [(index, *column) for index, column in enumerate(columns)],
        "number int, table_name string, column_name string",
    )
    return (
        column_lookup.join(profile, "number", "left")
        .drop("number")
        .fillna(0, [*count_conditions, "distinct_values"])
    )


def metric_disagreements(
    instagram_metrics: DataFrame, posts: DataFrame, sentiment_counts: DataFrame
) -> DataFrame:
    """Return content whose declared like or comment count differs from the count in another export."""
    instagram = instagram_metrics.select(
        *harmonised.PUBLICATION_COLUMNS,
        "like_count",
        "likes",
        "comments_count",
        "comments",
    )
    tiktok = posts.select(
        *harmonised.PUBLICATION_COLUMNS, F.col("comments").alias("comments_count")
    )
    content = marts.with_sentiment_counts(
        union_all([instagram, tiktok], fill_missing=True), sentiment_counts
    )
    # Comparison name -> (declared count, observed count).
    comparisons = {
        "likes": (F.col("like_count"), F.col("likes")),
        "comments": (F.col("comments_count"), F.col("comments")),
        "comment_rows": (F.col("comments_count"), F.col("total_comments")),
    }
    mismatches = [
        F.when(
            declared != observed,
            F.struct(
                F.lit(name).alias("comparison"),
                "account_name",
                declared.alias("declared"),
                observed.alias("observed"),
                (observed - declared).alias("difference"),
            ),
        )
        for name, (declared, observed) in comparisons.items()
    ]
    return explode_non_null(content, mismatches, "platform", "content_id")
