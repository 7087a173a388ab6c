"""The twelve models as named views, for data tests and SQL queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.functions.ratios import sum_or_zero
from feedmart.functions.sentiment import is_negative
from feedmart.models import layers
from feedmart.operators.frames import union_all
from feedmart.sources.raw import RawFolder
from feedmart.sources.tables import INSTAGRAM, SOURCES, TIKTOK

STG_MEDIA = "stg_instagram__media"
STG_INSIGHTS = "stg_instagram__insights"
STG_POSTS = "stg_tiktok__posts"
STG_INSTAGRAM_COMMENTS = "stg_instagram__comments"
STG_TIKTOK_COMMENTS = "stg_tiktok__comments"
INT_INSTAGRAM = "int_instagram__content_metrics"
INT_TIKTOK = "int_tiktok__content_metrics"
INT_CONTENT = "int_content__unified"
INT_COMMENTS = "int_comments__unified"
MART_CONTENT = "mart_content_performance"
MART_COMMENTS = "mart_comment_sentiment"
MART_COMBINED = "mart_content_with_sentiment"

MODEL_ACCESSORS = {
    STG_MEDIA: lambda models: models.media,
    STG_INSIGHTS: lambda models: models.insights,
    STG_POSTS: lambda models: models.posts,
    STG_INSTAGRAM_COMMENTS: lambda models: models.comment_sentiment.filter(
        F.col("platform") == INSTAGRAM
    ),
    STG_TIKTOK_COMMENTS: lambda models: models.comment_sentiment.filter(
        F.col("platform") == TIKTOK
    ),
    INT_INSTAGRAM: lambda models: models.instagram_metrics,
    INT_TIKTOK: lambda models: models.posts,
    INT_CONTENT: lambda models: models.unified_content,
    INT_COMMENTS: lambda models: models.comment_sentiment,
    MART_CONTENT: lambda models: models.content_performance,
    MART_COMMENTS: lambda models: models.comment_sentiment,
    MART_COMBINED: lambda models: models.content_with_sentiment,
}

_MART_TABLES = {f"mart_{mart.name}": mart.name for mart in layers.MARTS}
_LAYER_BY_PREFIX = {"stg": "staging", "int": "intermediate", "mart": "marts"}


def register_models(spark: SparkSession, folder: str) -> list[str]:
    """Register a folder's tables and models as temp views, and return the names of stale marts.

    The staging and cross-platform models are views over the raw tables, so they are always current;
    they reuse the last build's output where it is still valid. Marts are read from the last build,
    as are the other models if the raw tables are stored elsewhere.
    """
    raw = RawFolder(spark, folder)
    raw.snapshot.register_views()
    stored_models = layers.StoredModels(raw.snapshot)
    models_by_view = {
        name: stored_models
        for name, table in _MART_TABLES.items()
        if table in raw.snapshot
    }
    if len(raw) == len(SOURCES):
        models_cls = (
            layers.IncrementalModels
            if layers.is_append_only_since_build(raw.snapshot)
            else layers.Models
        )
        models_by_view |= dict.fromkeys(
            MODEL_ACCESSORS.keys() - _MART_TABLES, models_cls(raw)
        )
    elif all(table.name in raw.snapshot for table in layers.STORED_MODELS):
        models_by_view = dict.fromkeys(MODEL_ACCESSORS, stored_models)
    for name, df in [
        *raw.items(),
        *(
            (name, MODEL_ACCESSORS[name](models))
            for name, models in models_by_view.items()
        ),
    ]:
        df.createOrReplaceTempView(name)
    stale_models = layers.find_stale_models(raw.snapshot)
    return [name for name, table in _MART_TABLES.items() if table in stale_models]


def model_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count, reconciliation control total and `stale` flag of each model's SQL view."""
    stale_marts = register_models(spark, folder)
    control_columns = {STG_MEDIA: "like_count", MART_COMBINED: "negative_comments"}

    def compute_totals(name: str) -> DataFrame:
        df = spark.table(name)
        control_column = (
            is_negative().cast("long")
            if "comment_id" in df.columns
            else control_columns.get(name, "likes")
        )
        return df.agg(
            F.lit(name).alias("model"),
            F.lit(_LAYER_BY_PREFIX[name.partition("_")[0]]).alias("layer"),
            F.count("*").alias("row_count"),
            sum_or_zero(control_column).alias("control_total"),
            F.lit(name in stale_marts).alias("stale"),
        )

    return union_all(map(compute_totals, MODEL_ACCESSORS))
