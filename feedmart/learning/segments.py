"""Cluster accounts into peer groups by format mix, audience, engagement and sentiment."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.concurrency import map_concurrently
from feedmart.functions.ratios import ratio
from feedmart.models.marts import with_sentiment_counts
from feedmart.models.selections import filter_known_account_content
from feedmart.period import Period
from feedmart.sources.scratch import materialize
from feedmart.sources.tables import TIKTOK

NUM_SEGMENTS = 5
# k-means converges to a local optimum, so run it with several seeds and keep the lowest-cost model.
NUM_INITIALIZATIONS = 6


def build_account_profiles(
    content: DataFrame, sentiment_counts: DataFrame, period: Period
) -> DataFrame:
    """Compute six features per account from the period's content with a valid reach and engagement rate."""

    def share(column: str, value: str) -> Column:
        return F.count_if(F.col(column) == value) / F.count("*")

    valid_df = filter_known_account_content(content, period).filter(
        (F.col("reach") > 0) & (F.col("engagement_rate") >= 0)
    )
    return (
        with_sentiment_counts(valid_df, sentiment_counts)
        .groupBy("account_name")
        .agg(
            share("platform", TIKTOK).alias("tiktok_share"),
            share("content_format", "REELS").alias("reels_share"),
            share("content_format", "STORY").alias("story_share"),
            F.avg(F.log1p("engagement_rate")).alias("log_rate"),
            F.avg(F.log("reach")).alias("log_reach"),
            F.zeroifnull(
                ratio(F.sum("negative_comments"), F.sum("total_comments"))
            ).alias("negative_share"),
        )
    )


def segment(profiles: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Assign each account a `segment` by running k-means on the standardised features."""
    profiles = materialize(profiles)
    feature_cols = [column for column in profiles.columns if column != "account_name"]
    feature_stats = profiles.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in feature_cols)
    ).first()
    if feature_stats[0][0] is None:
        return profiles.withColumn("segment", F.lit(0))

    scaled_features = [
        (F.col(name) - mean) / stddev if stddev > 1e-12 else F.lit(0.0)
        for name, (mean, stddev) in zip(feature_cols, feature_stats)
    ]
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )

    def fit(seed: int) -> KMeansModel:
        # The block solver fails when there are fewer distinct accounts than segments.
        return KMeans(
            k=num_segments, seed=seed, tol=0.01, solver="row", predictionCol="segment"
        ).fit(features_df)

    models = map_concurrently(profiles.sparkSession, fit, range(NUM_INITIALIZATIONS))
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
