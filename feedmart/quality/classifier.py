"""Monitor the external classifier that supplies the sentiment labels."""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions.dates import utc_month
from feedmart.functions.sentiment import (
    LABELS,
    has_accepted_label,
    has_valid_confidence,
    is_negative,
)
from feedmart.models.staging import COMMENT_KEY, COMMENT_RECENCY
from feedmart.operators.ranking import top_n_per_group
from feedmart.period import Period
from feedmart.sources.tables import LINEAGE_COLUMNS

CONFIDENCE_BIN_EDGES = (0.2, 0.4, 0.6, 0.8)
REVIEWS_PER_STRATUM = 20


def label_revisions(versions: DataFrame) -> DataFrame:
    """Count transitions from the first loaded label to the final one for comments exported more than once."""
    label = F.when(F.isnull("sentiment"), "missing").when(
        has_accepted_label(), F.col("sentiment")
    )
    first_label_window = Window.partitionBy("platform", "first_sentiment")
    return (
        versions.withColumn("label", label.otherwise("other"))
        .groupBy(*COMMENT_KEY)
        .agg(
            F.count("*").alias("versions"),
            F.min_by("label", F.struct(*LINEAGE_COLUMNS)).alias("first_sentiment"),
            F.max_by("label", F.struct(*COMMENT_RECENCY)).alias("final_sentiment"),
        )
        .filter(F.col("versions") > 1)
        .groupBy("platform", "first_sentiment", "final_sentiment")
        .agg(F.count("*").alias("comments"))
        .withColumn(
            "share", F.col("comments") / F.sum("comments").over(first_label_window)
        )
    )


def sentiment_drift(comments: DataFrame, period: Period) -> DataFrame:
    """Compute monthly label statistics and the month-over-month population stability index (PSI) per platform.

    PSI compares the shares of all (label, confidence bin) cells. Add-one smoothing is applied
    so that an empty cell cannot make the index infinite.
    """
    confidence = F.col("confidence_sentiment")
    confidence_bin = sum(
        (confidence >= edge).cast("int") for edge in CONFIDENCE_BIN_EDGES
    )
    cells = list(product(LABELS, range(len(CONFIDENCE_BIN_EDGES) + 1)))
    cell_counts = [
        F.count_if((F.col("sentiment") == label) & (F.col("band") == bin_id))
        for label, bin_id in cells
    ]
    monthly_stats = (
        comments.filter(
            period.contains("comment_timestamp")
            & has_accepted_label()
            & has_valid_confidence()
        )
        .withColumn("band", confidence_bin)
        .groupBy("platform", utc_month("comment_timestamp").alias("comment_month"))
        .agg(
            F.count("*").alias("comments"),
            (F.count_if(is_negative()) / F.count("*")).alias("negative_share"),
            F.avg(confidence).alias("mean_confidence"),
            F.array(*cell_counts).alias("cells"),
        )
        .withColumn(
            "cells",
            F.transform(
                "cells", lambda count: (count + 1) / (F.col("comments") + len(cells))
            ),
        )
    )
    month_window = Window.partitionBy("platform").orderBy("comment_month")
    is_consecutive_month = F.add_months(
        F.lag("comment_month").over(month_window), 1
    ) == F.col("comment_month")
    return (
        monthly_stats.withColumn(
            "earlier_cells",
            F.when(is_consecutive_month, F.lag("cells").over(month_window)),
        )
        .withColumn(
            "stability_index", _population_stability_index("cells", "earlier_cells")
        )
        .drop("cells", "earlier_cells")
    )


def label_review_sample(
    comments: DataFrame, period: Period, sample_size: int = REVIEWS_PER_STRATUM
) -> DataFrame:
    """Return a stratified sample of up to `sample_size` comments per platform, month and label, with weights.

    Sampling uses a hash of the id, so reruns select the same comments for manual review.
    """
    stratum_columns = ["platform", "comment_month", "sentiment"]
    eligible = comments.filter(
        period.contains("comment_timestamp") & has_accepted_label()
    ).withColumn("comment_month", utc_month("comment_timestamp"))
    stratum_sizes = eligible.groupBy(*stratum_columns).agg(
        F.count("*").alias("stratum_comments")
    )
    sampling_hash = F.sha2(F.concat_ws(":", "platform", "comment_id"), 256)
    return (
        top_n_per_group(eligible, stratum_columns, [sampling_hash], sample_size)
        .join(stratum_sizes, stratum_columns)
        .select(
            "platform",
            "comment_id",
            "content_id",
            "comment_month",
            "sentiment",
            "confidence_sentiment",
            "stratum_comments",
            (
                F.col("stratum_comments")
                / F.least("stratum_comments", F.lit(sample_size))
            ).alias("weight"),
        )
    )


def _population_stability_index(current_shares: str, previous_shares: str) -> Column:
    terms = F.zip_with(
        current_shares,
        previous_shares,
        lambda curr, prev: (curr - prev) * F.log(curr / prev),
    )
    return F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)
