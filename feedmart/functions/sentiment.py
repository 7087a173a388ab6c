"""Sentiment labels, predicates and comment count aggregations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted labels, as emitted by the classifier.
POSITIVE = "positivo"
NEUTRAL = "neutro"
NEGATIVE = "negativo"
LABELS = (POSITIVE, NEUTRAL, NEGATIVE)

LABEL_COUNTS = {
    "positive_comments": POSITIVE,
    "neutral_comments": NEUTRAL,
    "negative_comments": NEGATIVE,
}


def is_negative() -> Column:
    """Check whether a parsed comment is labelled negative; null if the label is null."""
    return F.col("sentiment") == NEGATIVE


def has_accepted_label() -> Column:
    """Check whether a parsed comment has one of the three accepted labels; null if the label is null."""
    return F.col("sentiment").isin(*LABELS)


def has_valid_confidence() -> Column:
    """Check whether a parsed comment's confidence is in [0, 1]; null if the confidence is null."""
    return F.col("confidence_sentiment").between(0, 1)


def sentiment_count_aggregates(
    total_alias: str, weight: Column | None = None
) -> list[Column]:
    """Return aggregates for the total comment count (including unlabelled) and the count per accepted label.

    A `weight` of -1 retracts a comment.
    """
    weight = F.lit(1) if weight is None else weight
    label_counts = [
        F.sum(F.when(F.col("sentiment") == label, weight).otherwise(0)).alias(name)
        for name, label in LABEL_COUNTS.items()
    ]
    return [F.sum(weight).alias(total_alias), *label_counts]
