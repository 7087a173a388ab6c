"""Detect content with anomalous metric ratios, e.g. from purchased likes or underreported reach.

Each signal is the log ratio of two counts. Its baseline and spread are estimated per platform and
format from quartiles, which are robust to the outliers being detected. Each peer group's estimates
are shrunk towards its platform's, and those towards the global estimates, so even a format with a
single content item can be scored. Sampling variance widens the spread for small counts, so a case
such as three likes on a reach of five is not flagged.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.models.selections import filter_rated_content
from feedmart.models.staging import CONTENT_KEY
from feedmart.operators.frames import explode_non_null
from feedmart.operators.joins import salted_join
from feedmart.operators.ranking import first_per_group
from feedmart.period import Period
from feedmart.reports.questions import get_top_content_per_account
from feedmart.sources.scratch import materialize

# Maps each signal to its numerator (the count that may be inflated) and denominator (the reference count).
SIGNALS = {
    "likes_per_reach": ("likes", "reach"),
    "comments_per_reach": ("comments", "reach"),
    "saves_per_reach": ("saves_or_favorites", "reach"),
    "engagement_per_reach": ("engagement_total", "reach"),
    "views_per_reach": ("views", "reach"),
    "likes_per_save": ("likes", "saves_or_favorites"),
}

MIN_SCORE = 3.5
MIN_INFLATION_FACTOR = 3.0
# Shrinkage strength: the parent group's baseline is weighted as this many content items.
PRIOR_CONTENTS = 20

# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
_PEER_GROUP_KEY = ["signal", "platform", "content_format"]
_CONTENT_COLUMNS = (
    "platform",
    "content_id",
    "account_name",
    "content_format",
    "engagement_rate",
)


def detect_engagement_anomalies(
    unified_df: DataFrame, period: Period, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return anomalous content items, each with its highest-scoring `signal`.

    The `observed` count is `score` robust standard deviations above `expected` and at least three
    times as large. `top_position` is the item's rank in its account's top three, or null.
    """
    content_df = materialize(filter_rated_content(unified_df, period))
    numerator = F.col("observed") + 0.5
    denominator = F.col("base") + 0.5
    signals_df = _extract_signals(content_df).withColumn(
        "log_ratio", F.log(numerator / denominator)
    )

    std = F.sqrt(F.col("spread") ** 2 + 1 / numerator + 1 / denominator)
    anomalies_df = (
        salted_join(
            signals_df,
            _compute_baselines(signals_df),
            _PEER_GROUP_KEY,
            spread_by=["content_id"],
        )
        .withColumns(
            {
                "expected": denominator * F.exp("usual"),
                "score": (F.col("log_ratio") - F.col("usual")) / std,
            }
        )
        .filter(
            (F.col("score") >= min_score)
            & (F.col("observed") >= MIN_INFLATION_FACTOR * F.col("expected"))
        )
    )
    ranks_df = get_top_content_per_account(content_df).select(
        *CONTENT_KEY, F.col("position").alias("top_position")
    )
    return (
        first_per_group(anomalies_df, CONTENT_KEY, [F.desc("score"), "signal"])
        .join(ranks_df, CONTENT_KEY, "left")
        .select(
            *_CONTENT_COLUMNS, "signal", "observed", "expected", "score", "top_position"
        )
    )


def _compute_baselines(signals_df: DataFrame) -> DataFrame:
    """Estimate the baseline log ratio (`usual`) and its `spread` per signal, platform and format."""
    quartiles = F.percentile_approx("log_ratio", [0.25, 0.5, 0.75])
    stats = {
        "usual": quartiles[1],
        "spread": (quartiles[2] - quartiles[0]) / _NORMAL_IQR,
    }
    rollup = materialize(
        signals_df.rollup(*_PEER_GROUP_KEY).agg(
            (len(_PEER_GROUP_KEY) - F.bit_count(F.grouping_id())).alias("depth"),
            (F.count("*") / (F.count("*") + PRIOR_CONTENTS)).alias("trust"),
            *(expr.alias(f"own_{name}") for name, expr in stats.items()),
        )
    )
    baseline = rollup.filter(F.col("depth") == 1).select(
        "signal", *(F.col(f"own_{name}").alias(name) for name in stats)
    )
    shrinkage_exprs = [
        F.expr(f"trust * own_{name} + (1 - trust) * {name} AS {name}") for name in stats
    ]
    for depth in (2, 3):
        # The parent baseline is safe to broadcast: it has at most one row per signal and platform.
        level_df = rollup.filter(F.col("depth") == depth).join(
            F.broadcast(baseline), _PEER_GROUP_KEY[: depth - 1]
        )
        baseline = level_df.select(*_PEER_GROUP_KEY[:depth], *shrinkage_exprs)
    return baseline


def _extract_signals(content_df: DataFrame) -> DataFrame:
    """Return one row per content item and signal with a positive numerator and a non-negative denominator."""
    signal_exprs = (
        F.when(
            (F.col(numerator) > 0) & (F.col(denominator) >= 0),
            F.struct(
                F.lit(name).alias("signal"),
                F.col(numerator).alias("observed"),
                F.col(denominator).alias("base"),
            ),
        )
        for name, (numerator, denominator) in SIGNALS.items()
    )
    return explode_non_null(content_df, signal_exprs, *_CONTENT_COLUMNS)
