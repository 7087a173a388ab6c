"""Impute missing reach, which would otherwise exclude content from every engagement report.

Views correlate closely with reach. When they are missing, the estimate falls back to interactions,
and then to the account's typical reach. A single log-scale regression covers all three cases.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.learning.engagement import FORMATS
from feedmart.learning.evaluation import published_before
from feedmart.learning.linear import Features, LinearModel, one_hot_encode
from feedmart.operators.joins import salted_join
from feedmart.period import Period
from feedmart.sources.scratch import materialize

TOLERANCE_FACTOR = 1.5
MAX_REACH = 1e15


def estimate_reach(
    content: DataFrame, period: Period, holdout_start: date
) -> DataFrame:
    """Return `estimated_reach` for content without a valid reach ('imputed') and for holdout content ('holdout')."""
    columns = (
        "platform",
        "content_id",
        "account_name",
        "content_format",
        "reach",
        "views",
        "engagement_total",
    )
    has_reach = F.coalesce(F.col("reach") > 0, F.lit(False))
    df = materialize(
        content.filter(period.contains("published_at")).select(
            *columns, (has_reach & published_before(holdout_start)).alias("trains")
        )
    )
    account_means = (
        df.filter(F.col("trains") & F.isnotnull("account_name"))
        .groupBy("account_name")
        .agg(F.avg(F.log("reach")).alias("usual_log_reach"))
    )
    df = salted_join(
        df, account_means, ["account_name"], spread_by=["content_id"], how="left"
    )
    features = _build_features()
    model = LinearModel.least_squares(df.filter("trains"), features, F.log("reach"))
    return df.filter(~F.col("trains")).select(
        "platform",
        "content_id",
        F.when(has_reach, "holdout").otherwise("imputed").alias("role"),
        "reach",
        F.least(
            F.greatest(F.exp(model.score(features)), F.lit(1.0)), F.lit(MAX_REACH)
        ).alias("estimated_reach"),
    )


def evaluate_reach_estimates(estimates: DataFrame) -> DataFrame:
    """Compute the holdout mean absolute error in ln(reach) and the share of estimates within a factor of 1.5."""
    error = F.abs(F.log("estimated_reach") - F.log("reach"))
    return estimates.filter(F.col("role") == "holdout").agg(
        F.count("*").alias("contents"),
        F.avg(error).alias("mean_log_error"),
        F.avg((error <= math.log(TOLERANCE_FACTOR)).cast("double")).alias(
            "close_share"
        ),
    )


def _build_features() -> Features:
    """Build features for each fallback case. Non-positive counts are treated as missing, as Spark's log returns null."""
    log_views = F.log("views")
    log_total = F.log("engagement_total")
    account_mean = F.col("usual_log_reach")
    fallback_features = {
        "usual": account_mean,
        "new_account": F.isnull(account_mean),
        **one_hot_encode("content_format", FORMATS),
    }
    cases = {
        "views": (F.isnotnull(log_views), {"log_views": log_views}),
        "interactions": (
            F.isnull(log_views) & F.isnotnull(log_total),
            {"log_total": log_total, **fallback_features},
        ),
        "nothing": (F.isnull(log_views) & F.isnull(log_total), fallback_features),
    }
    return {
        f"{case}:{name}": _value_or_zero(condition, value)
        for case, (condition, case_features) in cases.items()
        for name, value in {"base": F.lit(1), **case_features}.items()
    }


def _value_or_zero(condition: Column, value: Column) -> Column:
    return F.zeroifnull(F.when(condition, value.cast("double")))
