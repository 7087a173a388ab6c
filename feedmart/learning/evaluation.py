"""Time-based holdout splitting and model evaluation metrics."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.functions.dates import utc_midnight
from feedmart.operators.running import sum_before, with_running_aggregates
from feedmart.sources.warehouse import Table, Transaction

log = logging.getLogger(__name__)

HOLDOUT_START = date(2026, 1, 1)


def published_before(cutoff: date) -> Column:
    """Match content published before `cutoff`. Splitting by time mirrors how the models are used."""
    return F.col("published_at") < utc_midnight(cutoff)


def area_under_roc(df: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Return one row with the exact `auc` and both class counts. Tied scores count as 0.5."""
    counts_by_score = df.groupBy(score_col).agg(
        F.count_if(label_col).alias("positives"),
        F.count_if(~F.col(label_col)).alias("negatives"),
    )
    concordant_pairs = F.col("positives") * (
        F.col("negatives_below") + F.col("negatives") / 2
    )
    return with_running_aggregates(
        counts_by_score, [], [score_col], negatives_below=sum_before("negatives")
    ).agg(
        F.try_divide(
            F.sum(concordant_pairs),
            F.sum("positives").cast("double") * F.sum("negatives"),
        ).alias("auc"),
        *(F.sum(name).alias(name) for name in ("positives", "negatives")),
    )


def report_quality(
    transaction: Transaction, model_name: str, metrics: DataFrame
) -> None:
    """Write one row of metrics to the table `<model_name>_quality` and log it."""
    saved_metrics = transaction.replace(Table(f"{model_name}_quality"), metrics)
    log.info("%s on held-out data: %s", model_name, saved_metrics.first().asDict())
