"""Content filters shared by reports, analyses and model training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.period import Period


def filter_rated_content(content: DataFrame, period: Period) -> DataFrame:
    """Return content published within `period` that has a non-null engagement rate."""
    return content.filter(
        period.contains("published_at") & F.isnotnull("engagement_rate")
    )


def filter_known_account_content(content: DataFrame, period: Period) -> DataFrame:
    """Return content published within `period` that has a non-null account name."""
    return content.filter(period.contains("published_at") & F.isnotnull("account_name"))
