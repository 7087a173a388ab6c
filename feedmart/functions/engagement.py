"""The engagement formula that makes Instagram and TikTok content comparable."""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedmart.functions.ratios import ratio

# Unified content columns that are summed to compute engagement.
ENGAGEMENT_TERMS = (
    "likes",
    "comments",
    "shares",
    "saves_or_favorites",
    "profile_visits_or_profile_views",
    "new_followers_or_follows",
)


def engagement_total(reported_total: Column, terms: Iterable[Column]) -> Column:
    """Return the platform-reported total if present (even 0), otherwise the sum of the terms.

    Any null term makes the sum null, and null engagement defaults to 0.
    """
    return F.coalesce(reported_total, reduce(add, terms), F.lit(0))


def engagement_rate(total: Column, audience: Column) -> Column:
    """Return engagement as an uncapped percentage of the audience; null if the audience is null or zero."""
    return ratio(total, audience, per=100)
