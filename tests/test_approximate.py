"""Tests that compare approximate query results with exact results."""

import math

import numpy as np
import pandas as pd
import pytest

from feedmart.analytics import queries, sketches
from tests.comparison import expected_frame, to_pandas


@pytest.fixture(params=["sample_folder", "awkward_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def get_rates_by_group(folder: str, group_cols: list[str]) -> dict[tuple, np.ndarray]:
    rates_df = (
        expected_frame(folder, "period_content")
        .dropna(subset="engagement_rate")
        .fillna(dict.fromkeys(group_cols, ""))
    )
    return {
        key: np.sort(group_df.engagement_rate)
        for key, group_df in rates_df.groupby(group_cols)
    }


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    groups = get_rates_by_group(folder, ["platform", "content_format"])
    estimates = queries.approx_engagement_quantiles(spark, folder).collect()
    assert len(estimates) == 5 * len(groups)
    for row in estimates:
        rates = groups[row.platform, row.content_format or ""]
        quantile = row.percentile / 100
        min_rank = max(math.floor((quantile - 0.005) * len(rates)), 1)
        max_rank = min(math.ceil((quantile + 0.005) * len(rates)) + 1, len(rates))
        assert row.contents == len(rates)
        assert rates[min_rank - 1] <= row.engagement_rate <= rates[max_rank - 1]


def test_distinct_counts_are_within_five_percent(spark, folder):
    comments = expected_frame(folder, "comment_versions").dropna(
        subset=["content_id", "comment_timestamp"]
    )
    comments["day"] = [
        str(timestamp.date()) for timestamp in comments.comment_timestamp
    ]
    comments = comments[comments.day.between("2025-03-01", "2026-03-31")]
    comments = comments.assign(month=comments.day.str[:8] + "01", period="2025-03-01")
    expected_groups = {
        (platform, grain, start): group_df
        for grain in ("day", "month", "period")
        for (platform, start), group_df in comments.groupby(["platform", grain])
    }
    estimates = queries.approx_commented_content(spark, folder).collect()
    assert len(estimates) == len(expected_groups)
    for row in estimates:
        group_df = expected_groups[row.platform, row.grain, str(row.span_start)]
        assert row.raw_rows == len(group_df)
        assert row.contents == pytest.approx(
            group_df.content_id.nunique(), rel=0.05, abs=2
        )
        assert row.comments == pytest.approx(
            group_df.comment_id.nunique(), rel=0.05, abs=2
        )


def test_hot_posts_match_exact_counts(spark, folder):
    expected = set()
    for platform in ("instagram", "tiktok"):
        post_ids = (
            pd.read_parquet(f"{folder}/{platform}_comments.parquet")
            .post_id.dropna()
            .str.strip(" ")
        )
        counts = post_ids[post_ids != ""].value_counts()
        total = counts.sum()
        expected |= {
            (platform, post_id, count, total)
            for post_id, count in counts.items()
            if 500 * count >= total
        }
    assert (
        set(map(tuple, queries.approx_hot_posts(spark, folder).collect())) == expected
    )


def test_finds_hot_posts_in_long_tail_within_and_across_partitions(spark):
    post_id_expr = "if(id % 500 = 0, 'spread', if(id < 802, 'local', if(id % 501 = 0, 'below', string(id))))"
    comments = spark.range(0, 400_000, 1, 4).selectExpr(f"{post_id_expr} AS post_id")
    hot_posts = sketches.find_hot_posts(
        {"instagram_comments": comments, "tiktok_comments": comments.limit(0)}
    )
    assert set(map(tuple, hot_posts.collect())) == {
        ("instagram", name, 800, 400_000) for name in ("spread", "local")
    }


def test_confidence_intervals_match_reference_bootstrap(spark, folder):
    groups = get_rates_by_group(folder, ["account_name", "content_format"])
    intervals = to_pandas(queries.engagement_intervals(spark, folder))
    assert len(intervals) == len(groups)
    for row in intervals.itertuples():
        rates = groups[row.account_name or "", row.content_format or ""]
        assert (row.contents, row.mean_rate) == (
            len(rates),
            pytest.approx(rates.mean()),
        )
        if len(rates) < 30:
            assert pd.isna(row.low_rate) and pd.isna(row.high_rate)
            continue
        means = (
            np.random.default_rng(0).choice(rates, (20_000, len(rates))).mean(axis=1)
        )
        assert np.quantile(means, 0.005) <= row.low_rate <= np.quantile(means, 0.06)
        assert np.quantile(means, 0.94) <= row.high_rate <= np.quantile(means, 0.995)
