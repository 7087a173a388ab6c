"""Validate fitted models against closed-form solutions and holdout data."""

from random import Random

import numpy as np
import pandas as pd
import pytest

from feedmart.catalog import get_package_queries
from feedmart.learning import backlash, effects, engagement, queries
from feedmart.models.layers import open_models
from feedmart.period import ANALYSIS_PERIOD
from feedmart.sources.tables import SOURCES
from tests.builders import insights, media, post, write_raw_folder
from tests.comparison import expected_frame, to_pandas

CONTENT_KEY = ["platform", "content_id"]


def load_content(folder: str) -> pd.DataFrame:
    content_df = expected_frame(folder, "period_content")
    return content_df.assign(
        held_out=content_df.publish_date.astype(str) >= "2026-01-01"
    )


def load_rated_content(folder: str) -> pd.DataFrame:
    rated_df = (
        load_content(folder).dropna(subset="account_name").query("engagement_rate >= 0")
    )
    return rated_df.assign(log_rate=np.log1p(rated_df.engagement_rate))


def get_sorted_keys(df: pd.DataFrame) -> list[tuple]:
    return sorted(zip(df.platform, df.content_id))


def write_modified_copy(folder: str, target_dir, mutate) -> str:
    """Copy the raw tables to `target_dir`, calling `mutate(name, df)` to edit each DataFrame in place before writing."""
    for source in SOURCES:
        df = pd.read_parquet(f"{folder}/{source.name}.parquet")
        mutate(source.name, df)
        df.to_parquet(target_dir / f"{source.name}.parquet")
    return str(target_dir)


@pytest.mark.parametrize(
    ("data", "block_unknowns"),
    [("sample_folder", 256), ("awkward_folder", 256), ("awkward_folder", 2)],
)
def test_effects_match_closed_form_ridge_solution(spark, request, data, block_unknowns):
    folder = request.getfixturevalue(data)
    content_df = load_rated_content(folder).dropna(subset="content_format")
    factors = {
        "account": content_df.account_name,
        "weekday": content_df.weekday.astype(str),
        "format": content_df.content_format,
    }
    design = pd.get_dummies(pd.DataFrame(factors), prefix_sep=":").astype(float)
    centred_log_rates = content_df.log_rate - content_df.log_rate.mean()
    solution = np.linalg.solve(
        design.T @ design + np.eye(design.shape[1]), design.T @ centred_log_rates
    )

    fitted = effects.estimate_adjusted_effects(
        open_models(spark, folder).content_performance, ANALYSIS_PERIOD, block_unknowns
    )
    fitted = {f"{row.factor}:{row.level}": row for row in fitted.collect()}
    assert {
        level: row.contents for level, row in fitted.items()
    } == design.sum().to_dict()
    assert [fitted[level].multiplier for level in design] == pytest.approx(
        np.exp(solution), rel=1e-5
    )


@pytest.mark.parametrize("per_format", [300, 30_000])
def test_effects_are_exact_when_formats_exceed_preconditioner_size(spark, per_format):
    log_rates = 1 + np.sin(np.arange(300))
    content_df = spark.range(300 * per_format).selectExpr(
        "string(id % 300) AS account_name",
        "string(id % 300) AS content_format",
        "int(id % 300 % 7) AS weekday",
        "expm1(1 + sin(id % 300)) AS engagement_rate",
        "timestamp '2025-06-15' AS published_at",
    )
    design = np.hstack([np.eye(300), np.eye(300), np.eye(7)[np.arange(300) % 7]])
    normal_matrix = per_format * design.T @ design + np.eye(607)
    solution = np.linalg.solve(
        normal_matrix, per_format * design.T @ (log_rates - log_rates.mean())
    )
    fitted = sorted(
        effects.estimate_adjusted_effects(content_df, ANALYSIS_PERIOD).collect(),
        key=lambda row: (row[0], int(row[1])),
    )
    assert [row.multiplier for row in fitted] == pytest.approx(
        np.exp(solution), rel=1e-5
    )


def test_engagement_model_beats_mean_baseline_and_round_trips(
    spark, sample_folder, warehouse
):
    content_df = load_rated_content(sample_folder)
    predictions_df = to_pandas(
        queries.predict_engagement_rate(spark, sample_folder, warehouse.root.path)
    )
    assert get_sorted_keys(predictions_df) == get_sorted_keys(
        content_df[content_df.held_out]
    )
    actual = np.log1p(predictions_df.engagement_rate)
    model_mae = (np.log1p(predictions_df.predicted_rate) - actual).abs().mean()
    baseline_mae = (
        (content_df[~content_df.held_out].log_rate.mean() - actual).abs().mean()
    )
    assert model_mae <= 0.85 * baseline_mae
    assert tuple(warehouse.read("engagement_model_quality").first()) == pytest.approx(
        (len(predictions_df), model_mae, baseline_mae)
    )

    models = open_models(spark, sample_folder)
    features_df = engagement.examples(
        models.content_performance, models.media, ANALYSIS_PERIOD
    ).drop("engagement_rate")
    reloaded_predictions_df = to_pandas(
        engagement.EngagementModel.load(warehouse.snapshot()).predict(features_df)
    )
    joined_df = predictions_df.merge(reloaded_predictions_df, on=CONTENT_KEY)
    assert joined_df.predicted_rate_x.tolist() == pytest.approx(
        joined_df.predicted_rate_y.tolist()
    )


def test_recommended_slots_lift_holdout_engagement(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    content_df = load_rated_content(folder)
    slots_df = to_pandas(queries.recommend_posting_slots(spark, folder))
    accounts = content_df[~content_df.held_out].account_name.unique()
    assert sorted(zip(slots_df.account_name, slots_df.position)) == sorted(
        (a, n) for a in accounts for n in (1, 2, 3)
    )
    assert not slots_df.duplicated(["account_name", "weekday", "start_hour"]).any()

    holdout_df = content_df[content_df.held_out]
    holdout_df = holdout_df.assign(
        lift=holdout_df.log_rate
        - holdout_df.groupby("account_name").log_rate.transform("mean"),
        start_hour=[timestamp.hour // 6 * 6 for timestamp in holdout_df.published_at],
    )
    matched_df = holdout_df.merge(
        slots_df, on=["account_name", "weekday", "start_hour"]
    )
    assert len(matched_df) >= 300 and matched_df.lift.mean() >= 0.05


def test_backlash_model_ranks_risk_without_comment_leakage(
    spark, sample_folder, warehouse
):
    holdout_df = (
        load_content(sample_folder)
        .dropna(subset="account_name")
        .query("total_comments >= 5 and held_out")
    )
    predictions_df = to_pandas(
        queries.predict_negative_reception(spark, sample_folder, warehouse.root.path)
    )
    assert get_sorted_keys(predictions_df) == get_sorted_keys(holdout_df)
    badly_received_df = holdout_df.query("10 * negative_comments >= 3 * total_comments")
    assert get_sorted_keys(
        predictions_df[predictions_df.badly_received]
    ) == get_sorted_keys(badly_received_df)
    backlash_scores, other_scores = (
        predictions_df.risk[predictions_df.badly_received == label].to_numpy()
        for label in (True, False)
    )
    auc = (np.sign(backlash_scores[:, None] - other_scores).mean() + 1) / 2
    assert auc >= 0.65
    assert warehouse.read("backlash_model_quality").first().auc == pytest.approx(auc)

    publications_df = open_models(spark, sample_folder).publications
    joined_df = predictions_df.merge(
        to_pandas(
            backlash.BacklashModel.load(warehouse.snapshot()).predict(publications_df)
        ),
        on=CONTENT_KEY,
    )
    assert joined_df.risk_x.tolist() == pytest.approx(joined_df.risk_y.tolist())


def test_reach_imputation_is_accurate_without_target_leakage(
    spark, sample_folder, tmp_path
):
    content_df = load_content(sample_folder)
    estimates_df = to_pandas(queries.impute_missing_reach(spark, sample_folder))
    holdout_df = estimates_df[estimates_df.role == "holdout"]
    assert get_sorted_keys(holdout_df) == get_sorted_keys(
        content_df[content_df.held_out & (content_df.reach > 0)]
    )
    assert get_sorted_keys(
        estimates_df[estimates_df.role == "imputed"]
    ) == get_sorted_keys(content_df[~(content_df.reach > 0)])
    assert (holdout_df.estimated_reach / holdout_df.reach).between(
        1 / 1.5, 1.5
    ).mean() >= 0.85

    def mask_holdout_reach(table_name: str, raw_df: pd.DataFrame) -> None:
        if table_name == "tiktok_posts":
            raw_df.loc[
                raw_df.item_id.isin(
                    holdout_df[holdout_df.platform == "tiktok"].content_id
                ),
                "reach",
            ] = ""

    masked_estimates_df = to_pandas(
        queries.impute_missing_reach(
            spark, write_modified_copy(sample_folder, tmp_path, mask_holdout_reach)
        )
    )
    joined_df = estimates_df.merge(masked_estimates_df, on=CONTENT_KEY)
    assert joined_df.estimated_reach_x.tolist() == pytest.approx(
        joined_df.estimated_reach_y.tolist()
    )


def test_forecast_beats_baselines_without_lookahead(
    spark, sample_folder, warehouse, tmp_path
):
    comments_df = expected_frame(sample_folder, "dated_comments").merge(
        expected_frame(sample_folder, "content_performance"), on=CONTENT_KEY
    )
    days = [day.date() for day in pd.date_range("2025-03-01", "2026-03-31")]
    counts_df = pd.crosstab(comments_df.account_name, comments_df.comment_date).reindex(
        columns=days, fill_value=0
    )
    counts_df = counts_df[counts_df[days[:-28]].sum(axis=1) > 0]
    actual = counts_df[days[-28:]].to_numpy()
    seasonal_naive = np.tile(counts_df[days[-35:-28]], 4)

    def pivot_by_date(df, column: str) -> np.ndarray:
        return (
            to_pandas(df)
            .pivot(index="account_name", columns="comment_date", values=column)
            .to_numpy()
        )

    forecast_df = queries.forecast_comment_volume(
        spark, sample_folder, warehouse.root.path
    )
    assert np.array_equal(pivot_by_date(forecast_df, "comments"), actual)
    errors = [
        ((np.log1p(predicted) - np.log1p(actual)) ** 2).mean()
        for predicted in (pivot_by_date(forecast_df, "forecast"), 0, seasonal_naive)
    ]
    assert errors[0] < min(errors[1:])
    assert list(warehouse.read("forecast_model_quality").first()) == pytest.approx(
        errors
    )

    def mask_holdout_comments(table_name: str, raw_df: pd.DataFrame) -> None:
        if table_name.endswith("comments"):
            holdout_df = comments_df[
                (comments_df.comment_date >= days[-28])
                & (comments_df.platform + "_comments" == table_name)
            ]
            raw_df.loc[
                raw_df.comment_id.str.strip(" ").isin(holdout_df.comment_id),
                "comment_id",
            ] = ""

    masked_forecast_df = queries.forecast_comment_volume(
        spark, write_modified_copy(sample_folder, tmp_path, mask_holdout_comments)
    )
    assert not pivot_by_date(masked_forecast_df, "comments").any()
    assert pivot_by_date(masked_forecast_df, "forecast") == pytest.approx(
        pivot_by_date(forecast_df, "forecast")
    )


def test_segments_have_exact_features_and_low_within_cluster_variance(
    spark, sample_folder
):
    content_df = load_rated_content(sample_folder).query("reach > 0")
    account_groups = content_df.assign(
        tiktok_share=content_df.platform == "tiktok",
        reels_share=content_df.content_format == "REELS",
        story_share=content_df.content_format == "STORY",
        log_reach=np.log(content_df.reach),
    ).groupby("account_name")
    expected_df = account_groups[
        ["tiktok_share", "reels_share", "story_share", "log_rate", "log_reach"]
    ].mean()
    expected_df["negative_share"] = (
        account_groups.negative_comments.sum() / account_groups.total_comments.sum()
    ).fillna(0)

    segments_df = (
        to_pandas(queries.segment_accounts(spark, sample_folder))
        .set_index("account_name")
        .sort_index()
    )
    pd.testing.assert_frame_equal(segments_df.drop(columns="segment"), expected_df)
    scaled_df = (expected_df - expected_df.mean()) / expected_df.std(ddof=0)
    residuals_df = scaled_df - scaled_df.groupby(segments_df.segment).transform("mean")
    assert set(segments_df.segment) == set(range(5))
    assert (residuals_df**2).to_numpy().sum() <= 0.6 * (scaled_df**2).to_numpy().sum()


def test_flags_inflated_likes_but_not_low_reach_or_viral_content(spark, tmp_path):
    rng = Random(2)

    def make_video(key: str, reach: int, likes_factor: int = 1) -> dict:
        organic_likes = reach * rng.lognormvariate(-3, 0.3)
        return post(
            key,
            int(organic_likes * likes_factor),
            reach,
            favorites=str(int(organic_likes * rng.uniform(0.08, 0.12))),
        )

    # The two "bought" videos are synthetic outliers with inflated like counts.
    videos = [make_video(f"usual{n}", rng.randrange(2_000, 50_000)) for n in range(300)]
    videos += [
        make_video("viral", 10**9),
        post("tiny", 3, 9),
        make_video("bought1", 9_000, 12),
        make_video("bought2", 30_000, 40),
    ]
    flagged = queries.suspicious_engagement(
        spark, write_raw_folder(tmp_path, tiktok_posts=videos)
    ).collect()
    assert {(row.content_id, row.top_position) for row in flagged} == {
        ("bought2", 1),
        ("bought1", 2),
    }


def test_singleton_format_falls_back_to_platform_baseline(spark, tmp_path):
    # The two posts with 99,000 likes are synthetic outliers with inflated like counts.
    format_and_likes = {f"usual{n}": ("FEED", 40 + n) for n in range(30)}
    format_and_likes |= {
        "advert": ("AD", 99_000),
        "formless": (None, 99_000),
        "modest": ("LIVE", 70),
    }
    folder = write_raw_folder(
        tmp_path,
        instagram_media=[
            media(key, media_product_type=content_format)
            for key, (content_format, _) in format_and_likes.items()
        ],
        instagram_media_insights=[
            insights(key, count, 1000, likes=str(count))
            for key, (_, count) in format_and_likes.items()
        ],
    )
    assert {
        row.content_id for row in queries.suspicious_engagement(spark, folder).collect()
    } == {"advert", "formless"}


@pytest.mark.parametrize("name", get_package_queries("learning"))
def test_model_outputs_are_valid_for_edge_cases_and_empty_training_set(
    spark, awkward_folder, tmp_path, name
):
    lower_bounds = {
        "predicted_rate": 0,
        "risk": 0,
        "estimated_reach": 1,
        "forecast": 0,
        "multiplier": 0,
        "segment": 0,
    }
    holdout_only_folder = write_raw_folder(
        tmp_path, tiktok_posts=[post("new", 5, 10, create_time="1770000000")]
    )
    for folder in (awkward_folder, holdout_only_folder):
        result_df = to_pandas(get_package_queries("learning")[name](spark, folder))
        for column in lower_bounds.keys() & set(result_df):
            assert (
                np.isfinite(result_df[column]).all()
                and (result_df[column] >= lower_bounds[column]).all()
            )
