"""The 87 data tests for the typed models. Reports run only if all of them pass."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.functions.sentiment import LABELS
from feedmart.models.layers import Models
from feedmart.models.staging import TIKTOK_FORMAT
from feedmart.models.views import (
    INT_COMMENTS,
    INT_CONTENT,
    INT_INSTAGRAM,
    INT_TIKTOK,
    MART_COMBINED,
    MART_COMMENTS,
    MART_CONTENT,
    MODEL_ACCESSORS,
    STG_INSIGHTS,
    STG_INSTAGRAM_COMMENTS,
    STG_MEDIA,
    STG_POSTS,
    STG_TIKTOK_COMMENTS,
)
from feedmart.operators.checks import Check, Probe, count_failures, with_overall_status
from feedmart.sources.tables import INSTAGRAM, PLATFORMS, TIKTOK

# Metrics that must not be negative, by model.
NON_NEGATIVE_METRICS = {
    STG_MEDIA: ("like_count", "comments_count"),
    STG_POSTS: ("likes", "comments", "shares", "video_views", "reach"),
}

# Checks keyed by (model, test, column name).
Tests = dict[tuple[str, str, str], Check]

# These models are per-platform subsets of the comment mart, so their tests share that mart's scan.
_PLATFORM_BY_COMMENT_MODEL = {
    STG_INSTAGRAM_COMMENTS: INSTAGRAM,
    STG_TIKTOK_COMMENTS: TIKTOK,
}


def build_model_tests(
    model: str,
    not_null: Iterable[str] = (),
    unique: str | None = None,
    accepted: Mapping[str, Sequence[str]] | None = None,
    parent: str | None = None,
) -> Tests:
    """Build the tests for one model. Nulls fail only `not_null`; content ids must exist in `parent`."""
    tests = {
        (model, "not_null", c): Check("rows", (Probe(model, f"{c} IS NULL"),))
        for c in not_null
    }
    if unique:
        tests[model, "unique", unique] = Check(
            "repeated_values", (_non_null_probe(model, unique),)
        )
    for column, values in (accepted or {}).items():
        invalid_condition = f"{column} NOT IN ({', '.join(map(repr, values))})"
        tests[model, "accepted_values", column] = Check(
            "values", (Probe(model, invalid_condition, column),)
        )
    if parent:
        probes = (
            _non_null_probe(model, "content_id"),
            _non_null_probe(parent, "content_id", excuses=True),
        )
        tests[model, "relationships", "content_id"] = Check("rows", probes)
    return tests


def _non_null_probe(model: str, column: str, excuses: bool = False) -> Probe:
    return Probe(model, f"{column} IS NOT NULL", column, excuses)


_KEY_COLUMNS = ("platform", "content_id")
_REQUIRED_CONTENT_COLUMNS = (*_KEY_COLUMNS, "account_name", "published_at")
_REQUIRED_COMMENT_COLUMNS = (
    *_KEY_COLUMNS,
    "comment_id",
    "comment_timestamp",
    "sentiment",
)
_ACCEPTED_INSTAGRAM_PLATFORM = {"platform": [INSTAGRAM]}
_ACCEPTED_TIKTOK_PLATFORM = {"platform": [TIKTOK]}
_ACCEPTED_PLATFORMS = {"platform": PLATFORMS}
_ACCEPTED_SENTIMENTS = {"sentiment": LABELS}

_INVALID_CONFIDENCE_PROBES = tuple(
    Probe(model, "confidence_sentiment NOT BETWEEN 0 AND 1")
    for model in (STG_INSTAGRAM_COMMENTS, STG_TIKTOK_COMMENTS)
)
_NEGATIVE_COUNT_PROBES = tuple(
    Probe(model, f"{metric} < 0")
    for model, metrics in NON_NEGATIVE_METRICS.items()
    for metric in metrics
)

STAGING_TESTS: Tests = {
    **build_model_tests(
        STG_MEDIA, _REQUIRED_CONTENT_COLUMNS, "content_id", _ACCEPTED_INSTAGRAM_PLATFORM
    ),
    **build_model_tests(
        STG_INSIGHTS,
        _KEY_COLUMNS,
        "content_id",
        _ACCEPTED_INSTAGRAM_PLATFORM,
        parent=STG_MEDIA,
    ),
    **build_model_tests(
        STG_POSTS,
        (*_REQUIRED_CONTENT_COLUMNS, "content_format"),
        "content_id",
        _ACCEPTED_TIKTOK_PLATFORM | {"content_format": [TIKTOK_FORMAT]},
    ),
    **build_model_tests(
        STG_INSTAGRAM_COMMENTS,
        _REQUIRED_COMMENT_COLUMNS,
        "comment_id",
        _ACCEPTED_INSTAGRAM_PLATFORM | _ACCEPTED_SENTIMENTS,
        parent=STG_MEDIA,
    ),
    **build_model_tests(
        STG_TIKTOK_COMMENTS,
        _REQUIRED_COMMENT_COLUMNS,
        "comment_id",
        _ACCEPTED_TIKTOK_PLATFORM | _ACCEPTED_SENTIMENTS,
        parent=STG_POSTS,
    ),
    ("all", "confidence_out_of_range", "all"): Check(
        "rows", _INVALID_CONFIDENCE_PROBES
    ),
    ("all", "negative_metrics", "all"): Check("rows", _NEGATIVE_COUNT_PROBES),
}

HARMONISED_TESTS: Tests = {
    **build_model_tests(INT_INSTAGRAM, _REQUIRED_CONTENT_COLUMNS, "content_id"),
    **build_model_tests(INT_TIKTOK, _REQUIRED_CONTENT_COLUMNS, "content_id"),
    **build_model_tests(
        INT_CONTENT,
        (*_REQUIRED_CONTENT_COLUMNS, "engagement_total"),
        accepted=_ACCEPTED_PLATFORMS,
    ),
    **build_model_tests(
        INT_COMMENTS,
        _REQUIRED_COMMENT_COLUMNS,
        "comment_id",
        _ACCEPTED_PLATFORMS | _ACCEPTED_SENTIMENTS,
    ),
}

# Dashboards look rows up by id alone, so in the marts an id must be unique across platforms.
MART_TESTS: Tests = {
    **build_model_tests(
        MART_CONTENT,
        (*_REQUIRED_CONTENT_COLUMNS, "publish_date", "weekday", "engagement_total"),
        "content_id",
        _ACCEPTED_PLATFORMS,
    ),
    **build_model_tests(
        MART_COMMENTS,
        _REQUIRED_COMMENT_COLUMNS,
        "comment_id",
        _ACCEPTED_PLATFORMS | _ACCEPTED_SENTIMENTS,
    ),
    **build_model_tests(
        MART_COMBINED,
        (
            *_KEY_COLUMNS,
            "account_name",
            "content_format",
            "total_comments_with_sentiment",
        ),
        "content_id",
        _ACCEPTED_PLATFORMS,
    ),
}

TESTS_BY_LAYER = {
    "staging": STAGING_TESTS,
    "intermediate": HARMONISED_TESTS,
    "marts": MART_TESTS,
}


def run_tests(
    spark: SparkSession, models: Models, layers: Iterable[str] = TESTS_BY_LAYER
) -> DataFrame:
    """Count the `failures` of each test in the given layers. A failing test never blocks the others."""
    checks = {
        (layer, *test_key): replace(
            check, probes=tuple(map(_rewrite_for_shared_scan, check.probes))
        )
        for layer in layers
        for test_key, check in TESTS_BY_LAYER[layer].items()
    }
    table_names = set().union(*(check.tables for check in checks.values()))
    tables = {name: MODEL_ACCESSORS[name](models) for name in table_names}
    return count_failures(
        spark,
        tables,
        checks,
        "layer string, model string, test string, column_name string",
    )


def run_quality_gate(spark: SparkSession, models: Models) -> DataFrame:
    """Run all tests, adding a per-test `passed` flag and the overall `reports_allowed` flag to each row."""
    results = run_tests(spark, models).withColumn("passed", F.col("failures") == 0)
    return with_overall_status(results, "reports_allowed", F.col("passed"))


def _rewrite_for_shared_scan(probe: Probe) -> Probe:
    if platform := _PLATFORM_BY_COMMENT_MODEL.get(probe.table):
        return replace(
            probe,
            table=MART_COMMENTS,
            where=f"platform = '{platform}' AND ({probe.where})",
        )
    return probe
