"""Tests for the physical plan properties that determine performance at scale."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from feedmart.catalog import get_all_queries
from feedmart.models.layers import open_models
from feedmart.plans.queries import build_marts
from feedmart.quality import violations
from feedmart.quality.data_tests import run_quality_gate
from tests.builders import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


def get_query_plan(df, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@pytest.fixture(scope="module")
def built(spark, data_dir, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("built"))
    build_marts(spark, str(data_dir / "sf0.001"), folder)
    return folder


def test_partial_deduplication_runs_before_shuffle(spark, sample_folder):
    plan = get_query_plan(open_models(spark, sample_folder).comment_sentiment)
    assert re.search(
        r"Exchange hashpartitioning\(comment_id.*\n.*WindowGroupLimit .*Partial", plan
    )


def test_content_mart_shuffles_each_source_once(spark, sample_folder):
    assert (
        get_query_plan(open_models(spark, sample_folder).content_performance).count(
            "Exchange"
        )
        == 3
    )


@pytest.mark.parametrize(
    "name", ["check_marts", "label_review_sample", "restated_answers"]
)
def test_reused_mart_is_not_recomputed(spark, awkward_folder, name):
    assert "predicted_sentiment" not in get_query_plan(
        get_all_queries()[name](spark, awkward_folder), "formatted"
    )


def test_all_data_tests_share_one_scan_per_model(spark, built):
    # Eight distinct models, of which two are views over two and three stored tables.
    plan = get_query_plan(run_quality_gate(spark, open_models(spark, built)))
    assert plan.count("FileScan") == 11
    assert plan.count("value, comment_id") == 1


def test_audit_scans_each_raw_table_once(spark, sample_folder):
    assert (
        get_query_plan(
            get_all_queries()["raw_audit_report"](spark, sample_folder)
        ).count("FileScan")
        == 5
    )


@pytest.mark.parametrize(
    "name",
    [
        "cross_posted_videos",
        "early_reach",
        "content_benchmarks",
        "monthly_account_trend",
    ],
)
def test_time_and_rank_lookups_avoid_cross_joins_single_partitions_and_udfs(
    spark, awkward_folder, name
):
    plan = get_query_plan(get_all_queries()[name](spark, awkward_folder))
    assert not re.search("CartesianProduct|NestedLoopJoin|SinglePartition|Python", plan)


def test_shared_ids_partition_count_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(violations, "IDS_PER_TASK", 10)
    expected_partitions = 5 * spark.sparkContext.defaultParallelism
    unique_ids_df = spark.range(10 * expected_partitions - 4).select(
        F.col("id").cast("string"), F.lit("instagram").alias("platform")
    )
    duplicate_ids_df = spark.createDataFrame(
        [("7", "tiktok")] * 3, unique_ids_df.columns
    )
    content_df = spark.createDataFrame([("8", "tiktok")], ["content_id", "platform"])
    shared_ids_df = violations.shared_ids(
        content_df,
        unique_ids_df.union(duplicate_ids_df).withColumnRenamed("id", "comment_id"),
    )
    assert collect_sorted_rows(shared_ids_df) == [("comment_id", "7", 2)]
    assert shared_ids_df.rdd.getNumPartitions() == expected_partitions
