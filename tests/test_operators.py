"""Check the generic operators against brute-force results, using skewed data with one hot key."""

import math
import statistics
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedmart.operators import running
from feedmart.operators.bootstrap import bootstrap_mean
from feedmart.operators.checks import Check, Probe, count_failures
from feedmart.operators.components import connected_components
from feedmart.operators.distribution import value_distribution, median, percentile
from feedmart.operators.frames import create_local_df
from feedmart.operators.joins import join_null_safe, prefilter_by_keys, salted_join
from tests.builders import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")

_random = Random(5)
SKEWED_ROWS = [
    (
        n,
        _random.choice(["hot"] * 12 + ["a", "b", None]),
        _random.choice([None, 0, 0, _random.randrange(-50, 50)]),
    )
    for n in range(900)
] + [(900, "single", 7), (901, "unknown", None)]


@pytest.fixture
def skewed(spark):
    return create_local_df(spark, SKEWED_ROWS, "id long, team string, value long")


def group_values_by_team() -> dict:
    values_by_team = defaultdict(list)
    for _, team, value in SKEWED_ROWS:
        if value is not None:
            values_by_team[team].append(value)
    return values_by_team


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_null_safe_join(spark, skewed, how):
    lookup_df = create_local_df(
        spark,
        [("hot", 1), ("hot", 2), (None, 3), ("a", 4), ("absent", 5)],
        "team string, tag int",
    )
    joined_df = salted_join(skewed, lookup_df, ["team"], ["id"], how, rows_per_salt=20)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        join_null_safe(skewed, lookup_df, ["team"], how)
    )
    assert (None, 3) in collect_sorted_rows(joined_df, "team", "tag")


def test_salted_join_spreads_hot_key_across_partitions(skewed):
    lookup_df = skewed.groupBy("team").count()
    joined_df = salted_join(skewed, lookup_df, ["team"], ["id"], rows_per_salt=20)
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < len(SKEWED_ROWS) / 3


@pytest.mark.parametrize(("max_broadcast", "most_rows"), [(499, 10_000), (500, 500)])
def test_prefilter_keeps_all_matches_regardless_of_broadcast_threshold(
    spark, max_broadcast, most_rows
):
    keys_df = spark.range(0, 10_000, 20).select(F.col("id").cast("int"))
    retained_ids = {
        row.id
        for row in prefilter_by_keys(
            spark.range(10_000), keys_df, ["id"], max_broadcast
        ).collect()
    }
    assert retained_ids >= set(range(0, 10_000, 20))
    assert len(retained_ids) <= most_rows


def test_running_aggregates_span_range_partitions(skewed):
    agg_funcs = (
        running.sum_before,
        running.sum_after,
        running.sum_overall,
        running.max_before,
        running.min_after,
    )
    result_df = running.with_running_aggregates(
        skewed, ["team"], ["id"], **{func.__name__: func("value") for func in agg_funcs}
    )
    expected = []
    for row_id, team, value in SKEWED_ROWS:
        non_null_rows = [
            (n, v) for n, t, v in SKEWED_ROWS if t == team and v is not None
        ]
        preceding = [v for n, v in non_null_rows if n < row_id]
        following = [v for n, v in non_null_rows if n > row_id]
        group_total = sum(v for _, v in non_null_rows) if non_null_rows else None
        extremes = max(preceding, default=None), min(following, default=None)
        expected.append(
            (
                row_id,
                team,
                value,
                sum(preceding),
                sum(following),
                group_total,
                *extremes,
            )
        )
    assert collect_sorted_rows(result_df) == expected


def test_running_aggregates_spread_hot_key_across_partitions(skewed):
    result_df = running.with_running_aggregates(
        skewed, ["team"], ["id"], total=running.sum_before("value")
    )
    rows = collect_sorted_rows(
        result_df.withColumn("task", F.spark_partition_id()), "team", "task", "total"
    )
    assert len({partition_id for team, partition_id, _ in rows if team == "hot"}) >= 3


def test_quantiles_are_exact(skewed):
    quantiles_df = (
        value_distribution(skewed, ["team"], "value")
        .groupBy("team")
        .agg(median("value"), percentile("value", 99))
    )
    assert {
        team: quantiles for team, *quantiles in collect_sorted_rows(quantiles_df)
    } == {
        team: [
            statistics.median(values),
            sorted(values)[math.ceil(99 * len(values) / 100) - 1],
        ]
        for team, values in group_values_by_team().items()
    }


def test_connected_components_handles_chain_star_and_cycle(spark):
    chain = Random(1).sample(range(100, 228), 128)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 560)),
        (1, 2),
        (2, 3),
        (3, 1),
        (7, 7),
    ]
    components_df = connected_components(
        create_local_df(spark, edges, "a int, b int"), "a", "b"
    )
    expected = (
        {2: 1, 3: 1}
        | dict.fromkeys(range(101, 228), 100)
        | dict.fromkeys([*range(501, 560), 999], 500)
    )
    assert collect_sorted_rows(components_df) == sorted(expected.items())


@pytest.mark.parametrize("chunk_rows", [2000, 60, 1])
def test_bootstrap_intervals_match_naive_resampling_and_are_deterministic(
    skewed, chunk_rows
):
    def compute_intervals(df):
        non_null_df = df.dropna(subset="value")
        return collect_sorted_rows(
            bootstrap_mean(
                non_null_df, ["team"], "value", ["id"], 30, chunk_rows=chunk_rows
            )
        )

    intervals = compute_intervals(skewed)
    for team, size, mean, low, high in intervals:
        values = group_values_by_team()[team]
        assert (size, mean) == (len(values), pytest.approx(statistics.mean(values)))
        if size < 30:
            assert (low, high) == (None, None)
            continue
        means = np.random.default_rng(0).choice(values, (20_000, size)).mean(axis=1)
        assert np.quantile(means, 0.005) <= low <= np.quantile(means, 0.06)
        assert np.quantile(means, 0.94) <= high <= np.quantile(means, 0.995)
    assert compute_intervals(skewed.repartition(3)) == intervals


def test_checks_count_rows_distinct_values_duplicates_and_orphans(spark):
    tables = {
        "child": create_local_df(
            spark, zip(["a", "a", "b", "b", "b", "c", None]), "id string"
        ),
        "parent": create_local_df(spark, zip(["a", "a", "z"]), "id string"),
    }
    id_probe = Probe("child", "id IS NOT NULL", "id")
    checks = {
        ("distinct",): Check("values", (id_probe,)),
        ("never",): Check("rows", (Probe("parent", "id IS NULL"),)),
        ("not a, or c",): Check(
            "rows", (Probe("child", "id != 'a'"), Probe("child", "id = 'c'"))
        ),
        ("repeated a",): Check("repeated_values", (Probe("child", "id = 'a'", "id"),)),
        ("nulls",): Check("rows", (Probe("child", "id IS NULL"),)),
        ("orphans",): Check(
            "rows", (id_probe, Probe("parent", "true", "id", excuses=True))
        ),
        ("repeated",): Check("repeated_values", (id_probe,)),
    }
    failures = dict(
        collect_sorted_rows(count_failures(spark, tables, checks, "name string"))
    )
    assert (failures.pop("not a, or c"), failures.pop("repeated a")) == (5, 1)
    assert failures == {
        "distinct": 3,
        "never": 0,
        "nulls": 1,
        "orphans": 4,
        "repeated": 2,
    }
