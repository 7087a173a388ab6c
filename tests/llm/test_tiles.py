"""Tests for which pairs are compared when all nodes fall into a single LSH bucket."""

from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql import DataFrame

from feedmart.llm.minhash import SimilarityConfig
from feedmart.llm.tiles import Buckets

ONE_BAND = SimilarityConfig(tolerance=0.5, band_values=1)


def make_single_bucket(spark, n_nodes: int) -> Buckets:
    nodes_df = spark.range(n_nodes).selectExpr(
        "id AS node", "10L AS n_shingles", "X'0102' AS signature"
    )
    return Buckets.of(nodes_df, ONE_BAND, nodes_per_slice=10)


def make_connected_component(spark, n_nodes: int) -> DataFrame:
    return spark.range(1, n_nodes).selectExpr("id AS node", "0L AS component")


def count_compared_pairs(tiles_df: DataFrame) -> Counter:
    rows_by_tile = defaultdict(list)
    for row in tiles_df.orderBy("node").collect():
        rows_by_tile[row.low, row.high].append(row)
    pairs = (
        pair
        for tile_rows in rows_by_tile.values()
        for pair in combinations(tile_rows, 2)
    )
    return Counter(
        (a.node, b.node) for a, b in pairs if a.low == a.high or a.slice != b.slice
    )


def test_all_tiles_compare_each_pair_exactly_once(spark):
    assert count_compared_pairs(make_single_bucket(spark, 100).all_tiles()) == Counter(
        combinations(range(100), 2)
    )


def test_cluster_connected_by_spanning_tiles_scales_linearly(spark):
    buckets = make_single_bucket(spark, 50_000)
    assert buckets.spanning_tiles().count() <= 4 * 50_000
    assert buckets.remaining_tiles(make_connected_component(spark, 50_000)) is None


def test_remaining_tiles_compare_exactly_the_cross_component_pairs(spark):
    tiles_df = make_single_bucket(spark, 100).remaining_tiles(
        make_connected_component(spark, 75)
    )
    assert count_compared_pairs(tiles_df) == Counter(
        pair for pair in combinations(range(100), 2) if pair[1] >= 75
    )
