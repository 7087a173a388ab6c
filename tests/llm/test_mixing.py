"""Tests for source targets against iterative budget redistribution, and for sampling guarantees."""

import random
from collections import Counter, defaultdict
from itertools import cycle
from math import ceil, floor

import pytest

from feedmart.llm.mixing import (
    sample_copy_counts,
    explode_copies,
    compute_source_targets,
    word_count,
)
from feedmart.llm.queries import mix_targets, read_table, source_mix
from feedmart.operators.frames import create_local_df
from tests.llm import corpora
from tests.llm.corpora import collect_sorted_by_id, spaced_words


def compute_expected_targets(sizes: dict) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((5, 2, 1))
        )
    )
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        scale = (1.5 * sum(sizes.values()) - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        newly_capped = {
            source: 2 * sizes[source]
            for source, weight in uncapped_weights.items()
            if scale * weight > 2 * sizes[source]
        }
        if not newly_capped:
            return capped_targets | {
                source: scale * weight for source, weight in uncapped_weights.items()
            }
        capped_targets |= newly_capped


def make_doc_sizes_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, source string, size long")


def assert_mix_matches_targets(rows: list, sources: list) -> None:
    rows_by_source = defaultdict(list)
    for row, source in zip(rows, sources, strict=True):
        rows_by_source[source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        source_rows, rate = rows_by_source[source], target / (sizes[source] or 1)
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert {row.copies for row in source_rows} <= {floor(rate), ceil(rate)}
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 1
        assert abs(sum(row.copies * row.size for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def test_skewed_sources_meet_targets_regardless_of_partitioning(
    spark, settings, many_partitions
):
    rng = random.Random(0)
    sources = rng.choices(
        ["hot", "b", "B", "é", "😀", "\uffff", "", None],
        [40, 1, 9, 3, 20, 2, 5, 8],
        k=3000,
    )
    rows = [
        *(
            (doc_id, source, rng.randrange(500))
            for doc_id, source in enumerate(sources)
        ),
        (3000, "wordless", 0),
    ]
    documents_df = make_doc_sizes_df(spark, rows)
    sampled_df = sample_copy_counts(documents_df, mix_targets)
    sampled_rows = collect_sorted_by_id(sampled_df)
    assert_mix_matches_targets(sampled_rows, [row[1] for row in rows])
    assert not corpora.uses_python_udf(sampled_df)

    settings({"spark.sql.shuffle.partitions": 3})
    assert (
        collect_sorted_by_id(
            sample_copy_counts(documents_df.repartition(5), mix_targets)
        )
        == sampled_rows
    )


def test_query_meets_targets_on_sample_data(spark, sample_folder):
    documents = collect_sorted_by_id(read_table(spark, sample_folder, "documents"))
    rows = collect_sorted_by_id(source_mix(spark, sample_folder))
    assert [row.size for row in rows] == [
        len(spaced_words(document.text)) for document in documents
    ]
    assert all(row.taken == row.copies * row.size for row in rows)
    assert_mix_matches_targets(rows, [document.source for document in documents])


def test_sampling_offset_gives_unbiased_copy_counts(spark):
    documents_df = make_doc_sizes_df(
        spark, [(doc_id, f"s{doc_id}", 10) for doc_id in range(2000)]
    )
    sampled_df = sample_copy_counts(
        documents_df, lambda sources_df: sources_df.selectExpr("*", "13D AS target")
    )
    copy_histogram = Counter(row.copies for row in sampled_df.collect())
    assert set(copy_histogram) == {1, 2} and copy_histogram[2] / 2000 == pytest.approx(
        0.3, abs=0.04
    )


def test_large_budget_caps_weighted_sources_and_skips_zero_or_null_weights(spark):
    rows = [("a", 10, 1.0), ("b", 30, 0.5), ("c", 50, 0.0), ("d", 10, None)]
    sources_df = create_local_df(
        spark, rows, "source string, source_size long, weight double"
    )
    assert [
        row.target
        for row in collect_sorted_by_id(compute_source_targets(sources_df, 5, 2))
    ] == [20, 60, 0, 0]


def test_emits_one_row_per_copy_with_nulls_and_duplicates(spark):
    texts_df = corpora.documents(
        spark, [(None, "a " * 400_000)] * 4 + [(1, None), (1, " ")]
    )
    null_source_df = texts_df.selectExpr("*", "string(null) AS source")
    documents_df = corpora.with_clashing_columns(
        null_source_df.withColumn("size", word_count())
    )
    mixed_df = explode_copies(
        sample_copy_counts(documents_df.drop("text"), mix_targets)
    ).cache()
    row_counts = Counter((row.size, row.copy) for row in mixed_df.collect())
    assert row_counts == {(400_000, 1): 4, (400_000, 2): 2, (0, 1): 2, (0, 2): 1}
    corpora.assert_other_columns_preserved(mixed_df, ["copies", "target"])


def test_empty_input_returns_no_rows(spark):
    assert sample_copy_counts(make_doc_sizes_df(spark, []), mix_targets).collect() == []
