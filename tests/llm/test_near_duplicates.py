"""Tests for the similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from feedmart.llm.minhash import (
    SimilarityConfig,
    prune_candidate_pairs,
    hash_shingles,
    compute_signatures,
)
from feedmart.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from feedmart.llm.queries import read_table, similar_documents
from tests.llm import corpora
from tests.llm.corpora import (
    collect_sorted_by_id,
    numbered,
    make_unique_text,
    spaced_words,
)


def brute_force_clusters(texts: list[str | None]) -> list[tuple[int, int]]:
    """Return the cluster ID and number of direct near-duplicates for each text."""
    tokenized_texts = [spaced_words((text or "").lower()) for text in texts]
    shingles = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for words in tokenized_texts
    ]
    cluster_ids, link_counts = list(range(len(texts))), [0] * len(texts)
    for a, b in combinations(range(len(texts)), 2):
        if (overlap := len(shingles[a] & shingles[b])) and 5 * overlap >= 4 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return list(zip(cluster_ids, link_counts))


def make_near_duplicate_texts() -> list[str | None]:
    """Generate a large borderline cluster, an edit chain, duplicates, and pairs at and just below the similarity threshold."""
    rng = random.Random(0)

    def replace_random_words(text: str, n_edits: int) -> str:
        words = text.split()
        for position in rng.sample(range(len(words)), n_edits):
            words[position] = f"new{rng.randrange(10**6)}"
        return " ".join(words)

    variants = [
        replace_random_words(make_unique_text(1, 120), rng.randrange(4))
        for _ in range(120)
    ]
    edit_chain = [make_unique_text(2, 60)]
    for _ in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], 1))
    boundary_texts = [
        make_unique_text(3, 44),
        make_unique_text(3, 54),
        make_unique_text(4, 43),
        make_unique_text(4, 53),
    ]
    short_texts = [
        "Two words",
        "two\nWORDS",
        "two",
        "two words more",
        None,
        None,
        "",
        " ",
    ]
    texts = [
        *variants,
        *edit_chain,
        *boundary_texts,
        *short_texts,
        *(make_unique_text(seed, 50) for seed in range(10, 30)),
    ]
    rng.shuffle(texts)
    return texts


def test_clusters_and_link_counts_match_brute_force_with_sliced_buckets(
    spark, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 100})
    texts = make_near_duplicate_texts()
    rows = collect_sorted_by_id(
        cluster_near_duplicates(numbered(spark, texts), nodes_per_slice=16)
    )
    assert [(row.class_id, row.n_links) for row in rows] == brute_force_clusters(texts)
    assert all(row.is_first == (row.doc_id == row.class_id) for row in rows)


@pytest.mark.parametrize("nodes_per_slice", [2, 16])
def test_deduplication_keeps_first_row_per_cluster_with_sliced_buckets(
    spark, nodes_per_slice
):
    texts = make_near_duplicate_texts()
    deduplicated_df = drop_near_duplicates(
        numbered(spark, texts), nodes_per_slice=nodes_per_slice
    )
    assert [row.doc_id for row in collect_sorted_by_id(deduplicated_df)] == sorted(
        {cluster_id for cluster_id, _ in brute_force_clusters(texts)}
    )


def test_query_matches_brute_force_on_sample_data(spark, sample_folder):
    texts = [
        row.text
        for row in collect_sorted_by_id(read_table(spark, sample_folder, "documents"))
    ]
    assert [
        row[1:] for row in collect_sorted_by_id(similar_documents(spark, sample_folder))
    ] == brute_force_clusters(texts)


def test_posterior_matches_numerical_integration():
    grid = np.linspace(0, 1, 200_001)
    likelihood = grid**22 * (1 - grid) ** 10
    assert SimilarityConfig().posterior(22, 32) == pytest.approx(
        likelihood[grid >= 0.8].sum() / likelihood.sum(), rel=1e-3
    )


@pytest.mark.parametrize("shared_words, survivors", [(84, 500), (34, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    shared_words, survivors
):
    config = SimilarityConfig()
    texts = pa.array(
        [
            make_unique_text(seed, n_words)
            for seed in range(500)
            for n_words in (104, shared_words)
        ]
    )
    signatures = compute_signatures(
        *hash_shingles(texts, config.shingle_words), config.signature_values
    )
    left, _ = prune_candidate_pairs(
        signatures, np.arange(0, 1000, 2), np.arange(1, 1000, 2), config.pruning_steps()
    )
    assert len(left) == survivors


def test_keeps_one_row_per_cluster_with_nulls_duplicates_and_long_texts(spark):
    long_text = make_unique_text(9, 300_000)
    rows = [
        (5, make_unique_text(1, 50)),
        (5, make_unique_text(1, 50)),
        (None, make_unique_text(1, 51)),
        (5, make_unique_text(2, 50)),
        (None, make_unique_text(3, 50)),
        (6, None),
        (7, ""),
        (8, long_text),
        (9, f"{long_text} ending"),
        (10, f"{long_text} {make_unique_text(8, 100_000)}"),
    ]
    deduplicated_df = drop_near_duplicates(
        corpora.with_clashing_columns(corpora.documents(spark, rows))
    ).cache()
    assert sorted(rows.index(row[:2]) for row in deduplicated_df.collect()) == [
        0,
        3,
        4,
        5,
        6,
        7,
        9,
    ]
    corpora.assert_other_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(numbered(spark, [])).collect() == []
