"""Tests for substring deduplication against a brute-force lookup of previously seen n-grams."""

import random
from collections import Counter
from hashlib import sha256

import pytest

from feedmart.llm.queries import read_table, repeated_passages
from feedmart.llm.substrings import find_repeated_passages, remove_repeated_passages
from tests.llm import corpora
from tests.llm.corpora import (
    collect_sorted_by_id,
    numbered,
    make_unique_text,
    random_words,
    spaced_words,
)


def brute_force_deduplicate(
    texts: list[str | None], ngram_size: int
) -> list[list[str]]:
    seen_ngrams, deduplicated = set(), []
    for words in map(spaced_words, texts):
        removed_positions = set()
        for start in range(len(words) - ngram_size + 1):
            ngram = tuple(words[start : start + ngram_size])
            if ngram in seen_ngrams:
                removed_positions.update(range(start, start + ngram_size))
            seen_ngrams.add(ngram)
        deduplicated.append(
            [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ]
        )
    return deduplicated


def make_overlapping_texts(seed: int) -> list[str | None]:
    """Generate texts from excerpts of earlier texts, periodic sequences, a shared line and random words."""
    rng = random.Random(seed)
    texts = [make_unique_text(0, 60)]
    shared_line = make_unique_text(1, 15).split()
    for _ in range(150):
        words = []
        for _ in range(rng.randrange(5)):
            source_words = spaced_words(rng.choice(texts))
            excerpt = source_words[rng.randrange(len(source_words) + 1) :][
                : rng.randrange(50)
            ]
            periodic = random_words(rng, rng.randint(1, 4), 3) * rng.randrange(15)
            words += rng.choice(
                [
                    excerpt,
                    excerpt,
                    periodic,
                    shared_line,
                    random_words(rng, rng.randrange(25), 50),
                ]
            )
        texts.append(
            "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in words)
        )
    return [*texts, None, "", " "]


@pytest.mark.parametrize("size, passages_per_block", [(20, 256), (20, 2), (7, 4)])
def test_deduplication_matches_brute_force(spark, settings, size, passages_per_block):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 17})
    texts = make_overlapping_texts(size + passages_per_block)
    rows = collect_sorted_by_id(
        remove_repeated_passages(numbered(spark, texts), size, passages_per_block)
    )
    for row, text, expected_words in zip(
        rows, texts, brute_force_deduplicate(texts, size), strict=True
    ):
        assert spaced_words(row.kept_text) == expected_words
        assert (row.n_words, row.n_words - row.n_removed) == (
            len(spaced_words(text)),
            len(expected_words),
        )


def test_each_factor_references_identical_earlier_passage(spark):
    texts = make_overlapping_texts(0)
    factors = find_repeated_passages(numbered(spark, texts)).collect()
    assert factors
    for doc_id, start, length, source_doc_id, source_start in factors:
        assert length >= 20 and (source_doc_id, source_start) < (doc_id, start)
        duplicate_words = spaced_words(texts[doc_id])[start:]
        source_words = spaced_words(texts[source_doc_id])[source_start:]
        assert duplicate_words[:length] == source_words[:length]


def test_query_matches_brute_force_on_sample_data(spark, sample_folder):
    texts = [
        row.text
        for row in collect_sorted_by_id(read_table(spark, sample_folder, "documents"))
    ]
    digests = [
        sha256(" ".join(words).encode()).hexdigest()
        for words in brute_force_deduplicate(texts, 20)
    ]
    assert [
        row.kept_sha256
        for row in collect_sorted_by_id(repeated_passages(spark, sample_folder))
    ] == digests


def test_handles_null_ids_duplicates_and_long_text(spark):
    passage = make_unique_text(1, 20)
    other_passage = make_unique_text(2, 25)
    long_text = make_unique_text(3, 400_000)
    rows = [
        (1, passage),
        (1, passage),
        (2, f"One line.\n{passage}\n\nAnother line.\n"),
        (None, passage),
        (3, f"{other_passage} left"),
        (3, f"{other_passage} right"),
        (4, f"{long_text} {passage}"),
    ]
    result_df = remove_repeated_passages(
        corpora.with_clashing_columns(corpora.documents(spark, rows))
    ).cache()
    result_rows = result_df.collect()
    removed_counts = sorted((row.doc_id or 99, row.n_removed) for row in result_rows)
    assert removed_counts == [
        (1, 0),
        (1, 0),
        (2, 20),
        (3, 0),
        (3, 25),
        (4, 20),
        (99, 20),
    ]
    kept_text_by_id = {row.doc_id: row.kept_text for row in result_rows}
    assert (
        kept_text_by_id[2] == "One line.\n\nAnother line.\n"
        and kept_text_by_id[4] == long_text
    )
    corpora.assert_other_columns_preserved(
        result_df, ["n_words", "removed_spans", "kept_text"]
    )


def test_skewed_duplicate_rows_are_spread_across_partitions(
    spark, many_partitions, settings
):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        }
    )
    duplicates_df = spark.range(0, 8_000, 1, 8).selectExpr(
        "99L AS doc_id", f"'{make_unique_text(0, 30)}' AS text", "md5(string(id))"
    )
    unique_df = numbered(
        spark, [make_unique_text(seed, 30) for seed in range(40)]
    ).selectExpr("*", "'' AS note")
    result_df = remove_repeated_passages(unique_df.union(duplicates_df))
    rows = result_df.selectExpr(
        "doc_id", "n_removed", "note", "spark_partition_id() AS task"
    ).collect()
    assert Counter(row.n_removed for row in rows) == {0: 40, 30: 8_000}
    assert max(Counter(row.task for row in rows).values()) < 2_500


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(numbered(spark, [])).collect() == []
