"""Tests for phrase search and contamination detection against a brute-force sliding window."""

import random
import re
from collections import defaultdict
from hashlib import sha256
from itertools import combinations

from feedmart.llm.decontamination import drop_contaminated, measure_contamination
from feedmart.llm.phrase_index import build_index, search_phrases
from feedmart.llm.queries import benchmark_overlap, read_table
from feedmart.operators.frames import create_local_df
from tests.llm import corpora
from tests.llm.corpora import collect_sorted_by_id, numbered, make_unique_text


def terms(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(
    texts: list, items: list, window_size: int
) -> list[tuple[int, int, list[str]]]:
    """Return the word count, contaminated word count and matching benchmark item IDs for each text."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = terms(text)
        for start in range(max(len(words) - window_size + 1, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + window_size])].add(
                str(item_id)
            )
    results = []
    for words in map(terms, texts):
        hit_positions, matched_ids = set(), set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if ids := item_ids_by_ngram.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ids
        results.append((len(words), len(hit_positions), sorted(matched_ids)))
    return results


def benchmark(spark, items):
    return create_local_df(spark, items, "item_id long, text string")


def test_contamination_matches_brute_force_across_segments(
    spark, settings, many_partitions
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 13})
    rng = random.Random(0)

    def make_random_text(word_limit: int) -> str:
        return "".join(
            rng.choices(
                ["a ", "A,", "b_", "É\n", "é ", "c9-"], k=rng.randrange(word_limit)
            )
        )

    texts = [None, "", "?!", *(make_random_text(40) for _ in range(200))]
    items = [
        (100, None),
        (101, "..."),
        (102, "é É c9"),
        *((item_id, make_random_text(12) + "b a é b") for item_id in range(15)),
    ]
    index = build_index(numbered(spark, texts), segment_bytes=300)
    rows = collect_sorted_by_id(
        measure_contamination(index, benchmark(spark, items * 2), window_words=5)
    )
    assert [
        (row.n_words, row.n_hit, row.item_ids) for row in rows
    ] == brute_force_contamination(texts, items, 5)
    assert {row.contaminated for row in rows} == {True, False}


def test_query_matches_brute_force_on_sample_data(spark, sample_folder):
    texts = [
        row.text
        for row in collect_sorted_by_id(read_table(spark, sample_folder, "documents"))
    ]
    expected = [
        (
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for n_words, n_hit, item_ids in brute_force_contamination(
            texts, read_table(spark, sample_folder, "benchmark").collect(), 10
        )
    ]
    assert [
        row[1:6]
        for row in collect_sorted_by_id(benchmark_overlap(spark, sample_folder))
    ] == expected


def test_proximity_search_matches_ordered_terms_within_slop(spark):
    rng = random.Random(1)
    phrase = ["a", "b", "a", "c"]
    texts = [rng.choices("abcd", k=rng.randrange(10)) for _ in range(600)]
    phrases_df = create_local_df(
        spark, [("wanted", phrase)], "label string, terms array<string>"
    )
    matches = search_phrases(
        build_index(numbered(spark, map(" ".join, texts))), phrases_df, slop=2
    ).collect()

    def contains_phrase(words: list[str]) -> bool:
        return any(
            tuple(phrase) in combinations(words[start : start + 6], 4)
            for start in range(len(words))
        )

    assert {match.key.id for match in matches} == {
        doc_id for doc_id, words in enumerate(texts) if contains_phrase(words)
    }
    assert all(
        contains_phrase(texts[match.key.id][match.start : match.end])
        for match in matches
    )
    assert {m.key.id for m in matches if m.exact} == {
        doc_id for doc_id, words in enumerate(texts) if "abac" in "".join(words)
    }


def test_handles_nulls_duplicates_and_long_text(spark):
    item_text = make_unique_text(1, 10)
    benchmark_df = benchmark(spark, [(None, item_text)])
    rows = [
        (1, item_text),
        (1, item_text),
        (1, make_unique_text(2, 10)),
        (None, item_text.upper()),
        (None, None),
        (2, item_text.replace(" ", " inserted ", 1)),
        (3, f"{make_unique_text(3, 400_000)} {item_text}"),
    ]
    documents_df = corpora.with_clashing_columns(corpora.documents(spark, rows))
    results = measure_contamination(build_index(documents_df), benchmark_df).collect()
    assert sorted(
        (row.doc_id or 0, row.n_words, row.n_hit, row.n_near) for row in results
    ) == [
        (0, 0, 0, 0),
        (0, 10, 10, 0),
        (1, 10, 0, 0),
        (1, 10, 10, 0),
        (1, 10, 10, 0),
        (2, 11, 0, 11),
        (3, 400_010, 10, 0),
    ]
    clean_df = drop_contaminated(documents_df, benchmark_df)
    assert sorted(rows.index(row[:2]) for row in clean_df.collect()) == [2, 4, 5]
    corpora.assert_other_columns_preserved(clean_df)


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        measure_contamination(
            build_index(numbered(spark, [])), benchmark(spark, [(1, "a")])
        ).collect()
        == []
    )
    result_df = measure_contamination(
        build_index(numbered(spark, ["a b"])), benchmark(spark, [])
    )
    assert result_df.collect() == [(0, 2, 0, False, [], 0)]
