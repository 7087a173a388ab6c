"""Tests for the repetition quality filters against brute-force n-gram counts."""

import random
from collections import Counter

from feedmart.llm.queries import read_table, repetition_filter_results
from feedmart.llm.repetition import drop_repetitive, evaluate_repetition
from tests.llm import corpora
from tests.llm.corpora import (
    collect_sorted_by_id,
    numbered,
    make_unique_text,
    spaced_words,
)


def count_words_in_repeated_ngrams(words: list[str], ngram_size: int) -> int:
    ngrams = [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]
    counts = Counter(ngrams)
    return len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(ngram_size)
        }
    )


def assert_repetition_metrics(row, text: str | None) -> None:
    words = spaced_words(text)
    lines = [line for line in (text or "").split("\n") if spaced_words(line)]
    assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
    assert row.n_symbols == sum(character in "#*$%&|<>" for character in text or "")
    assert row.n_dup_lines == len(lines) - len(set(lines))
    assert (row.n_repeat_words, row.n_covered_words) == (
        count_words_in_repeated_ngrams(words, 8),
        count_words_in_repeated_ngrams(words, 4),
    )
    assert row.base_failed == (
        len(words) < 20
        or 100 * count_words_in_repeated_ngrams(words, 8) > 30 * len(words)
    )
    assert count_words_in_repeated_ngrams(words, row.longest_repeat + 1) == 0
    assert (
        row.longest_repeat == 0
        or count_words_in_repeated_ngrams(words, row.longest_repeat) > 0
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "b ", "b\n", "é😀|\t", "\n", "\r\n", "#\u00a0 "]
    texts = [
        None,
        "",
        " \n \n",
        *("".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(200)),
    ]
    for row, text in zip(
        collect_sorted_by_id(evaluate_repetition(numbered(spark, texts))),
        texts,
        strict=True,
    ):
        assert_repetition_metrics(row, text)


def test_query_matches_brute_force_on_sample_data(spark, sample_folder):
    documents = collect_sorted_by_id(read_table(spark, sample_folder, "documents"))
    for row, document in zip(
        collect_sorted_by_id(repetition_filter_results(spark, sample_folder)),
        documents,
        strict=True,
    ):
        assert_repetition_metrics(row, document.text)


def test_filter_thresholds_are_inclusive(spark):
    def make_text_with_repeat(repeat_words: int, total_words: int) -> str:
        return f"{make_unique_text(1, repeat_words)} {make_unique_text(2, total_words - 2 * repeat_words)} {make_unique_text(1, repeat_words)}"

    repeated_word_text = " ".join(
        word for word in make_unique_text(3, 10).split() for _ in range(6)
    )
    cases = [
        (make_unique_text(0, 19), True, False),
        (make_unique_text(0, 20), False, True),
        (make_text_with_repeat(15, 100), False, True),
        (make_text_with_repeat(15, 99), True, False),
        (make_text_with_repeat(200, 2000), False, True),
        (make_text_with_repeat(201, 2000), False, False),
        (repeated_word_text, False, False),
        (None, True, False),
    ]
    documents_df = numbered(spark, [case[0] for case in cases])
    rows = collect_sorted_by_id(evaluate_repetition(documents_df))
    assert [(row.text, row.base_failed, row.kept) for row in rows] == cases
    assert rows[2].repeat_spans == [(0, 15), (85, 100)]
    assert [
        row.doc_id for row in collect_sorted_by_id(drop_repetitive(documents_df))
    ] == [1, 2, 4]


def test_long_texts_are_evaluated_without_truncation(spark):
    texts = [
        f"{make_unique_text(1, 9)} {make_unique_text(2, 400_000)} {make_unique_text(1, 9)}",
        "a " * 300_000,
    ]
    varied_row, repetitive_row = collect_sorted_by_id(
        evaluate_repetition(numbered(spark, texts)).drop("text")
    )
    assert (varied_row.n_words, varied_row.n_repeat_words, varied_row.kept) == (
        400_018,
        18,
        True,
    )
    assert (repetitive_row.n_repeat_words, repetitive_row.longest_repeat) == (
        300_000,
        299_999,
    )


def test_handles_null_ids_duplicates_and_empty_input(spark):
    duplicates_df = corpora.documents(spark, [(None, make_unique_text(1, 30))] * 2)
    result_df = evaluate_repetition(corpora.with_clashing_columns(duplicates_df))
    assert [(row.doc_id, row.n_words, row.kept) for row in result_df.collect()] == [
        (None, 30, True)
    ] * 2
    corpora.assert_other_columns_preserved(result_df, ["n_words", "kept"])
    assert evaluate_repetition(numbered(spark, [])).count() == 0
