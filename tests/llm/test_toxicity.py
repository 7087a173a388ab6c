"""Tests for fuzzy matching, context classification and toxicity model accuracy on held-out labels.

The insults and misspellings are synthetic test data.
"""

from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedmart.llm.abuse import AbuseDetector, Lexicon
from feedmart.llm.fuzzy import FuzzyTrie
from feedmart.llm.queries import read_table, toxicity_scores
from feedmart.llm.toxicity import SEED_TERMS, fit_toxicity, score_toxicity
from feedmart.operators.frames import create_local_df
from tests.llm import corpora
from tests.llm.corpora import collect_sorted_by_id, numbered, make_unique_text


@cache
def distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    costs = [
        distance(a[1:], b) + 1,
        distance(a, b[1:]) + 1,
        distance(a[1:], b[1:]) + (a[0] != b[0]),
    ]
    if len(a) > 1 and a[:2] == b[1::-1]:
        costs.append(distance(a[2:], b[2:]) + 1)
    return min(costs)


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_toxicity(numbered(spark, []), labels(spark, []))


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("abc", min_size=1, max_size=6), st.integers(0, 2), max_size=6
    ),
    st.lists(st.text("abcd", max_size=7), max_size=10),
)
def test_fuzzy_trie_finds_nearest_term_within_edit_limit(edit_limits, words):
    trie = FuzzyTrie(edit_limits)
    for word in words:
        matches = [
            (distance(word, term), term)
            for term, limit in edit_limits.items()
            if distance(word, term) <= limit
        ]
        assert trie.nearest(word) == min(matches, default=None)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("You are such a MORON!", [(0, "directed")]),
        ("What a m0r0n", [(0, "plain")]),
        ("What a mroon, what a m*ron", [(1, "plain"), (1, "plain")]),
        ('The note read "you moron" in red', [(0, "quoted")]),
        ("> you moron\nThat is rude", [(0, "quoted")]),
        ("They called the referee a moron", [(0, "reported")]),
        ("You are not a moron", [(0, "negated")]),
        ("So they said. Moron!", [(0, "plain")]),
        ("The moon and an oxymoron", []),
    ],
)
def test_detector_reports_edit_distance_and_context(text, expected):
    hits = AbuseDetector(Lexicon({"moron": (1.0, 0.8)}, frozenset({"moon"})))(text)[
        "hits"
    ]
    assert [(hit["edits"], hit["context"]) for hit in hits] == expected


def test_untrained_model_uses_seed_terms_to_distinguish_abuse_from_quotes(
    spark, untrained
):
    texts = [
        "You stupid idiot",
        "you stpuid idi0tt",
        'The sign read "you stupid idiot"',
        "A fine day",
        "",
        None,
    ]
    assert set(untrained.lexicon.weights) == set(SEED_TERMS)
    scores = [
        row.score
        for row in collect_sorted_by_id(
            score_toxicity(numbered(spark, texts), untrained)
        )
    ]
    assert [score >= 0.5 for score in scores] == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    assert 0 < scores[3] == scores[4] == scores[5]


def test_learns_terms_from_labels_ignoring_duplicate_texts(spark):
    toxic = [
        f"{make_unique_text(seed, 30)} snarglefop {make_unique_text(-seed, 30)} snarglefop"
        for seed in range(1, 21)
    ]
    duplicates = [f"{make_unique_text(50, 40)} snarglefop teapot snarglefop"] * 20
    clean = [make_unique_text(seed, 60) for seed in range(100, 200)]
    label_rows = [(doc_id, int(doc_id < 40)) for doc_id in range(140)]
    training_df = corpora.with_clashing_columns(
        numbered(spark, [*toxic, *duplicates, *clean, None])
    )
    model = fit_toxicity(
        training_df,
        labels(spark, [*label_rows, (0, 0), (None, 1), (140, 0), (41, None), (999, 1)]),
    )
    assert set(model.lexicon.weights) - set(SEED_TERMS) == {"snarglefop"}

    unseen = [
        f"{make_unique_text(300, 40)} snargelfop and snarglfop snarglefopp",
        f"{make_unique_text(301, 40)} teapot",
    ]
    assert [
        row.score >= 0.5
        for row in collect_sorted_by_id(score_toxicity(numbered(spark, unseen), model))
    ] == [True, False]


def test_scoring_handles_edge_case_inputs_and_long_text(spark, untrained):
    rows = [(None, "fine " * 400_000 + "idiot")] * 2
    scored_df = score_toxicity(
        corpora.with_clashing_columns(corpora.documents(spark, rows)), untrained
    ).drop("text")
    assert [(row.n_words, row.hits[0].position) for row in scored_df.collect()] == [
        (400_001, 400_000)
    ] * 2
    corpora.assert_other_columns_preserved(scored_df, ["n_words", "hits", "score"])
    assert score_toxicity(numbered(spark, []), untrained).count() == 0


def test_held_out_recall_and_precision(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    held_out_df = toxicity_scores(spark, folder).filter("held_out")
    rows = held_out_df.join(read_table(spark, folder, "labels"), "doc_id").collect()
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert true_positives >= 0.85 * sum(row.toxic for row in rows)
    assert true_positives >= 0.95 * sum(row.predicted for row in rows)
