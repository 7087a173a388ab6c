"""Tests for secret scanning against Python regexes, and for its randomness statistics on simulated tokens.

All keys, tokens and passwords are synthetic.
"""

import random
import re
from hashlib import sha256
from math import exp
from string import ascii_letters, digits

import numpy as np
from pyspark.sql import functions as F

from feedmart.llm.queries import read_table, secret_spans
from feedmart.llm.randomness import (
    ENCODINGS,
    run_randomness_tests,
    fisher_combination,
    infer_encoding,
)
from feedmart.llm.secret_scan import BASE_KINDS, find_secrets, redact_secrets
from tests.llm import corpora
from tests.llm.corpora import collect_sorted_by_id, numbered

RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def brute_force(text: str | None) -> list[tuple[int, int, str]]:
    spans = [
        (*match.span(), kind)
        for kind, (pattern, group, min_length) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[0])


def compute_log_p_values(spark, tokens: list[str]) -> list:
    log_p_values = run_randomness_tests(
        F.col("text"), infer_encoding(F.col("text"))["classes"]
    ).alias("tests")
    scored_df = numbered(spark, tokens).select("doc_id", log_p_values)
    return collect_sorted_by_id(
        scored_df.withColumn("combined", fisher_combination(F.col("tests")))
    )


def test_base_spans_match_regex_search(spark):
    rng = random.Random(0)
    fragments = [
        *"=:\"' 😀\n.x",
        *"token API_KEY apikey Secret paſſwd AKIA EXAMPLE234 0123456789ab".split(),
    ]
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(2000)),
    ]
    result_df = find_secrets(numbered(spark, texts))
    actual_spans = [
        [tuple(span) for span in row.spans if span.kind in BASE_KINDS]
        for row in collect_sorted_by_id(result_df)
    ]
    assert actual_spans == list(map(brute_force, texts))
    assert {span[2] for spans in actual_spans for span in spans} == set(BASE_KINDS)
    assert not corpora.uses_python_udf(result_df)


def test_query_matches_brute_force_on_sample_data(spark, sample_folder):
    documents = collect_sorted_by_id(read_table(spark, sample_folder, "documents"))
    for row, document in zip(
        collect_sorted_by_id(secret_spans(spark, sample_folder)), documents, strict=True
    ):
        spans = brute_force(document.text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in spans
        )
        counts = [sum(span[2] == kind for span in spans) for kind in RULES]
        assert row[1:] == (
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )


def test_random_token_rejection_rate_approximates_significance_level(spark):
    rng = random.Random(1)
    alphabets = ["".join(char_classes) for char_classes in ENCODINGS.values()]
    rows = compute_log_p_values(
        spark,
        [
            "".join(rng.choices(alphabet, k=64))
            for alphabet in alphabets
            for _ in range(250)
        ],
    )
    rejection_rates = np.mean(
        [[exp(log_p) < 0.05 for log_p in (*row.tests, row.combined)] for row in rows],
        axis=0,
    )
    assert ((0.02 < rejection_rates) & (rejection_rates < 0.07)).all()


def test_each_randomness_test_detects_its_target_pattern(spark):
    few_symbols = "aB3xY7" * 8
    skewed_classes = "1" + "".join(random.Random(0).choices(ascii_letters, k=120))
    grouped_classes = "qmzrkawpdtgxQMZRKAWPDTGX3906"
    ascending = "0123456789abcdefghijklmnopqrstuvwxyz"
    rows = compute_log_p_values(
        spark, [few_symbols, skewed_classes, grouped_classes, ascending]
    )
    assert all(exp(row.tests[test_index]) < 1e-4 for test_index, row in enumerate(rows))


def test_distinguishes_random_tokens_from_identifiers_and_paths(spark):
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(ascii_letters + digits, k=length))
        for length in (22, 32, 48)
        for _ in range(100)
    ]
    words = "account manager request handler service element factory response internal settings".split()
    identifiers = [
        "".join(word.title() for word in rng.sample(words, 4)) for _ in range(300)
    ]
    paths = ["/".join(rng.sample(words, 3)) + f"/v{version}" for version in range(300)]
    flagged = [
        bool(row.spans)
        for row in collect_sorted_by_id(
            find_secrets(numbered(spark, [*keys, *identifiers, *paths]))
        )
    ]
    assert sum(flagged[:300]) >= 294
    assert sum(flagged[300:]) <= 6


def test_redaction_handles_nulls_duplicates_and_long_text(spark):
    long_text = "password=hunter22 " + "some words " * 200_000
    rows = [
        (None, "é token=0123456789abcdef01234567 or x7Kq2mZr9LwT4bVn8YcH3sJd!")
    ] * 2 + [(1, None), (2, long_text * 2)]
    redacted_df = redact_secrets(
        corpora.with_clashing_columns(corpora.documents(spark, rows))
    )
    texts = [row.text for row in redacted_df.orderBy("doc_id").collect()]
    assert texts == ["é [ASSIGN] or [RANDOM]!"] * 2 + [
        None,
        long_text.replace("password=hunter22", "[ASSIGN]") * 2,
    ]
    corpora.assert_other_columns_preserved(redacted_df)
    assert find_secrets(numbered(spark, [])).collect() == []
