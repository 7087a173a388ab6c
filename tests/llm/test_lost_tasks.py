"""Tests that operators assigning row or segment IDs are deterministic under task retries."""

import pytest

from feedmart.llm import frames
from feedmart.llm.queries import (
    benchmark_overlap,
    repeated_passages,
    similar_documents,
    source_mix,
)
from tests.llm.corpora import collect_sorted_by_id
from tests.test_retries import fail_first_attempt


@pytest.mark.parametrize(
    "query", [benchmark_overlap, repeated_passages, similar_documents, source_mix]
)
def test_results_do_not_depend_on_retries(spark, data_dir, monkeypatch, query):
    folder = str(data_dir / "sf0.001")
    original_distill = frames.distill
    expected = collect_sorted_by_id(query(spark, folder))
    monkeypatch.setattr(
        frames,
        "distill",
        lambda session, compute: original_distill(
            session, lambda: fail_first_attempt(compute())
        ),
    )
    assert collect_sorted_by_id(query(spark, folder)) == expected
