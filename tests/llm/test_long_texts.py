"""Stress tests on very long texts with dense matches. The email address and password are synthetic."""

from feedmart.llm.decontamination import measure_contamination
from feedmart.llm.personal_data import redact_personal_data
from feedmart.llm.phrase_index import build_index
from feedmart.llm.secret_scan import redact_secrets
from feedmart.llm.substrings import remove_repeated_passages
from feedmart.operators.frames import create_local_df
from tests.llm.corpora import collect_sorted_by_id, numbered


def test_redacts_many_emails_in_one_text(spark):
    filler = "é😀\n" * 1000
    redacted_df = redact_personal_data(
        numbered(spark, [filler + "😀 ann@example.org " * 50_000 + filler])
    )
    assert redacted_df.first().text == filler + "😀 [EMAIL] " * 50_000 + filler


def test_redacts_many_passwords_and_preserves_long_repetitive_token(spark):
    rows = collect_sorted_by_id(
        redact_secrets(
            numbered(spark, ["password=hunter22 " * 50_000, "aB3" * 100_000])
        )
    )
    assert [row.text for row in rows] == ["[ASSIGN] " * 50_000, "aB3" * 100_000]


def test_deduplication_and_contamination_handle_single_repeated_word(spark):
    repetitive_df = numbered(spark, ["again " * 200_000])
    assert remove_repeated_passages(repetitive_df).select(
        "n_removed", "kept_text"
    ).first() == (199_999, "again ")
    benchmark_df = create_local_df(
        spark, [(1, "again " * 12)], "item_id long, text string"
    )
    assert (
        measure_contamination(build_index(repetitive_df), benchmark_df).first().n_hit
        == 200_000
    )
