"""Tests for anchor-based PII detection against a regex search of the full text.

All names, addresses and numbers are synthetic or are published test values.
"""

import random
import re
from hashlib import sha256

from feedmart.llm.personal_data import (
    BASE_KINDS,
    find_personal_data,
    redact_personal_data,
)
from feedmart.llm.queries import personal_data_spans, read_table
from tests.llm import corpora
from tests.llm.corpora import collect_sorted_by_id, numbered


def extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def is_luhn_valid(number: str) -> bool:
    weighted_digits = "".join(
        str(int(digit) * (1 + position % 2))
        for position, digit in enumerate(reversed(number))
    )
    return sum(map(int, weighted_digits)) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19
        and is_luhn_valid(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def brute_force(text: str | None) -> list[tuple[int, int, str]]:
    return [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_base_spans_match_regex_search(spark):
    rng = random.Random(0)
    fragments = [
        *"@@...++-  ()aİ😀\n",
        "1",
        "25",
        "256",
        "007",
        "x.org",
        "1.2.3",
        "4111 1111 1111 1111",
        "+49 30 1234",
    ]
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)),
    ]
    rows = collect_sorted_by_id(find_personal_data(numbered(spark, texts)))
    actual_spans = [
        [tuple(span) for span in row.spans if span.kind in BASE_KINDS] for row in rows
    ]
    assert actual_spans == list(map(brute_force, texts))
    assert {span[2] for spans in actual_spans for span in spans} == set(BASE_KINDS)


def test_query_matches_brute_force_on_sample_data(spark, sample_folder):
    documents = collect_sorted_by_id(read_table(spark, sample_folder, "documents"))
    for row, document in zip(
        collect_sorted_by_id(personal_data_spans(spark, sample_folder)),
        documents,
        strict=True,
    ):
        spans = brute_force(document.text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in spans
        )
        counts = [sum(span[2] == kind for span in spans) for kind in RULES]
        assert row[1:-1] == (*counts, sha256(serialized_spans.encode()).hexdigest())
        assert row.spans.startswith(serialized_spans)
        for start, end in re.findall(
            r":(\d+):(\d+)", row.spans.removeprefix(serialized_spans)
        ):
            assert brute_force(
                document.text[int(start) : int(end)]
            ), "an added span is personal data when read alone"


def test_redacts_each_pii_kind_and_preserves_other_text(spark):
    expected_redactions = {
        "😀 mailto:ann@example.org, 10.0.0.1.": "😀 mailto:[EMAIL], [IP].",
        "ann [at] example (dot) org wrote": "[SPELLED_EMAIL] wrote",
        "à josé@exämple.org.": "à [INTERNATIONAL_EMAIL].",
        "ftp://ann:hunter2@intranet/": "ftp://[URL_LOGIN]@intranet/",
        "from 2001:db8::8a2e:7334.": "from [IPV6].",
        "pay 3782 822463 10005 now": "pay [GROUPED_CARD] now",
        "+1 (202) 555-0143 4111111111111111": "[GROUPED_PHONE] [GROUPED_CARD]",
        "Phone: 030/1234567 or sms:5550143000": "Phone: [LOCAL_PHONE] or sms:[PHONE_LINK]",
        "IBAN: DE89 3704 0044 0532 0130 00.": "IBAN: [IBAN].",
        "Account no. 12345678, SSN 078-05-1120": "Account no. [ACCOUNT], SSN [SSN]",
        "at 12 Old Mill Road and Lindenstraße 4a": "at [ADDRESS] and [ADDRESS]",
        "au 3, rue de la Paix o Calle Mayor 7": "au [ADDRESS] o [ADDRESS]",
        "+12345678@example.org": "[PHONE][EMAIL]",
    }
    non_pii_texts = [
        None,
        "",
        "v1.2.3.256 at 12:30:45",
        "IBAN DE00 3704 0044 0532 0130 00",
        "std::abs, 2 road trips",
        "a@b",
    ]
    rows = collect_sorted_by_id(
        redact_personal_data(numbered(spark, [*expected_redactions, *non_pii_texts]))
    )
    assert [row.text for row in rows] == [*expected_redactions.values(), *non_pii_texts]


def test_long_repeated_patterns_scan_in_linear_time(spark):
    texts = [
        pattern * 100_000 + " ann@example.org"
        for pattern in ("a", "9", "a@", "+1", "999.", "a://b:c", ":")
    ]
    rows = find_personal_data(numbered(spark, texts)).collect()
    assert all(
        row.spans == [(len(row.text) - 15, len(row.text), "email")] for row in rows
    )


def test_handles_null_ids_duplicates_and_empty_input(spark):
    duplicates_df = corpora.with_clashing_columns(
        corpora.documents(spark, [(None, "ann@example.org")] * 2)
    )
    assert [row.spans for row in find_personal_data(duplicates_df).collect()] == [
        [(0, 15, "email")]
    ] * 2
    corpora.assert_other_columns_preserved(redact_personal_data(duplicates_df))
    assert redact_personal_data(numbered(spark, [])).collect() == []
