"""Detect and redact personal data (PII) using anchor expansion.

A single Aho-Corasick pass finds every anchor in a text: at signs, plus signs, digits, URL schemes and
keywords such as "IBAN" or "Street". The parsers in `identifiers` run only at anchors, so plain prose
costs one automaton step per character regardless of the number of PII kinds. No shuffle is required.
"""

from collections import defaultdict
from functools import partial

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.llm.batches import make_text_batch_udf
from feedmart.llm.expressions import redact
from feedmart.llm.frames import sanitize_text, unique_column_name
from feedmart.llm.identifiers import BASE_PARSERS, EXTENDED_PARSERS

PARSERS = BASE_PARSERS + EXTENDED_PARSERS
BASE_KINDS = tuple(parser.kind for parser in BASE_PARSERS)
KINDS = tuple(dict.fromkeys(parser.kind for parser in PARSERS))

_SPANS_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "end": pa.int32(), "kind": pa.string()})
)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Add `spans`, an array of PII matches with `start`, `end` (half-open code point offsets) and `kind`.

    Spans are sorted in `KINDS` order, then by start. For the four `BASE_KINDS`, matches are leftmost
    and do not overlap within a kind; a candidate that fails validation is discarded entirely. A span
    of an extended kind is included only if it covers characters that earlier spans do not.

    Null or empty texts have no spans, and long texts are not truncated. Only `text` is read, so
    duplicate rows get identical results. Empty input returns no rows.
    """
    return documents.withColumn("spans", _pii_spans_column())


def redact_personal_data(documents: DataFrame) -> DataFrame:
    """Replace each span detected by `find_personal_data` with `[KIND]`. Null text stays null."""
    spans_col = unique_column_name(documents, "spans")
    redacted = F.when(
        F.col("text").isNotNull(), redact(sanitize_text(), F.col(spans_col))
    )
    return (
        documents.withColumn(spans_col, _pii_spans_column())
        .withColumn("text", redacted)
        .drop(spans_col)
    )


def _pii_spans_column() -> Column:
    return make_text_batch_udf(
        partial(_scan_texts, anchors=_build_anchor_automaton()), _SPANS_TYPE
    )(sanitize_text())


def _build_anchor_automaton() -> ahocorasick.Automaton:
    """Build an automaton that maps each anchor to its length and the indices of the parsers it triggers."""
    parsers_by_anchor = defaultdict(list)
    for parser_idx, parser in enumerate(PARSERS):
        for anchor in parser.anchors:
            parsers_by_anchor[anchor].append(parser_idx)
    automaton = ahocorasick.Automaton()
    for anchor, parser_indices in parsers_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), parser_indices))
    automaton.make_automaton()
    return automaton


def _scan_texts(texts: pa.Array, anchors: ahocorasick.Automaton) -> pa.Array:
    # ASCII-only lowercasing preserves character offsets.
    text_pairs = zip(texts.to_pylist(), pc.ascii_lower(texts).to_pylist())
    return pa.array(
        (
            _drop_redundant_spans(_scan(text, lowered, anchors), len(text))
            for text, lowered in text_pairs
        ),
        _SPANS_TYPE,
    )


def _scan(
    text: str, lowered: str, anchors: ahocorasick.Automaton
) -> list[tuple[int, int, str]]:
    spans, cursors = [], [0] * len(PARSERS)
    for last_char_idx, (anchor_length, parser_indices) in anchors.iter(lowered):
        anchor_start = last_char_idx + 1 - anchor_length
        for parser_idx in parser_indices:
            parser = PARSERS[parser_idx]
            if anchor_start >= cursors[parser_idx] and (
                bounds := parser.expand(text, anchor_start, cursors[parser_idx])
            ):
                start, cursors[parser_idx] = bounds
                if parser.is_valid(text[start : cursors[parser_idx]]):
                    spans.append((*bounds, parser.kind))
    return sorted(spans, key=lambda span: (KINDS.index(span[2]), span[0]))


def _drop_redundant_spans(
    spans: list[tuple[int, int, str]], text_length: int
) -> list[tuple[int, int, str]]:
    """Drop spans that are fully covered by earlier spans. Spans of `BASE_KINDS` are always kept."""
    retained_spans = []
    covered = bytearray(text_length)
    for start, end, kind in spans:
        if kind in BASE_KINDS or covered.find(0, start, end) >= 0:
            retained_spans.append((start, end, kind))
            covered[start:end] = b"\1" * (end - start)
    return retained_spans
