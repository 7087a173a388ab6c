"""Quality filters that reject highly repetitive documents.

A suffix array over a document's words makes equal passages adjacent. The deepest
longest-common-prefix (LCP) interval around a suffix gives the longest repeated passage starting at
that position. Maximal repeats are merged into spans, and thresholds limit the fraction of words
covered and the length of the longest repeat. Documents are evaluated independently, with no shuffle.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.llm.batches import make_text_batch_udf, make_struct_array
from feedmart.llm.frames import sanitize_text, with_struct_fields
from feedmart.llm.ragged import (
    count_covered_per_list,
    parent_indices_at,
    parent_indices,
    merge_overlapping_spans,
)
from feedmart.llm.suffixes import lcp_array, suffix_array
from feedmart.llm.words import (
    NON_WHITESPACE_WORD_PATTERN,
    WORD_SPANS_TYPE,
    TokenizedTexts,
    split_words,
)

SYMBOL_PATTERN = "[#*$%&|<>]"

_REPETITION_METRICS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_repeat_words": pa.int64(),
        "n_covered_words": pa.int64(),
        "longest_repeat": pa.int64(),
        "repeat_spans": WORD_SPANS_TYPE,
        "base_failed": pa.bool_(),
        "kept": pa.bool_(),
    }
)


@dataclass(frozen=True)
class RepetitionThresholds:
    """Thresholds a document must meet to pass the filter. All lengths are in words.

    The base rules require at least `min_words`, and that repeats of `long_repeat` words or more cover
    at most `max_long_percent`. In addition, repeats of `short_repeat` words or more, including runs of
    a single word, may cover at most `max_covered_percent`, and no repeat may exceed `max_repeat`.
    """

    min_words: int = 20
    long_repeat: int = 8
    max_long_percent: int = 30
    short_repeat: int = 4
    max_covered_percent: int = 50
    max_repeat: int = 200


def evaluate_repetition(
    documents: DataFrame, limits: RepetitionThresholds = RepetitionThresholds()
) -> DataFrame:
    """Add repetition metrics and filter flags to every row of `documents`.

    Words are split on ASCII whitespace and compared without normalization. A repeat is a word
    sequence that occurs at least twice in the text; occurrences may overlap, and the first one counts too.

    - `n_words`, `word_chars`, `n_symbols`: counts of words, their code points, and characters in `#*$%&|<>`.
    - `n_dup_lines`: the number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`, `n_covered_words`: the number of words in long repeats and in all qualifying repeats.
    - `longest_repeat`: the length of the longest repeat.
    - `repeat_spans`: the merged repeats, as half-open word ranges.
    - `base_failed`, `kept`: whether the document fails the base rules, and whether it meets all `limits`.

    Null or empty text gets all-zero metrics and fails as too short. Long text is not truncated.
    Only `text` is read, so duplicate rows get identical results. Empty input yields empty output.
    """
    counts = F.struct(
        F.length(F.regexp_replace(sanitize_text(), r"[\x20\x09-\x0D]+", ""))
        .cast("long")
        .alias("word_chars"),
        F.regexp_count(sanitize_text(), F.lit(SYMBOL_PATTERN))
        .cast("long")
        .alias("n_symbols"),
        _count_duplicate_lines(sanitize_text()).cast("long").alias("n_dup_lines"),
    )
    return with_struct_fields(
        with_struct_fields(documents, _repetition_metrics_column(limits)), counts
    )


def drop_repetitive(
    documents: DataFrame, limits: RepetitionThresholds = RepetitionThresholds()
) -> DataFrame:
    """Return the rows that `evaluate_repetition` flags as `kept`, without adding columns."""
    return documents.filter(_repetition_metrics_column(limits)["kept"])


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_WORD_PATTERN)
    )
    return F.size(lines) - F.size(F.array_distinct(lines))


def _repetition_metrics_column(limits: RepetitionThresholds) -> Column:
    return make_text_batch_udf(
        partial(_compute_repetition_metrics, limits=limits), _REPETITION_METRICS_TYPE
    )(sanitize_text())


def _compute_repetition_metrics(
    texts: pa.Array, limits: RepetitionThresholds
) -> pa.StructArray:
    words = split_words(texts)
    starts, lengths = _find_maximal_repeats(words)

    def merge_repeats(min_length: int) -> tuple[np.ndarray, np.ndarray]:
        mask = lengths >= min_length
        return merge_overlapping_spans(starts[mask], starts[mask] + lengths[mask])

    spans = merge_repeats(limits.short_repeat)
    n_covered = count_covered_per_list(*spans, words.bounds)
    n_repeat_words = count_covered_per_list(
        *merge_repeats(limits.long_repeat), words.bounds
    )
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, parent_indices_at(starts, words.bounds), lengths)

    base_failed = (words.counts < limits.min_words) | (
        100 * n_repeat_words > limits.max_long_percent * words.counts
    )
    is_repetitive = (100 * n_covered > limits.max_covered_percent * words.counts) | (
        longest > limits.max_repeat
    )
    return make_struct_array(
        n_words=words.counts,
        n_repeat_words=n_repeat_words,
        n_covered_words=n_covered,
        longest_repeat=longest,
        repeat_spans=words.spans_by_text(*spans),
        base_failed=base_failed,
        kept=~(base_failed | is_repetitive),
    )


def _find_maximal_repeats(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of every repeat occurrence that is not contained in a longer repeat."""
    word_ids, vocabulary = words.numbered()
    # Give each text a disjoint id range, so one suffix array covers the chunk and no match crosses texts.
    symbols = np.append(parent_indices(words.bounds) * len(vocabulary) + word_ids, -1)
    order = suffix_array(symbols)
    lcp = lcp_array(symbols, order)
    depth = np.empty_like(lcp)
    depth[order] = np.maximum(lcp, np.append(lcp[1:], 0))
    starts = np.flatnonzero((depth > 0) & (depth >= np.roll(depth, 1)))
    return starts, depth[starts]
