"""Greedy Lempel-Ziv factorization of passages against the earlier passages of one reference block.

A passage is a row whose `text` holds `length` words from word offset `start` of a document. A
factor is a similar row that replaces the text with a back-reference to an earlier occurrence.
"""

import numpy as np
import pyarrow as pa

from feedmart.llm.ragged import parent_indices_at
from feedmart.llm.suffixes import longest_earlier_matches
from feedmart.llm.words import split_words

CORPUS_ORDER = ("id", "text_hash", "start")
SEGMENT_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "id": pa.int64(),
        "text_hash": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "text": pa.string(),
        "source_id": pa.int64(),
        "source_start": pa.int64(),
    }
)


def make_segment_batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    """Build a record batch of passages or factors, filling missing columns with nulls."""
    n_rows = len(columns["start"])
    return pa.record_batch(
        {name: columns.get(name, pa.nulls(n_rows)) for name in SEGMENT_SCHEMA.names}
    ).cast(SEGMENT_SCHEMA)


def factor_exact_duplicates(
    passages: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Deduplicate passages by text. Return the first occurrences in corpus order and a factor per duplicate."""
    passages = passages.sort_by([(name, "ascending") for name in CORPUS_ORDER])
    text_codes = passages["text"].dictionary_encode().indices.to_numpy()
    first_idx = np.unique(text_codes, return_index=True)[1]
    source_idx = first_idx[text_codes]
    # A duplicate input row yields the same passage at the same position, which must not reference itself.
    positions = np.column_stack([passages[name].to_numpy() for name in CORPUS_ORDER])
    target_idx = np.flatnonzero((positions != positions[source_idx]).any(axis=1))
    lengths = passages["length"].to_numpy()[target_idx]
    return passages.take(first_idx), _make_factor_batch(
        passages, target_idx, 0, source_idx[target_idx], 0, lengths
    )


def factor_block(passages: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    """Return the factors of at least `min_words` words. `passages` must be sorted in corpus order."""
    words = split_words(passages["text"])
    separators = -1 - np.arange(len(passages))
    symbols = np.insert(words.numbered()[0], words.bounds[1:], separators)
    bounds = words.bounds + np.arange(len(words.bounds))
    lengths, sources = longest_earlier_matches(symbols, min_words)

    starts = greedy_factor_starts(lengths, bounds)
    target_idx = parent_indices_at(starts, bounds)
    source_idx = parent_indices_at(sources[starts], bounds)
    return _make_factor_batch(
        passages,
        target_idx,
        starts - bounds[target_idx],
        source_idx,
        sources[starts] - bounds[source_idx],
        lengths[starts],
    )


def greedy_factor_starts(lengths: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the factor start positions for all passages, given each position's longest usable match.

    The parse takes the match at its cursor and advances to its end; unmatched words are literals.
    This can skip a match that starts inside the factor and extends past its end. The last match
    starting inside the factor extends furthest, so it is also added if it passes the factor's end.
    """
    match_starts = np.append(np.flatnonzero(lengths), len(lengths))
    cursors, ends = bounds[:-1], bounds[1:]
    factor_starts = []
    while len(cursors):
        starts = match_starts[np.searchsorted(match_starts, cursors)]
        starts, ends = starts[starts < ends], ends[starts < ends]
        cursors = starts + lengths[starts]
        last_match_starts = match_starts[np.searchsorted(match_starts, cursors) - 1]
        factor_starts += [
            starts,
            last_match_starts[last_match_starts + lengths[last_match_starts] > cursors],
        ]
    return np.concatenate(factor_starts)


def _make_factor_batch(
    passages: pa.RecordBatch,
    target_idx: np.ndarray,
    target_offset: np.ndarray | int,
    source_idx: np.ndarray,
    source_offset: np.ndarray | int,
    lengths: np.ndarray,
) -> pa.RecordBatch:
    ids, text_hashes, starts = (passages[name].to_numpy() for name in CORPUS_ORDER)
    return make_segment_batch(
        # Factors need no block; this value is only a salt to spread them evenly across shuffle partitions.
        block=text_hashes[target_idx] ^ target_idx,
        id=ids[target_idx],
        text_hash=text_hashes[target_idx],
        start=starts[target_idx] + target_offset,
        length=lengths,
        source_id=ids[source_idx],
        source_start=starts[source_idx] + source_offset,
    )
