"""NumPy helpers for ragged arrays: many short lists stored contiguously in one flat array.

List `i` occupies `offsets[i]:offsets[i + 1]`.
"""

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list containing each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def parent_indices_at(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list containing each of the given positions."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def merge_overlapping_spans(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping half-open spans and return them sorted. Adjacent spans are not merged."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= max_ends[:-1]
    return starts[is_boundary[:-1]], max_ends[is_boundary[1:]]


def count_covered_per_list(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Count the elements of each list covered by the spans, which must be sorted and disjoint."""
    return np.diff(lengths_to_offsets(ends - starts)[np.searchsorted(starts, offsets)])
