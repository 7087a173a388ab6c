"""Suffix arrays over word ids, in linear memory.

`symbols` must always end with a sentinel that is smaller than all other elements, so that no
suffix comparison runs out of bounds.
"""

import numpy as np

from feedmart.llm.ragged import run_offsets


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order.

    Uses Larsson-Sadakane prefix doubling: each pass sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    order = np.arange(size)
    rank = np.empty(size, np.int64)
    active = np.arange(size)
    keys = symbols
    prefix_length = 1
    while len(active):
        key_order = np.argsort(keys)
        suffixes = order[active][key_order]
        runs = run_offsets(keys[key_order])
        lengths = np.diff(runs)
        order[active], rank[suffixes] = suffixes, np.repeat(active[runs[:-1]], lengths)
        is_tied = np.repeat(lengths > 1, lengths)
        active = active[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return order


def lcp_array(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix array entry and its predecessor.

    Only irreducible pairs, whose preceding symbols differ, are compared. Every other match ends at
    the same offset as the match at the previous text position (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    current, previous = order[1:], order[:-1]
    is_irreducible = symbols[current - 1] != symbols[previous - 1]
    current = current[is_irreducible]
    previous = previous[is_irreducible]
    match_ends = np.arange(len(symbols))
    match_ends[current] += match_lengths(symbols, current, previous)
    return np.maximum.accumulate(match_ends)[order] - order


def match_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of the suffixes at each pair of distinct positions."""
    lengths = (symbols[left] == symbols[right]).astype(np.int64)
    active, width = np.flatnonzero(lengths), 1
    while len(active):
        width = min(2 * width, 1 + len(symbols) // len(active))
        offsets = lengths[active, None] + np.arange(width)
        left_values, right_values = (
            symbols.take(side[active, None] + offsets, mode="clip")
            for side in (left, right)
        )
        n_matched = np.logical_and.accumulate(left_values == right_values, axis=1).sum(
            axis=1
        )
        lengths[active] += n_matched
        active = active[n_matched == width]
    return lengths


def longest_earlier_matches(
    symbols: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and source start of the longest previous factor (earlier match) at each position.

    The length is 0 where no match has at least `min_length` symbols. The best match is the nearest
    earlier-starting suffix on either side in the suffix array.
    """
    order = suffix_array(symbols)
    interval_ids = np.cumsum(lcp_array(symbols, order) < min_length)
    lengths = np.zeros_like(order)
    sources = np.zeros_like(order)
    for step in (1, -1):
        positions, candidates = _find_previous_smaller(
            order[::step], interval_ids[::step]
        )
        n_matched = match_lengths(symbols, positions, candidates)
        is_longer = n_matched > lengths[positions]
        lengths[positions[is_longer]], sources[positions[is_longer]] = (
            n_matched[is_longer],
            candidates[is_longer],
        )
    return lengths, sources


def _find_previous_smaller(
    values: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each value with the nearest smaller value to its left in the same group, omitting those with none."""
    nearest = np.arange(len(values)) - 1
    nearest[run_offsets(groups)[:-1]] = -1
    active = np.flatnonzero(nearest >= 0)
    while len(active):
        active = active[
            (nearest[active] >= 0) & (values[nearest[active]] > values[active])
        ]
        nearest[active] = nearest[nearest[active]]
    found = nearest >= 0
    return values[found], values[nearest[found]]
