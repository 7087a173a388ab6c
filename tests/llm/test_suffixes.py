"""Property-based tests for tokenization, suffix arrays and greedy Lempel-Ziv factorization against brute force."""

import re
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from feedmart.llm.lempel_ziv import greedy_factor_starts
from feedmart.llm.suffixes import lcp_array, longest_earlier_matches, suffix_array
from feedmart.llm.words import (
    ALNUM_BYTES,
    ALNUM_WORD_PATTERN,
    NON_WHITESPACE_BYTES,
    NON_WHITESPACE_WORD_PATTERN,
    split_words,
)

sequences = st.lists(st.integers(0, 2), max_size=40).map(lambda symbols: [*symbols, -1])
hypothesis_settings = settings(max_examples=200, deadline=None, database=None)


@hypothesis_settings
@given(
    st.lists(
        st.text("aZ9é\u00a0😀_.\x00 \t\n\x0b\x1c", max_size=12), min_size=1, max_size=5
    )
)
def test_split_words_matches_regex_tokenization(texts):
    for word_bytes, pattern in (
        (NON_WHITESPACE_BYTES, NON_WHITESPACE_WORD_PATTERN),
        (ALNUM_BYTES, ALNUM_WORD_PATTERN),
    ):
        words = split_words(pa.array(["skipped", *texts])[1:], word_bytes)
        expected = [re.findall(pattern, text) for text in texts]
        assert words.strings.to_pylist() == sum(expected, [])
        assert words.counts.tolist() == list(map(len, expected))


@hypothesis_settings
@given(sequences)
def test_suffix_and_lcp_arrays_match_brute_force(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    suffix_order = suffix_array(np.array(symbols))
    assert suffix_order.tolist() == expected
    expected_lcp = [
        len(commonprefix([symbols[a:], symbols[b:]]))
        for a, b in zip(expected, expected[1:])
    ]
    assert lcp_array(np.array(symbols), suffix_order).tolist() == [0, *expected_lcp]


@hypothesis_settings
@given(sequences, st.integers(1, 4))
def test_greedy_factors_with_boundary_checks_cover_all_repeated_ngrams(
    symbols, min_length
):
    lengths, sources = longest_earlier_matches(np.array(symbols), min_length)
    repeated_positions = set()
    for position in range(len(symbols)):
        longest = max(
            (
                len(commonprefix([symbols[position:], symbols[source_start:]]))
                for source_start in range(position)
            ),
            default=0,
        )
        assert lengths[position] == (longest if longest >= min_length else 0)
        if longest >= min_length:
            assert (
                sources[position] < position
                and symbols[sources[position] :][:longest]
                == symbols[position:][:longest]
            )
            repeated_positions.update(range(position, position + min_length))

    starts = greedy_factor_starts(lengths, np.array([0, len(symbols)]))
    assert {
        index for start in starts for index in range(start, start + lengths[start])
    } == repeated_positions
