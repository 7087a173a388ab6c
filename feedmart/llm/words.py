"""Vectorised word tokenization for batches of texts, without allocating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from feedmart.llm.batches import make_list_array, make_struct_array
from feedmart.llm.ragged import lengths_to_offsets, parent_indices_at, concat_ranges

# Two word definitions, each as a regex for Spark and as a lookup table of allowed UTF-8 bytes.
NON_WHITESPACE_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NON_WHITESPACE_BYTES = bytes(not bytes([byte]).isspace() for byte in range(256))
ALNUM_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
ALNUM_BYTES = bytes(byte > 0x7F or bytes([byte]).isalnum() for byte in range(256))

WORD_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """The flattened words of a batch of texts. The words of text `i` are at `bounds[i]:bounds[i + 1]`."""

    strings: pa.LargeStringArray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return their indices and the batch's vocabulary."""
        encoded = self.strings.dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary

    def hashed(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        word_ids, vocabulary = self.numbered()
        vocabulary_bytes = vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary_bytes),
            np.uint64,
            len(vocabulary_bytes),
        )[word_ids]

    def joined(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Join the words in each span with single spaces."""
        span_words = make_list_array(
            self.strings.take(concat_ranges(starts, lengths)),
            lengths_to_offsets(lengths),
        )
        return pc.binary_join(span_words, pa.scalar(" ", pa.large_string()))

    def spans_by_text(self, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
        """Group sorted spans into one list per text, with offsets relative to that text's first word."""
        text_offsets = self.bounds[parent_indices_at(starts, self.bounds)]
        spans = make_struct_array(start=starts - text_offsets, end=ends - text_offsets)
        return make_list_array(spans, np.searchsorted(starts, self.bounds))


def split_words(
    texts: pa.Array, word_bytes: bytes = NON_WHITESPACE_BYTES
) -> TokenizedTexts:
    """Tokenize non-null texts into maximal runs of the bytes allowed by `word_bytes`."""
    padded_texts = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    offsets = lengths_to_offsets(pc.binary_length(padded_texts).to_numpy())
    data = padded_texts.buffers()[2][: offsets[-1]]
    is_word_byte = np.frombuffer(data.to_pybytes().translate(word_bytes), bool)
    boundaries = np.append(
        np.flatnonzero(np.diff(is_word_byte, prepend=False)), len(is_word_byte)
    )
    words_and_separators = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data
    )
    words = words_and_separators.take(np.arange(0, len(words_and_separators), 2))
    return TokenizedTexts(words, np.searchsorted(boundaries[:-1:2], offsets))


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-dependent hash."""
    return first * _HASH_MULTIPLIER + second


def ngram_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each position, zero-padding past the end of the array."""
    padded = np.append(word_hashes, np.zeros(ngram_size - 1, np.uint64))
    combined = word_hashes
    for offset in range(1, ngram_size):
        combined = combine_hashes(combined, padded[offset : offset + len(word_hashes)])
    return combined
