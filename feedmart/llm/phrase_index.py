"""Phrase search over a positional inverted index stored as a table.

The corpus is indexed in segments of a few megabytes, without a shuffle. Words are numbered consecutively
within a segment, and the index has one row per segment and term with its `positions`. This bounds the
posting list size even for the most frequent term. Each segment also has a directory row, marked by an
empty term, that lists its documents and their start positions.

Each phrase is joined to the segments containing its rarest term by corpus frequency. Within a segment,
its posting lists are shifted by each term's offset in the phrase and intersected, shortest first.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.llm.batches import (
    bounded_slices,
    make_list_array,
    map_batches,
    text_chunks,
)
from feedmart.llm.frames import document_key, store, sanitize_text
from feedmart.llm.ragged import (
    lengths_to_offsets,
    parent_indices_at,
    parent_indices,
    concat_ranges,
    run_offsets,
    merge_overlapping_spans,
)
from feedmart.llm.words import ALNUM_BYTES, ALNUM_WORD_PATTERN, split_words

SEGMENT_BYTES = 8 << 20

_DIRECTORY_TERM = ""
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_CANDIDATE_BATCH_SIZE = 500_000
_KEY_TYPE = pa.struct({"id": pa.int64(), "text_hash": pa.int64()})
_INDEX_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "term": pa.string(),
        "frequency": pa.int32(),
        "positions": pa.list_(pa.int32()),
        "documents": pa.list_(_KEY_TYPE),
    }
)
_MATCHES_SCHEMA = pa.schema(
    {
        "key": _KEY_TYPE,
        "label": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "exact": pa.bool_(),
    }
)


def tokenize(text: Column) -> Column:
    """Tokenize text the same way as the index: lowercase A-Z and split on non-alphanumeric ASCII characters."""
    return F.regexp_extract_all(
        F.translate(text, ascii_uppercase, ascii_lowercase),
        F.lit(ALNUM_WORD_PATTERN),
        0,
    )


def build_index(documents: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Index every word in `documents` and materialize the result in the shared directory.

    The index is a regular table: write it to another location to reuse it later.
    """
    texts = documents.select(document_key().alias("key"), sanitize_text().alias("text"))
    return store(
        map_batches(
            texts, partial(_build_postings, segment_bytes=segment_bytes), _INDEX_SCHEMA
        )
    )


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return the `key` and `n_words` of every indexed row."""
    offsets = F.col("positions")

    def build_entry(key: Column, i: Column) -> Column:
        return F.struct(
            key.alias("key"),
            (offsets[i + 1] - offsets[i]).cast("long").alias("n_words"),
        )

    return index.filter(F.col("term") == _DIRECTORY_TERM).select(
        F.inline(F.transform("documents", build_entry))
    )


def search_phrases(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Search the index for `phrases`, given as rows with a `label` and a non-empty `terms` array.

    Returns the document `key`, the `label` and the half-open word positions `start` and `end`.
    In an `exact` match the terms are adjacent. In a proximity match they appear in order, with at
    most `slop` intervening words in total. Overlapping matches with the same label may be merged.
    """
    phrases = store(
        phrases.select("label", "terms")
        .distinct()
        .withColumn("phrase", F.monotonically_increasing_id())
    )
    phrase_terms = phrases.select("phrase", F.explode("terms").alias("term"))
    query_terms = store(
        phrases.select(
            F.explode(F.array_append("terms", _DIRECTORY_TERM)).alias("term")
        ).distinct()
    )
    postings = index.join(query_terms, "term", "semi")

    segment_terms = store(postings.select("segment", "term", "frequency"))
    frequencies = store(
        segment_terms.groupBy("term").agg(F.sum("frequency").alias("frequency"))
    )
    sort_key = F.struct(F.coalesce("frequency", F.lit(0)), "term")
    rarest_terms = (
        phrase_terms.join(frequencies, "term", "left")
        .groupBy("phrase")
        .agg(F.min(sort_key)["term"].alias("term"))
    )
    segment_phrases = (
        phrases.join(rarest_terms, "phrase")
        .join(segment_terms, "term")
        .select("segment", "label", "terms")
    )

    search_input = postings.drop("frequency").unionByName(
        segment_phrases, allowMissingColumns=True
    )
    search_input = search_input.withColumn(
        "is_phrase", F.col("terms").isNotNull().cast("int")
    )
    segments = search_input.repartition("segment").sortWithinPartitions(
        "segment", "is_phrase", "label"
    )
    return map_batches(segments, partial(_search_segments, slop=slop), _MATCHES_SCHEMA)


def _build_postings(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    first_segment_id = TaskContext.get().partitionId() << 32
    for segment_id, chunk in enumerate(
        text_chunks(batches, segment_bytes), first_segment_id
    ):
        words = split_words(pc.ascii_lower(chunk["text"]), ALNUM_BYTES)
        documents = make_list_array(
            chunk["key"].cast(_KEY_TYPE), np.array([0, len(chunk)])
        )
        yield pa.record_batch(
            [[segment_id], [_DIRECTORY_TERM], [0], [words.bounds.tolist()], documents],
            schema=_INDEX_SCHEMA,
        )

        term_ids, terms = words.numbered()
        frequencies = np.bincount(term_ids, minlength=len(terms))
        sorted_postings = np.sort(term_ids << _POSITION_BITS | np.arange(len(term_ids)))
        positions = make_list_array(
            sorted_postings.astype(np.int32), lengths_to_offsets(frequencies)
        )
        columns = [
            np.full(len(terms), segment_id),
            terms,
            frequencies,
            positions,
            pa.nulls(len(terms), documents.type),
        ]
        yield pa.record_batch(columns, names=_INDEX_SCHEMA.names).cast(_INDEX_SCHEMA)


@dataclass(frozen=True)
class _Segment:
    """A segment's posting lists as one sorted array, packing term ID (high bits) and position (low bits).

    Sentinels at both ends of `postings` give every binary search a predecessor and a successor.
    """

    terms: pa.Array
    list_bounds: np.ndarray
    postings: np.ndarray
    documents: pa.Array
    document_bounds: np.ndarray


def _load_segment(batch: pa.RecordBatch) -> _Segment:
    is_directory = pc.equal(batch["term"], _DIRECTORY_TERM)
    directory = batch.filter(is_directory)
    posting_lists = batch.filter(pc.invert(is_directory))
    offsets = lengths_to_offsets(posting_lists["positions"].value_lengths().to_numpy())
    postings = (
        parent_indices(offsets) << _POSITION_BITS
        | posting_lists["positions"].flatten().to_numpy()
    )
    return _Segment(
        posting_lists["term"],
        offsets + 1,
        np.concatenate(([-1 << 62], postings, [1 << 62])),
        directory["documents"].flatten(),
        directory["positions"].flatten().to_numpy(),
    )


def _search_segments(
    batches: Iterator[pa.RecordBatch], slop: int
) -> Iterator[pa.RecordBatch]:
    """Load one segment's posting lists at a time and search for its phrases batch by batch."""
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(
            run_offsets(batch["segment"].to_numpy(), batch["is_phrase"].to_numpy())
        )
    )
    for _, segment_runs in groupby(runs, lambda run: run["segment"][0].as_py()):
        runs_by_type = groupby(segment_runs, lambda run: run["is_phrase"][0].as_py())
        segment = _load_segment(pa.concat_batches(list(next(runs_by_type)[1])))
        for _, phrase_batches in runs_by_type:
            for phrases in phrase_batches:
                lengths = phrases["terms"].value_lengths().to_numpy()
                for length in np.unique(lengths):
                    yield from _search_segment(
                        segment, phrases.filter(lengths == length), slop
                    )


def _search_segment(
    segment: _Segment, phrases: pa.RecordBatch, slop: int
) -> Iterator[pa.RecordBatch]:
    """Yield the segment's matches for `phrases`, which must all have the same number of terms."""
    term_ids = (
        pc.index_in(phrases["terms"].flatten(), segment.terms)
        .fill_null(-1)
        .to_numpy()
        .reshape(len(phrases), -1)
    )
    has_all_terms = (term_ids >= 0).all(axis=1)
    term_ids = term_ids[has_all_terms].astype(np.int64)
    labels = (
        phrases["label"].filter(has_all_terms).dictionary_encode(null_encoding="encode")
    )
    frequencies = np.diff(segment.list_bounds)[term_ids]

    for chunk in bounded_slices(frequencies.min(axis=1), _CANDIDATE_BATCH_SIZE):
        phrase_idx, offset, position = _intersect_postings(
            segment, term_ids[chunk], frequencies[chunk], slop
        )
        start, end = _find_shortest_spans(
            segment, term_ids[chunk][phrase_idx], offset, position
        )
        gaps = end - start - term_ids.shape[1]
        in_one_document = parent_indices_at(
            start, segment.document_bounds
        ) == parent_indices_at(end - 1, segment.document_bounds)
        for exact in (True, False):
            is_match = in_one_document & (gaps <= slop) & ((gaps == 0) == exact)
            yield _merge_matches(
                segment,
                labels[chunk].take(phrase_idx[is_match]),
                start[is_match],
                end[is_match],
                exact,
            )


def _intersect_postings(
    segment: _Segment, term_ids: np.ndarray, frequencies: np.ndarray, slop: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find occurrences of each phrase's rarest term with all other terms within `slop` of their expected positions.

    Returns the phrase index, the rarest term's offset in the phrase and the position of each occurrence.
    """
    frequency_order = np.argsort(frequencies, axis=1)
    counts = frequencies.min(axis=1)
    rarest_offsets = frequency_order[:, 0]
    phrase_idx = np.repeat(np.arange(len(term_ids)), counts)
    list_starts = segment.list_bounds[
        term_ids[np.arange(len(term_ids)), rarest_offsets]
    ]
    phrase_start = (
        segment.postings[concat_ranges(list_starts, counts)] & _POSITION_MASK
    ) - rarest_offsets[phrase_idx]
    for offsets in frequency_order.T[1:]:
        expected = (
            (term_ids[phrase_idx, offsets[phrase_idx]] << _POSITION_BITS)
            + phrase_start
            + offsets[phrase_idx]
        )
        within_slop = (
            segment.postings[np.searchsorted(segment.postings, expected - slop)]
            <= expected + slop
        )
        phrase_idx = phrase_idx[within_slop]
        phrase_start = phrase_start[within_slop]
    return (
        phrase_idx,
        rarest_offsets[phrase_idx],
        phrase_start + rarest_offsets[phrase_idx],
    )


def _find_shortest_spans(
    segment: _Segment, term_ids: np.ndarray, offset: np.ndarray, position: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find the shortest spans containing the terms in order, given the `position` of the term at `offset`.

    If a term is not found in the search direction, the resulting span is longer than any text.
    """
    first, last = position.copy(), position.copy()
    for term_offset in range(term_ids.shape[1]):
        term_prefix = term_ids[:, term_offset] << _POSITION_BITS
        is_after = term_offset > offset
        next_position = (
            segment.postings[
                np.searchsorted(segment.postings, term_prefix + last, side="right")
            ]
            - term_prefix
        )
        last[is_after] = np.minimum(next_position[is_after], _POSITION_MASK)
    for term_offset in reversed(range(term_ids.shape[1])):
        term_prefix = term_ids[:, term_offset] << _POSITION_BITS
        is_before = term_offset < offset
        prev_position = (
            segment.postings[np.searchsorted(segment.postings, term_prefix + first) - 1]
            - term_prefix
        )
        first[is_before] = np.maximum(prev_position[is_before], -_POSITION_MASK)
    return first, last + 1


def _merge_matches(
    segment: _Segment,
    labels: pa.DictionaryArray,
    start: np.ndarray,
    end: np.ndarray,
    exact: bool,
) -> pa.RecordBatch:
    label_prefix = labels.indices.to_numpy().astype(np.int64) << _POSITION_BITS
    start, end = merge_overlapping_spans(label_prefix + start, label_prefix + end)
    label_idx = start >> _POSITION_BITS
    start = start & _POSITION_MASK
    end = end & _POSITION_MASK
    doc_idx = parent_indices_at(start, segment.document_bounds)
    doc_start = segment.document_bounds[doc_idx]
    columns = [
        segment.documents.take(doc_idx),
        labels.dictionary.take(label_idx),
        start - doc_start,
        end - doc_start,
    ]
    return pa.record_batch(
        [*columns, np.full(len(start), exact)], names=_MATCHES_SCHEMA.names
    ).cast(_MATCHES_SCHEMA)
