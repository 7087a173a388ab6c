"""Substring deduplication: removes passages that occur earlier in the corpus, by relative Lempel-Ziv parsing.

A document's reference is all the text before it. That is too large for one task to index, so it is
partitioned into blocks by content. The anchor (minimizer) of a window of `min_words` words is the
smallest hash among its half-length n-grams, and consecutive windows with the same anchor form a
passage. Equal windows have equal anchors, so an anchor's block contains every long match of its
passages: parsing each passage against its block is equivalent to parsing the document against all blocks.

1. Shuffle only the anchors to find those that occur more than once. No other passage can have a factor.
2. Partition the passages with those anchors by block. Each task first deduplicates exact copies
   locally, so even a passage that makes up a third of the corpus is shuffled only once per chunk.
   A hot anchor, one with very many distinct passages, is split into one block per window.
3. Index each block with a suffix array and parse it greedily. Hashes are used only for
   partitioning; matching compares the words themselves.
4. Merge each document's factors and remove them from its text.

Anchors and spans are materialized before they are joined to the documents. Both sides of those joins
are then plain shuffles, which lets Spark split partitions skewed by heavily duplicated rows.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.llm.batches import (
    bounded_slices,
    map_batches,
    make_text_batch_udf,
    make_struct_array,
    text_chunks,
)
from feedmart.llm.frames import (
    NULL_ID_SENTINEL,
    distill,
    document_key,
    join_fields,
    store,
    sanitize_text,
    with_struct_fields,
)
from feedmart.llm.lempel_ziv import (
    CORPUS_ORDER,
    SEGMENT_SCHEMA,
    factor_block,
    factor_exact_duplicates,
    make_segment_batch,
)
from feedmart.llm.ragged import (
    count_covered_per_list,
    parent_indices_at,
    concat_ranges,
    run_offsets,
    merge_overlapping_spans,
)
from feedmart.llm.words import (
    NON_WHITESPACE_WORD_PATTERN,
    WORD_SPANS_TYPE,
    TokenizedTexts,
    combine_hashes,
    ngram_hashes,
    split_words,
)

MIN_WORDS = 20
PASSAGES_PER_BLOCK = 256

_WORDS_PER_BATCH = 1 << 20
_WORD_WITH_SPACE = re.compile(rf"[\x20\x09-\x0D]*+(?:{NON_WHITESPACE_WORD_PATTERN}|\Z)")
_ANCHORS_SCHEMA = pa.schema(
    {"anchor": pa.int64(), "variant": pa.int16(), "copy": pa.int32(), "key": pa.int64()}
)
_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": WORD_SPANS_TYPE,
        "kept_text": pa.string(),
    }
)


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    passages_per_block: int = PASSAGES_PER_BLOCK,
) -> DataFrame:
    """Return every row of `documents` with a copy of its text from which previously seen passages are removed.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it
    lies in a sequence of `min_words` words that also starts in a document with a smaller id, or
    earlier in the same document. Adds `n_words`, `n_removed`, `removed_spans` (half-open word ranges)
    and `kept_text`, which preserves the whitespace before each remaining word.

    Nothing is removed from text that is null, empty or shorter than `min_words`, and long text is not
    truncated. Null ids sort last, and different texts with the same id are ordered by hash. Duplicate
    rows are treated as one document and get identical results. Empty input yields empty output.
    """
    spans = distill(
        documents.sparkSession,
        lambda: _collect_factor_spans(
            _compute_factors(documents, min_words, passages_per_block)
        ),
    )
    joined = join_fields(documents, F.xxhash64(document_key()), spans)
    doc_spans = F.filter(
        "removed_spans", lambda span: span["id"] == document_key()["id"]
    )
    return with_struct_fields(
        joined,
        make_text_batch_udf(_remove_factors, _REMOVAL_RESULT_TYPE)(
            sanitize_text(), doc_spans
        ),
    )


def find_repeated_passages(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    passages_per_block: int = PASSAGES_PER_BLOCK,
) -> DataFrame:
    """Return the factors used by `remove_repeated_passages`, to trace removed text to its source.

    The `length` words from `start` of `doc_id` equal those from `source_start` of `source_doc_id`.
    """
    return _compute_factors(documents, min_words, passages_per_block).select(
        F.nullif("id", F.lit(NULL_ID_SENTINEL)).alias("doc_id"),
        "start",
        "length",
        F.nullif("source_id", F.lit(NULL_ID_SENTINEL)).alias("source_doc_id"),
        "source_start",
    )


def _collect_factor_spans(factors: DataFrame) -> DataFrame:
    """Collect the word spans of the factors for each document `key`."""
    span = F.struct("id", "start", (F.col("start") + F.col("length")).alias("end"))
    return factors.groupBy(F.xxhash64("id", "text_hash").alias("key")).agg(
        F.collect_set(span).alias("removed_spans")
    )


def _compute_factors(
    documents: DataFrame, min_words: int, passages_per_block: int
) -> DataFrame:
    anchors = distill(
        documents.sparkSession,
        lambda: _find_shared_anchors(documents, min_words, passages_per_block),
    )
    candidates = join_fields(documents, F.xxhash64(document_key()), anchors, "inner")
    candidates = candidates.select(
        document_key().alias("key"), sanitize_text().alias("text"), "shared", "crowded"
    )
    passages = map_batches(
        candidates,
        partial(_extract_shared_passages, min_words=min_words),
        SEGMENT_SCHEMA,
    )
    blocks = passages.repartition("block").sortWithinPartitions("block", *CORPUS_ORDER)
    return map_batches(
        blocks, partial(_factorize_blocks, min_words=min_words), SEGMENT_SCHEMA
    )


def _find_shared_anchors(
    documents: DataFrame, min_words: int, passages_per_block: int
) -> DataFrame:
    """Return, for each document `key`, its repeated anchors (`shared`) and the hot anchors to split (`crowded`)."""
    texts = documents.select(
        F.xxhash64(document_key()).alias("key"), sanitize_text().alias("text")
    )
    anchors = map_batches(
        texts, partial(_list_anchors, min_words=min_words), _ANCHORS_SCHEMA
    )
    # Only each chunk's first copy must be counted across chunks; later copies are spread out to avoid skew.
    anchor_window = Window.partitionBy("anchor", F.greatest("copy", F.lit(1)))
    counted = anchors.withColumn("chunks", F.count("*").over(anchor_window))
    shared = store(
        counted.filter((F.col("copy") > 0) | (F.col("chunks") > 1)).select(
            "anchor", "variant", "key"
        )
    )

    variant_counts = shared.groupBy("anchor").agg(
        F.count_distinct("variant").alias("variants")
    )
    hot_anchors = store(variant_counts.filter(F.col("variants") > passages_per_block))
    return (
        shared.join(hot_anchors, "anchor", "left")
        .groupBy("key")
        .agg(
            F.collect_set("anchor").alias("shared"),
            F.collect_set(F.when(F.col("variants").isNotNull(), F.col("anchor"))).alias(
                "crowded"
            ),
        )
    )


@dataclass(frozen=True)
class _Passages:
    """The passages of a chunk. Passage `i` consists of `windows[i]` windows starting at word `starts[i]`."""

    words: TokenizedTexts
    grams: np.ndarray
    slack: int
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray

    def fingerprints(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hash the first and last n-grams of each run of windows. Together with the anchor, they cover every word."""
        return combine_hashes(self.grams[first], self.grams[last + self.slack]).view(
            np.int64
        )


def _find_passages(texts: pa.Array, min_words: int) -> _Passages:
    words = split_words(texts)
    max_offset = min_words // 2
    hashes = ngram_hashes(words.hashed(), min_words - max_offset)
    min_hashes = hashes.copy()
    for offset in range(1, max_offset + 1):
        np.minimum(min_hashes[:-offset], hashes[offset:], out=min_hashes[:-offset])

    windows = concat_ranges(
        words.bounds[:-1], np.maximum(words.counts - min_words + 1, 0)
    )
    anchors = min_hashes[windows]
    # A passage also ends when its anchor slides out of the window, even if the next anchor has the same hash.
    anchor_expires = hashes[windows] == anchors
    runs = run_offsets(
        parent_indices_at(windows, words.bounds),
        anchors,
        np.cumsum(anchor_expires) - anchor_expires,
    )
    return _Passages(
        words,
        hashes,
        max_offset,
        windows[runs[:-1]],
        np.diff(runs),
        anchors[runs[:-1]].view(np.int64),
    )


def _list_anchors(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per passage. `copy` is its 1-based row number per anchor and chunk, or 0 if it is the only one."""
    for chunk in text_chunks(batches):
        passages = _find_passages(chunk["text"], min_words)
        order = np.argsort(passages.anchors)
        group_sizes = np.diff(run_offsets(passages.anchors[order]))
        copy_numbers = np.empty(len(order), np.int32)
        copy_numbers[order] = concat_ranges(
            (group_sizes > 1).astype(np.int64), group_sizes
        )
        variants = passages.fingerprints(
            passages.starts, passages.starts + passages.windows - 1
        ).astype(np.int16)
        keys = chunk["key"].take(
            parent_indices_at(passages.starts, passages.words.bounds)
        )
        yield pa.record_batch(
            [passages.anchors, variants, copy_numbers, keys], schema=_ANCHORS_SCHEMA
        )


def _extract_shared_passages(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield the passages with shared anchors, converting exact duplicates within a chunk to factors."""
    for chunk in text_chunks(batches):
        passages = _find_passages(chunk["text"], min_words)
        is_shared, is_hot = (
            pc.is_in(passages.anchors, chunk[name].flatten()).to_numpy(
                zero_copy_only=False
            )
            for name in ("shared", "crowded")
        )
        is_unsplit = is_shared & ~is_hot
        hot_windows = concat_ranges(passages.starts[is_hot], passages.windows[is_hot])
        starts = np.append(passages.starts[is_unsplit], hot_windows)
        lengths = (
            np.append(passages.windows[is_unsplit], np.ones_like(hot_windows))
            + min_words
            - 1
        )
        block_ids = np.append(
            passages.anchors[is_unsplit],
            passages.fingerprints(hot_windows, hot_windows),
        )

        for batch_slice in bounded_slices(lengths, _WORDS_PER_BATCH):
            doc_indices = parent_indices_at(starts[batch_slice], passages.words.bounds)
            ids, text_hashes = chunk["key"].take(doc_indices).flatten()
            segments = make_segment_batch(
                block=block_ids[batch_slice],
                id=ids,
                text_hash=text_hashes,
                start=starts[batch_slice] - passages.words.bounds[doc_indices],
                length=lengths[batch_slice],
                text=passages.words.joined(starts[batch_slice], lengths[batch_slice]),
            )
            yield from factor_exact_duplicates(segments)


def _factorize_blocks(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Factorize a stream of sorted blocks. Only one block's distinct passages are buffered between batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        is_factor = batch["text"].is_null()
        yield batch.filter(is_factor)
        if is_factor.false_count:
            distinct, duplicates = factor_exact_duplicates(
                pa.concat_batches([*buffered, batch.filter(pc.invert(is_factor))])
            )
            yield duplicates
            block_ids = distinct["block"].to_numpy()
            in_last_block = block_ids == block_ids.max()
            buffered = [distinct.filter(in_last_block)]
            if not in_last_block.all():
                yield factor_block(distinct.filter(~in_last_block), min_words)
    for block in buffered:
        yield factor_block(block, min_words)


def _remove_factors(texts: pa.Array, factors: pa.ListArray) -> pa.StructArray:
    words = split_words(texts)
    flat_factors = factors.flatten()
    doc_offsets = np.repeat(
        words.bounds[:-1], factors.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = merge_overlapping_spans(
        *(
            doc_offsets + flat_factors.field(name).to_numpy()
            for name in ("start", "end")
        )
    )
    spans = words.spans_by_text(starts, ends)
    return make_struct_array(
        n_words=words.counts,
        n_removed=count_covered_per_list(starts, ends, words.bounds),
        removed_spans=spans,
        kept_text=pa.array(
            map(_remove_word_spans, texts.to_pylist(), spans.to_pylist()), pa.string()
        ),
    )


def _remove_word_spans(text: str, spans: list[dict[str, int]]) -> str:
    if not spans:
        return text
    words = _WORD_WITH_SPACE.findall(text)
    boundaries = [
        0,
        *(span[field] for span in spans for field in ("start", "end")),
        len(words),
    ]
    return "".join(
        "".join(words[start:end])
        for start, end in zip(boundaries[::2], boundaries[1::2])
    )
