"""Near-duplicate detection with a self-join on the Jaccard similarity of word shingles.

1. Identical texts are collapsed into one node, so exact duplicates are counted but never paired.
2. Nodes with a matching MinHash band share an LSH bucket. Large buckets are split into slices, and
   each pair of slices forms a bounded-size tile, so no bucket is truncated or fully held in memory.
3. Within a tile, signatures are compared incrementally, and a pair is pruned as soon as it is too
   unlikely to reach the threshold. Each pair is evaluated only in its first matching band.
4. The remaining candidates are joined to their texts, and each pair is verified exactly. For each
   node, a tile emits only its link count and one node that it is connected to.
5. Connected components over those edges produce the clusters.

Computing exact link counts is linear in the number of links. For a group of distinct but similar
texts that is quadratic in the group size, spread evenly across tiles. Deduplication needs only the
clusters. It first links a bucket's slices along a spanning tree, then checks only the pairs that
could still merge two components, so the cost for one such group is linear in its size.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.batches import (
    bounded_slices,
    make_list_array,
    map_batches,
    make_text_batch_udf,
    make_struct_array,
    rebatch_by_group,
)
from feedmart.llm.frames import (
    NULL_ID_SENTINEL,
    broadcast_if_small,
    distill,
    document_key,
    join_fields,
    store,
    sanitize_text,
    unique_column_name,
    with_struct_fields,
)
from feedmart.llm.minhash import (
    VALUE,
    SimilarityConfig,
    prune_candidate_pairs,
    hash_shingles,
    compute_signatures,
)
from feedmart.llm.ragged import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from feedmart.llm.tiles import NODES_PER_SLICE, BLOCK_PAIR_KEY, Buckets
from feedmart.operators.components import connected_components
from feedmart.operators.joins import salted_join
from feedmart.operators.ranking import top_n_per_group

_PAIRS_PER_BATCH = 200_000
_CELLS_PER_BATCH = 4_000_000
_SKETCH_TYPE = pa.struct({"n_shingles": pa.int64(), "signature": pa.binary()})
_CANDIDATE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(BLOCK_PAIR_KEY, pa.int64()),
        "node": pa.int64(),
        "partners": pa.list_(pa.int64()),
    }
)
_LINK_SCHEMA = pa.schema(
    {"node": pa.int64(), "neighbour": pa.int64(), "n_links": pa.int64()}
)

# Maps a tile plan to the materialized links between its nodes (`_LINK_SCHEMA`).
_Linker = Callable[[DataFrame], DataFrame]
# Returns each linked `node` with its `component` and the number of links found (`n_links`).
_SearchStrategy = Callable[[Buckets, _Linker], DataFrame]


def cluster_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    nodes_per_slice: int = NODES_PER_SLICE,
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `class_id`, `n_links` and `is_first` per input row.

    Words are split on ASCII whitespace and lowercased; shingles are compared by 64-bit hash.
    `n_links` counts the other rows that meet the threshold, including exact duplicates. A cluster is
    a connected component. `class_id` is its smallest `doc_id`, and `is_first` flags that document.

    A text shorter than the shingle size forms one shingle. Null or blank texts have no links, and
    long texts are not truncated. Null IDs sort last, and ties between texts with the same ID are
    broken by text hash. Duplicate rows link to each other and get identical results. Other columns
    are ignored, and empty input returns no rows.
    """
    return _assign_clusters(
        documents, similarity, nodes_per_slice, _search_all_links
    ).select(
        F.nullif("key.id", F.lit(NULL_ID_SENTINEL)).alias("doc_id"),
        F.nullif("first.id", F.lit(NULL_ID_SENTINEL)).alias("class_id"),
        "n_links",
        (F.col("key") == F.col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    nodes_per_slice: int = NODES_PER_SLICE,
) -> DataFrame:
    """Return the first document of each `cluster_near_duplicates` cluster, unchanged. Duplicate rows are kept once."""
    key_col = unique_column_name(documents, "key")
    rank_col = unique_column_name(documents, "rank")
    clusters = distill(
        documents.sparkSession,
        lambda: _assign_clusters(
            documents, similarity, nodes_per_slice, _search_components
        ),
    )
    key_counts = clusters.groupBy(
        F.col("key").alias(key_col), (F.col("key") == F.col("first")).alias("is_first")
    ).count()
    duplicate_keys = store(key_counts.filter(~F.col("is_first") | (F.col("count") > 1)))

    keyed = documents.withColumn(key_col, document_key())
    unique_rows = keyed.join(
        broadcast_if_small(duplicate_keys.select(key_col)), key_col, "anti"
    )
    duplicate_rows = keyed.join(
        broadcast_if_small(duplicate_keys.filter("is_first").select(key_col)),
        key_col,
        "semi",
    )
    tiebreaker = F.to_json(
        F.struct(*(f"`{name}`" for name in documents.drop("text").columns))
    )
    return unique_rows.union(
        top_n_per_group(duplicate_rows, [key_col], [tiebreaker], 1, rank_col).drop(
            rank_col
        )
    ).drop(key_col)


def _assign_clusters(
    documents: DataFrame,
    similarity: SimilarityConfig,
    nodes_per_slice: int,
    search: _SearchStrategy,
) -> DataFrame:
    """Return each row's document `key`, the key of its cluster's `first` document, and the `n_links` found."""
    sketch_udf = make_text_batch_udf(
        partial(_compute_sketches, similarity=similarity), _SKETCH_TYPE
    )
    texts = documents.select(document_key().alias("key"), sanitize_text().alias("text"))
    sketches = store(
        with_struct_fields(texts, sketch_udf("text"))
        .withColumn("digest", F.unhex(F.sha2("text", 256)))
        .drop("text")
    )
    nodes = store(
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("digest", "n_shingles", "signature")
        .agg(F.min("key").alias("key"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )

    linker = partial(
        _find_links_in_tiles, documents=documents, nodes=nodes, similarity=similarity
    )
    assignments = store(
        _resolve_node_clusters(
            nodes, search(Buckets.of(nodes, similarity, nodes_per_slice), linker)
        )
    )
    return salted_join(
        sketches.select("key", "digest"), assignments, ["digest"], ["key"], "left"
    ).select(
        "key",
        F.coalesce("first", "key").alias("first"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def _search_all_links(buckets: Buckets, linker: _Linker) -> DataFrame:
    links = linker(buckets.all_tiles())
    return _summarize_node_links(
        links, connected_components(links, "node", "neighbour")
    )


def _search_components(buckets: Buckets, linker: _Linker) -> DataFrame:
    """Find the same components as `_search_all_links`, skipping most links within large components."""
    links = linker(buckets.spanning_tiles())
    components = connected_components(links, "node", "neighbour")
    remaining_tiles = buckets.remaining_tiles(components)
    if remaining_tiles is None or (extra_links := linker(remaining_tiles)).isEmpty():
        return _summarize_node_links(links, components)
    edges = extra_links.select("node", "neighbour").union(components)
    return _summarize_node_links(
        links.union(extra_links), connected_components(edges, "node", "neighbour")
    )


def _summarize_node_links(links: DataFrame, components: DataFrame) -> DataFrame:
    return (
        links.groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
        .join(components, "node", "left")
    )


def _find_links_in_tiles(
    plan: DataFrame,
    documents: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    with_signatures = plan.join(nodes.select("node", "signature"), "node")
    tiles = with_signatures.repartition(*BLOCK_PAIR_KEY).sortWithinPartitions(
        *BLOCK_PAIR_KEY, "slice"
    )
    candidates = store(
        map_batches(
            tiles, partial(_prune_tiles, similarity=similarity), _CANDIDATE_SCHEMA
        )
    )
    return store(_verify_candidates(documents, nodes, candidates, similarity))


def _verify_candidates(
    documents: DataFrame,
    nodes: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    node_lookup = broadcast_if_small(
        store(nodes.join(candidates, "node", "semi").select("key", "node", "copies"))
    )
    texts = join_fields(documents, document_key(), node_lookup, "inner").select(
        "node", "copies", sanitize_text().alias("text")
    )
    tile_members = candidates.select(
        F.xxhash64(*BLOCK_PAIR_KEY).alias("tile"), "node", "partners"
    )
    with_texts = tile_members.join(texts.dropDuplicates(["node"]), "node")
    # Tile sizes vary by 500x. Range partitioning balances rows across tasks; hash partitioning would cause skew.
    tiles = with_texts.repartitionByRange("tile").sortWithinPartitions("tile", "node")
    return map_batches(
        tiles, partial(_verify_block_pairs, similarity=similarity), _LINK_SCHEMA
    )


def _resolve_node_clusters(nodes: DataFrame, link_summary: DataFrame) -> DataFrame:
    """Return the cluster's `first` document and `n_links` for each text `digest` with an exact or near duplicate."""
    linked_nodes = store(
        nodes.join(link_summary, "node", "left")
        .select(
            "digest",
            "key",
            F.coalesce("component", "node").alias("component"),
            (F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links"),
        )
        .filter(F.col("n_links") > 0)
    )
    representatives = linked_nodes.groupBy("component").agg(F.min("key").alias("first"))
    return salted_join(linked_nodes, representatives, ["component"], ["digest"]).select(
        "digest", "first", "n_links"
    )


def _compute_sketches(texts: pa.Array, similarity: SimilarityConfig) -> pa.StructArray:
    hashes, offsets = hash_shingles(texts, similarity.shingle_words)
    signatures = compute_signatures(hashes, offsets, similarity.signature_values)
    return make_struct_array(
        n_shingles=np.diff(offsets),
        signature=pa.array([row.tobytes() for row in signatures]),
    )


def _prune_tiles(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the nodes of each tile's candidate pairs after pruning. One node per pair lists the other in `partners`."""
    steps = similarity.pruning_steps()
    for batch in rebatch_by_group(batches, BLOCK_PAIR_KEY):
        band, bucket, low, high, slice_id, node = (
            batch[name].to_numpy() for name in (*BLOCK_PAIR_KEY, "slice", "node")
        )
        signatures = np.frombuffer(
            b"".join(batch["signature"].to_pylist()), VALUE
        ).reshape(len(batch), -1)
        tile_offsets = run_offsets(band, bucket, low, high)
        slice_offsets = run_offsets(band, bucket, low, high, slice_id)
        # In a single-slice tile, pair each row with the rows after it; otherwise, with the rows of the next slice.
        partner_starts = np.where(
            low == high,
            np.arange(len(batch)) + 1,
            slice_offsets[parent_indices(slice_offsets) + 1],
        )
        pair_counts = tile_offsets[parent_indices(tile_offsets) + 1] - partner_starts

        for chunk in bounded_slices(
            np.add.reduceat(pair_counts, tile_offsets[:-1]), _PAIRS_PER_BATCH
        ):
            rows = np.arange(tile_offsets[chunk.start], tile_offsets[chunk.stop])
            left = np.repeat(rows, pair_counts[rows])
            right = concat_ranges(partner_starts[rows], pair_counts[rows])
            is_first_match = _is_first_matching_band(
                signatures, band[left], left, right, similarity.band_values
            )
            left, right = prune_candidate_pairs(
                signatures, left[is_first_match], right[is_first_match], steps
            )
            candidate_rows = np.union1d(left, right)
            partners = make_list_array(
                node[right], np.append(np.searchsorted(left, candidate_rows), len(left))
            )
            yield batch.select([*BLOCK_PAIR_KEY, "node"]).take(
                candidate_rows
            ).append_column("partners", partners)


def _is_first_matching_band(
    signatures: np.ndarray,
    band: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    band_size: int,
) -> np.ndarray:
    """Return a mask of the pairs that match on their `band` and on no earlier band."""
    bands = signatures.reshape(len(signatures), -1, band_size)
    is_first_match = np.zeros(len(left), bool)
    pending = np.arange(len(left))
    for band_idx in range(bands.shape[1]):
        is_match = (
            bands[left[pending], band_idx] == bands[right[pending], band_idx]
        ).all(axis=1)
        is_first_match[pending[is_match]] = band[pending[is_match]] == band_idx
        pending = pending[~is_match & (band[pending] > band_idx)]
    return is_first_match


def _verify_block_pairs(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, ["tile"]):
        tile_ranges = pairwise(run_offsets(batch["tile"].to_numpy()))
        yield pa.concat_batches(
            [
                _verify_block_pair(batch[start:end], similarity)
                for start, end in tile_ranges
            ]
        )


def _verify_block_pair(
    tile: pa.RecordBatch, similarity: SimilarityConfig
) -> pa.RecordBatch:
    node = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    left = parent_indices(
        lengths_to_offsets(tile["partners"].value_lengths().to_numpy())
    )
    right = np.searchsorted(node, tile["partners"].flatten().to_numpy())
    sizes, overlaps = _compute_shingle_overlaps(
        *hash_shingles(tile["text"], similarity.shingle_words)
    )
    is_similar = (
        overlaps[left, right] / (sizes[left] + sizes[right] - overlaps[left, right])
        >= similarity.threshold
    )

    src = np.append(left[is_similar], right[is_similar])
    dst = np.append(right[is_similar], left[is_similar])
    n_links = np.zeros(len(tile), np.int64)
    np.add.at(n_links, src, copies[dst])
    root = np.arange(len(tile))
    while (root[src] != root[dst]).any():
        np.minimum.at(root, src, root[dst])
        root = root[root]
    return pa.record_batch([node, node[root], n_links], schema=_LINK_SCHEMA).filter(
        n_links > 0
    )


def _compute_shingle_overlaps(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle count and the intersection size for every pair of different texts."""
    n_texts = len(offsets) - 1
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    text_ids = parent_indices(offsets)[order]
    distinct_indices = run_offsets(hashes, text_ids)[:-1]
    hashes = hashes[distinct_indices]
    text_ids = text_ids[distinct_indices]

    doc_freqs = np.diff(run_offsets(hashes))
    row_indices = text_ids[np.repeat(doc_freqs > 1, doc_freqs)]
    column_offsets = lengths_to_offsets(doc_freqs[doc_freqs > 1])
    overlaps = np.zeros((n_texts, n_texts))
    chunk_width = _CELLS_PER_BATCH // n_texts
    for start in range(0, len(column_offsets) - 1, chunk_width):
        chunk_offsets = column_offsets[start : start + chunk_width + 1]
        incidence = np.zeros((n_texts, len(chunk_offsets) - 1), np.float32)
        incidence[
            row_indices[chunk_offsets[0] : chunk_offsets[-1]],
            parent_indices(chunk_offsets),
        ] = 1
        overlaps += incidence @ incidence.T
    return np.bincount(text_ids, minlength=n_texts), overlaps
