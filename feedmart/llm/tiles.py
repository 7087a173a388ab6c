"""Candidate generation for the similarity join, in block pairs (tiles) of bounded size.

Nodes whose signatures match on a band share an LSH bucket. Each bucket is split into slices, and a
block pair compares a slice with itself or with one other, so no bucket is truncated or has to fit in
memory. A plan has one row per block pair and node, with the `BLOCK_PAIR_KEY` columns, `slice` and `node`.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.llm.frames import broadcast_if_small, store
from feedmart.llm.minhash import VALUE, SimilarityConfig

NODES_PER_SLICE = 512
SHINGLES_PER_SLICE = 500_000

_BUCKET_KEY = ["band", "bucket"]
BLOCK_PAIR_KEY = (*_BUCKET_KEY, "low", "high")


@dataclass(frozen=True)
class Buckets:
    """LSH buckets: `entries` has a row per node and band, and `shared` has each multi-node bucket's slice count."""

    entries: DataFrame
    shared: DataFrame
    nodes_per_slice: int

    @classmethod
    def of(
        cls, nodes: DataFrame, similarity: SimilarityConfig, nodes_per_slice: int
    ) -> "Buckets":
        """Build the buckets from rows with `node`, `n_shingles` and `signature` columns."""
        band_bytes = similarity.band_values * VALUE.itemsize
        bands = nodes.withColumn(
            "band", F.explode(_index_range(F.lit(similarity.bands)))
        )
        bucket = F.xxhash64(
            F.substring(
                "signature", (F.col("band") * band_bytes + 1).cast("int"), band_bytes
            )
        )
        entries = bands.select("band", bucket.alias("bucket"), "node", "n_shingles")
        n_slices = _num_slices(F.col("size"), F.col("n_shingles"), nodes_per_slice)
        # Materialize so that joins have a plain shuffle on both sides and Spark can split a skewed bucket.
        shared = store(
            _sizes(entries, *_BUCKET_KEY)
            .filter(F.col("size") > 1)
            .select(*_BUCKET_KEY, n_slices.alias("slices"))
        )
        return cls(entries, shared, nodes_per_slice)

    def all_tiles(self) -> DataFrame:
        """Return a plan that compares every pair of nodes in a bucket exactly once."""
        n_slices = F.col("slices")
        return _assign_block_pairs(
            self.entries.join(self.shared, _BUCKET_KEY),
            _assign_slice(n_slices),
            _index_range(n_slices),
        )

    def spanning_tiles(self) -> DataFrame:
        """Pair each slice with itself and its binary tree neighbours, so a node is in at most four block pairs."""
        slice_id = _assign_slice(F.col("slices"))
        neighbours = F.array_distinct(
            F.array(slice_id, F.shiftright(slice_id, 1), 2 * slice_id, 2 * slice_id + 1)
        )
        paired_slices = F.filter(
            neighbours, lambda neighbour: neighbour < F.col("slices")
        )
        return _assign_block_pairs(
            self.entries.join(self.shared, _BUCKET_KEY), slice_id, paired_slices
        )

    def remaining_tiles(self, components: DataFrame) -> DataFrame | None:
        """Return the block pairs that could still merge `components` after `spanning_tiles`, or None if there are none.

        The largest component in a bucket (`core`) is already connected and needs no internal
        comparisons. Non-core nodes are compared with each other and with the core.
        """
        # With only one or two slices, the spanning tree already covers every pair.
        pending_buckets = self.shared.filter(F.col("slices") > 2).select(_BUCKET_KEY)
        if pending_buckets.isEmpty():
            return None
        members = self.entries.join(
            broadcast_if_small(pending_buckets), _BUCKET_KEY, "semi"
        ).join(components, "node", "left")
        members = store(
            members.withColumn("component", F.coalesce("component", "node"))
        )
        disconnected = store(self._divided_buckets(members))
        if disconnected.isEmpty():
            return None

        is_non_core = F.col("component") != F.col("core")
        non_core_slices = F.col("stray_slices")
        core_slices = F.col("core_slices")
        slice_id = F.when(is_non_core, _assign_slice(non_core_slices)).otherwise(
            non_core_slices + _assign_slice(core_slices)
        )
        return _assign_block_pairs(
            members.join(disconnected, _BUCKET_KEY),
            slice_id,
            _index_range(
                F.when(is_non_core, non_core_slices + core_slices).otherwise(
                    non_core_slices
                )
            ),
        )

    def _divided_buckets(self, members: DataFrame) -> DataFrame:
        """Return the `core` component and the core and non-core slice counts of each multi-component bucket."""
        component_sizes = _sizes(members, *_BUCKET_KEY, "component")
        totals = component_sizes.groupBy(_BUCKET_KEY).agg(
            F.max(F.struct("size", "component", "n_shingles")).alias("core"),
            F.sum("size").alias("size"),
            F.sum("n_shingles").alias("n_shingles"),
        )
        core_counts = [F.col("core")[metric] for metric in ("size", "n_shingles")]
        non_core_counts = [
            F.col(metric) - F.col("core")[metric] for metric in ("size", "n_shingles")
        ]
        return totals.filter(F.col("size") > F.col("core.size")).select(
            *_BUCKET_KEY,
            F.col("core.component").alias("core"),
            _num_slices(*core_counts, self.nodes_per_slice).alias("core_slices"),
            _num_slices(*non_core_counts, self.nodes_per_slice).alias("stray_slices"),
        )


def _sizes(entries: DataFrame, *group_cols: str) -> DataFrame:
    return entries.groupBy(*group_cols).agg(
        F.count("*").alias("size"), F.sum("n_shingles").alias("n_shingles")
    )


def _num_slices(nodes: Column, shingles: Column, nodes_per_slice: int) -> Column:
    return F.ceil(F.greatest(nodes / nodes_per_slice, shingles / SHINGLES_PER_SLICE))


def _assign_slice(n_slices: Column) -> Column:
    return F.pmod(F.xxhash64("node"), n_slices)


def _index_range(stop: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), stop - 1)


def _assign_block_pairs(
    members: DataFrame, slice_id: Column, paired_slices: Column
) -> DataFrame:
    """Replicate each member to the block pairs formed by its `slice_id` and each of its `paired_slices`."""
    exploded = members.select(
        *_BUCKET_KEY,
        "node",
        slice_id.alias("slice"),
        F.explode(paired_slices).alias("other"),
    )
    block_pairs = exploded.withColumns(
        {"low": F.least("slice", "other"), "high": F.greatest("slice", "other")}
    )
    return block_pairs.select(*BLOCK_PAIR_KEY, "slice", "node")
