"""Mix sources to target weights with systematic sampling, using only DataFrame operations.

Within a source, the cumulative sum of expected copies, shifted by one random offset, assigns each
document an interval. A document is emitted once per integer in its interval, so it always gets the
floor of its expected count, plus one more copy with probability equal to the fractional part.
Sorting documents by size keeps a source's word count within one document's size of its target.

Prefix sums are computed over balanced range partitions, so a source of any size is spread across all
tasks. The sources table is never collected or explicitly broadcast: it may have one row per web domain.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.functions.ratios import sum_or_zero
from feedmart.llm.frames import join_fields, store, sanitize_text, unique_column_name
from feedmart.llm.words import NON_WHITESPACE_WORD_PATTERN
from feedmart.operators.joins import join_null_safe, salted_join
from feedmart.operators.running import sum_after, sum_before, with_running_aggregates

# Decimal addition is exact, so the sample does not depend on partition boundaries.
_DECIMAL_TYPE = "decimal(24,12)"


def word_count() -> Column:
    """Count the words in `text`, split on ASCII whitespace. Null text counts as 0."""
    return F.regexp_count(sanitize_text(), F.lit(NON_WHITESPACE_WORD_PATTERN)).cast(
        "long"
    )


def assign_weights_round_robin(
    sources: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign each source a `weight` round-robin, ordering names by code point with nulls last."""
    sort_keys = sources.select(
        "source", F.col("source").isNull().alias("unnamed"), F.lit(1).alias("one")
    )
    ranked = with_running_aggregates(
        sort_keys, [], ["unnamed", "source"], place=sum_before("one")
    )
    weight = F.lit([float(weight) for weight in weights])[
        (F.col("place") % len(weights)).cast("int")
    ]
    return store(
        join_null_safe(
            sources.drop("weight"),
            ranked.select("source", weight.alias("weight")),
            ["source"],
        )
    )


def compute_source_targets(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Return `source`, `source_size` and `target` for `sources`, which must have a `weight` column.

    A total of `budget` times the combined source size is allocated by weight. Each target is capped
    at `max_epochs` times its source's size, and the excess is redistributed until no target exceeds
    its cap. Sources with a null or non-positive weight get a target of 0.
    """
    source_weights = sources.select(
        "source",
        "source_size",
        F.greatest(F.col("weight").cast(_DECIMAL_TYPE), F.lit(0)).alias("weight"),
    )
    weighted = source_weights.filter(F.col("weight") > 0).withColumn(
        "room", F.col("source_size") / F.col("weight")
    )
    cumulative = with_running_aggregates(
        weighted,
        [],
        ["room", "source"],
        full=sum_before("source_size"),
        rest=sum_after("weight"),
    )
    # Water-filling: sources reach their caps in this order. Capping too few or too many only lowers
    # the words per unit of weight for the others, so the correct level is the maximum.
    word_budget = budget * (source_weights.agg(F.sum("source_size")).first()[0] or 0)
    candidate_levels = (word_budget - float(max_epochs) * F.col("full")) / (
        F.col("weight") + F.col("rest")
    )
    level = cumulative.agg(F.max(candidate_levels)).first()[0] or 0.0
    target = F.least(float(max_epochs) * F.col("source_size"), level * F.col("weight"))
    return source_weights.select("source", "source_size", target.alias("target"))


def sample_copy_counts(
    documents: DataFrame, target_fn: Callable[[DataFrame], DataFrame], seed: int = 0
) -> DataFrame:
    """Add `source_size`, `target` and sampled `copies` to `documents` (`doc_id`, `source`, `size`).

    `target_fn` takes `source` and `source_size` rows and adds a `target`, like `compute_source_targets`.

    A null source is its own group. Sources with no target or no words get no copies. Documents with
    a zero or null size are sampled normally but contribute no words. Size ties are broken by a hash
    of the ID, so results are reproducible regardless of partitioning. Rows that also share an ID are
    sampled individually and may swap copy counts between runs. Empty input returns no rows.
    """
    row_id_col = unique_column_name(documents, "row")
    indexed = store(documents.withColumn(row_id_col, F.monotonically_increasing_id()))
    hashed = indexed.select(
        "source",
        "size",
        F.xxhash64(F.lit(seed), "doc_id").alias("lot"),
        F.col(row_id_col).alias("key"),
    )
    targets = target_fn(
        store(hashed.groupBy("source").agg(sum_or_zero("size").alias("source_size")))
    )

    sampling_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    with_targets = salted_join(
        hashed,
        targets.select("source", "source_size", "target"),
        ["source"],
        ["key"],
        "left",
    )
    with_targets = store(
        with_targets.withColumn("expected", sampling_rate.cast(_DECIMAL_TYPE))
    )
    cumulative = with_running_aggregates(
        with_targets, ["source"], ["size", "lot", "key"], before=sum_before("expected")
    )

    offset = (F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(10**9)) / 10**9).cast(
        _DECIMAL_TYPE
    )
    interval_start = F.col("before") + offset
    copies = (
        F.floor(interval_start + F.col("expected")) - F.floor(interval_start)
    ).cast("long")
    copy_counts = cumulative.select(
        "key", "source_size", "target", copies.alias("copies")
    )
    return join_fields(indexed, F.col(row_id_col), copy_counts).drop(row_id_col)


def explode_copies(copy_counts: DataFrame) -> DataFrame:
    """Explode the output of `sample_copy_counts` into one row per copy, with a 1-based `copy` index."""
    sampled = copy_counts.filter(F.col("copies") > 0)
    return sampled.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
