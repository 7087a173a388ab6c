"""Equi-joins for nullable and skewed join keys."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from feedmart.operators.key_filter import KeyFilter

ROWS_PER_SALT = 50_000
MAX_SALTED_KEYS = 10_000
MAX_BROADCAST_KEYS = 1_000_000
MAX_KEY_RANGES = 64
MIN_DENSE_KEYS = 100_000
BYTES_PER_DENSE_KEY = 1024

_PREFIX_LENGTHS = range(21)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match each other, as in GROUP BY."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    census: DataFrame | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Perform a null-safe join, salting hot keys to handle skew in `facts`.

    Hot keys are detected by counting key hashes. Their fact rows are salted with a hash of `spread_by`,
    which should have high cardinality within a key, and only their lookup rows are replicated per salt.
    The broadcast table holds a hash and a salt count for at most `MAX_SALTED_KEYS` keys. Keys beyond
    that limit join unsalted, with the same result, and each holds under 1/`MAX_SALTED_KEYS` of the facts.

    If `facts` is expensive to compute twice, pass a cheaper DataFrame with a similar key distribution
    as `census` to count instead. It affects only partition balance, never the result.
    """
    key_hash = _key_hash(facts, keys)
    hot_keys = (
        (facts if census is None else census)
        .groupBy(key_hash.alias("_heavy_hash"))
        .agg(F.ceil(F.count("*") / rows_per_salt).alias("_salts"))
        .filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"), "_heavy_hash")
        .limit(MAX_SALTED_KEYS)
    )
    num_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(rows: DataFrame, salt: Column) -> DataFrame:
        joined = rows.join(
            F.broadcast(hot_keys), key_hash == F.col("_heavy_hash"), "left"
        )
        return joined.withColumn("_salt", salt).drop("_heavy_hash", "_salts")

    salted_facts = add_salt(facts, F.pmod(F.xxhash64(*spread_by), num_salts))
    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return join_null_safe(salted_facts, replicated_lookup, [*keys, "_salt"], how).drop(
        "_salt"
    )


def anti_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Perform a null-safe anti join when `keys` is too large to broadcast, shuffling only Bloom filter matches.

    `keys` must contain only the key columns, with the same names and types as in `rows`.
    """
    key_filter = KeyFilter.of(keys)
    key_cols = keys.columns
    false_positives = join_null_safe(
        key_filter.matching(rows, *key_cols), keys, key_cols, "anti"
    )
    return key_filter.others(rows, *key_cols).unionByName(false_positives)


def prefilter_by_keys(
    rows: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    max_broadcast: int = MAX_BROADCAST_KEYS,
    stored_bytes: int | None = None,
) -> DataFrame:
    """Filter `rows` to the keys in `keys_df` without shuffling `rows`. May return false positives.

    Range predicates on the first key column are pushed down to the scan, so Parquet can skip row groups
    and pages of a table sorted by that column. If `keys_df` has at most `max_broadcast` rows, a broadcast
    semi join removes the remaining non-matches; otherwise an approximate `KeyFilter` is applied.

    Range pruning is skipped when the keys are dense relative to the `stored_bytes` of `rows`, because
    a full scan is then cheaper than computing and evaluating the ranges.
    """
    keys_df = keys_df.select(
        *(F.col(key).cast(rows.schema[key].dataType) for key in keys)
    )
    if stored_bytes is not None and keys_df.count() > max(
        MIN_DENSE_KEYS, stored_bytes / BYTES_PER_DENSE_KEY
    ):
        return KeyFilter.of(keys_df).matching(rows, *keys)
    ranges = _compute_value_ranges(keys_df, keys[0])
    first_key = F.col(keys[0])
    range_predicates = (
        first_key.isNull() if low is None else first_key.between(low, high)
        for low, high, _ in ranges
    )
    candidates = rows.filter(reduce(or_, range_predicates, F.lit(False)))
    if sum(count for *_, count in ranges) > max_broadcast:
        return KeyFilter.of(keys_df).matching(candidates, *keys)
    return join_null_safe(candidates, F.broadcast(keys_df), keys, "semi")


def _compute_value_ranges(rows: DataFrame, column: str) -> list[Row]:
    """Return the min, max and row count for up to roughly `MAX_KEY_RANGES` ranges of `column`.

    Values are grouped by the longest prefix that stays within the limit, so outliers get their own ranges.
    """
    prefixes = [
        F.substring(F.col(column).cast("string"), 1, length)
        for length in _PREFIX_LENGTHS
    ]
    cardinalities = rows.agg(
        *(F.approx_count_distinct(prefix, 0.2) for prefix in prefixes)
    ).first()
    prefix = [
        prefix
        for prefix, cardinality in zip(prefixes, cardinalities)
        if cardinality <= MAX_KEY_RANGES
    ][-1]
    ranges = rows.groupBy(prefix.alias("_prefix")).agg(
        F.min(column), F.max(column), F.count("*")
    )
    return ranges.drop("_prefix").collect()


def _key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the keys after casting them to their types in `rows`, so both sides of a join hash identically."""
    return F.xxhash64(*(F.col(key).cast(rows.schema[key].dataType) for key in keys))
