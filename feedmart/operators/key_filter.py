"""A broadcast Bloom filter for filtering rows by key without shuffling them."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.sources.scratch import materialize

FILTER_WORDS = 2**20


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter stored as at most `FILTER_WORDS` (word index, bitmask) rows, so it can always be broadcast.

    There are no false negatives, even for null keys. The false positive rate is about 1% at three
    million keys and 50% at forty million. Rows with equal keys always get the same result.
    """

    words: DataFrame

    @classmethod
    def of(cls, keys: DataFrame) -> "KeyFilter":
        """Build a filter from `keys`, which may contain duplicates. Lookups must use the same column types."""
        word_index, mask = _word_index_and_mask(*keys.columns)
        return cls(
            keys.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
        )

    def stored(self) -> "KeyFilter":
        """Return a materialized copy of the filter for reuse across jobs."""
        return KeyFilter(materialize(self.words))

    def matching(self, rows: DataFrame, *key: Column | str) -> DataFrame:
        """Return the rows whose key may be in the filter, including false positives."""
        return self._join(rows, key, "semi")

    def others(self, rows: DataFrame, *key: Column | str) -> DataFrame:
        """Return the rows whose key is definitely not in the filter (the complement of `matching`)."""
        return self._join(rows, key, "anti")

    def _join(
        self, rows: DataFrame, key: tuple[Column | str, ...], how: str
    ) -> DataFrame:
        word_index, mask = _word_index_and_mask(*key)
        might_contain = (word_index == F.col("_word")) & (
            F.col("_bits").bitwiseAND(mask) == mask
        )
        return rows.join(F.broadcast(self.words), might_contain, how)


def _word_index_and_mask(*key: Column | str) -> tuple[Column, Column]:
    """Return a key's word index and two-bit mask, derived from separate parts of one hash."""
    key_hash = F.xxhash64(*key)
    offsets = (
        F.shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (52, 58)
    )
    first_bit, second_bit = (
        F.call_function("shiftleft", F.lit(1).cast("long"), offset)
        for offset in offsets
    )
    return F.pmod(key_hash, F.lit(FILTER_WORDS)), first_bit.bitwiseOR(second_bit)
