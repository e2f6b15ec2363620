"""A bounded-size Bloom filter that drops non-matching rows before a join's shuffle."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeloom.scaling.checkpoints import checkpoint_and_measure

# Each slot is one row holding 64 bits. Beyond about 50 million keys the false positive rate climbs,
# which increases shuffle volume but never changes a result.
MAX_SLOTS = 1 << 22

# The low bits of a hash select the slot; the six bits at each of these offsets select a bit in it.
_BIT_OFFSETS = (34, 40, 46, 52, 58)


@dataclass(frozen=True)
class Sieve:
    """A blocked Bloom filter over 64-bit hashes: no false negatives, few false positives."""

    slots: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame, hash_col: Column, expected_keys: int) -> "Sieve":
        """Build a filter from ``hash_col``, sized for about ``expected_keys`` distinct hashes."""
        size = min(MAX_SLOTS, 1 << max(12, expected_keys.bit_length() - 1))
        slot = hash_col.bitwiseAND(size - 1).alias("_slot")
        slots = df.groupBy(slot).agg(F.bit_or(_bit_mask(hash_col)).alias("_bits"))
        return cls(checkpoint_and_measure(slots).frame, size)

    def sift(self, df: DataFrame, hash_col: Column) -> DataFrame:
        """Return the rows of ``df`` whose hash might be in the filter."""
        hashed = df.withColumn("_hash", hash_col)
        mask = _bit_mask(F.col("_hash"))
        same_slot = F.col("_hash").bitwiseAND(self.size - 1) == F.col("_slot")
        all_bits_set = F.col("_bits").bitwiseAND(mask) == mask
        return hashed.join(F.broadcast(self.slots), same_slot & all_bits_set).select(
            *df.columns
        )

    def in_tasks(self) -> Callable[[np.ndarray], np.ndarray]:
        """Broadcast the filter and return a membership test for use in Python tasks.

        The test takes unsigned hashes and returns the indices of those that might be in the filter.
        """
        populated_slots = self.slots.toArrow()
        bitset = np.zeros(self.size, np.int64)
        bitset[populated_slots["_slot"].to_numpy()] = populated_slots[
            "_bits"
        ].to_numpy()
        broadcast_bitset = self.slots.sparkSession.sparkContext.broadcast(
            bitset.view(np.uint64)
        )

        def find_candidates(hashes: np.ndarray) -> np.ndarray:
            bits = broadcast_bitset.value[
                hashes.view(np.int64) & (len(broadcast_bitset.value) - 1)
            ]
            indices = np.flatnonzero(bits)
            for shift in _BIT_OFFSETS:
                indices = indices[
                    bits[indices] >> (hashes[indices] >> shift & 63) & 1 > 0
                ]
            return indices

        return find_candidates


def _bit_mask(hash_col: Column) -> Column:
    one = F.lit(1).cast("bigint")
    positions = (
        F.shiftright(hash_col, shift).bitwiseAND(63).cast("int")
        for shift in _BIT_OFFSETS
    )
    return reduce(
        Column.bitwiseOR, (F.call_function("shiftleft", one, pos) for pos in positions)
    )
