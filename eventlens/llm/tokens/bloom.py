"""A blocked Bloom filter, built in Spark and probed in Arrow UDFs. Each hash maps to one 64-bit word."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, lit, pmod, shiftright

from eventlens.sources.workspace import ScratchTable

# The low 24 bits of a hash select four bit positions, and the remaining bits select the word.
BIT_INDEX_SHIFTS = (0, 6, 12, 18)
WORD_INDEX_SHIFT = 24


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of 64-bit hashes. The false positive rate rises as the filter fills."""

    words: np.ndarray

    @classmethod
    def of(cls, hashes_df: DataFrame, max_bytes: int) -> "BloomFilter":
        """Build a filter from the `hash` column, allocating one word per hash up to `max_bytes`."""
        with ScratchTable(hashes_df, "hashes") as materialized_df:
            words = np.zeros(
                max(1, min(materialized_df.count(), max_bytes // 8)), np.int64
            )
            word_index = pmod(shiftright("hash", WORD_INDEX_SHIFT), lit(len(words)))
            mask_sql = " | ".join(
                f"shiftleft(1L, int((hash >> {shift}) & 63))"
                for shift in BIT_INDEX_SHIFTS
            )
            word_masks = (
                materialized_df.groupBy(word_index)
                .agg(bit_or(expr(mask_sql)))
                .toArrow()
            )
        words[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
        return cls(words)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. False positives are possible; false negatives are not."""
        masks = np.bitwise_or.reduce(
            [1 << (hashes >> shift & 63) for shift in BIT_INDEX_SHIFTS]
        )
        return (
            self.words[(hashes >> WORD_INDEX_SHIFT) % len(self.words)] & masks == masks
        )
