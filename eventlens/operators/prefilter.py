"""Prefilter the rows that a join or aggregation can affect, to avoid shuffling the rest."""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    get,
    lit,
    shiftright,
    xxhash64,
)

from eventlens.operators.projection import with_column_no_pushdown

# Maximum Bloom filter size in 64-bit words (16 MiB). Must be a power of two.
MAX_WORDS = 1 << 21


def _bloom_word_index(hash_value: Column, words: int) -> Column:
    return hash_value.bitwiseAND(words - 1).cast("int")


def _bloom_bit_mask(hash_value: Column) -> Column:
    bit_positions = (
        shiftright(hash_value, shift).bitwiseAND(63).cast("int")
        for shift in (46, 52, 58)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def bloom_might_contain(keys_df: DataFrame, *columns: Column) -> Column:
    """Return a predicate that is true if `columns` may match a row of `keys_df`, nulls included.

    This eagerly reads `keys_df` into a Bloom filter of bounded size. There are no false negatives,
    but the false positive rate grows with the number of keys, so an exact check must follow.
    """
    key_hash = xxhash64(*keys_df.columns)
    word_masks = (
        keys_df.groupBy(_bloom_word_index(key_hash, MAX_WORDS))
        .agg(bit_or(_bloom_bit_mask(key_hash)))
        .toArrow()
    )
    num_words = min(MAX_WORDS, 1 << (word_masks.num_rows // 2).bit_length())
    words = np.zeros(num_words, np.int64)
    np.bitwise_or.at(
        words, word_masks[0].to_numpy() % num_words, word_masks[1].to_numpy()
    )

    # A scalar subquery sends the filter to every task without inlining it in the query plan.
    filter_table = pa.table({"words": pa.ListArray.from_arrays([0, num_words], words)})
    bloom_filter = keys_df.sparkSession.createDataFrame(filter_table).scalar()
    probe_hash = xxhash64(
        *(c.cast(f.dataType) for c, f in zip(columns, keys_df.schema, strict=True))
    )
    return (
        bitwise_not(
            get(bloom_filter, _bloom_word_index(probe_hash, num_words))
        ).bitwiseAND(_bloom_bit_mask(probe_hash))
        == 0
    )


def split(df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows where `condition` is true and rows where it is false or null."""
    flagged = with_column_no_pushdown(df, "_meets", condition.eqNullSafe(True))
    return flagged.filter("_meets").drop("_meets"), flagged.filter("NOT _meets").drop(
        "_meets"
    )
