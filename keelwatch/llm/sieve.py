"""A fixed-size Bloom filter that lets a task skip most rows that a later join would discard."""

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The largest prime below 2 ** 26, which gives an 8 MiB bitmap regardless of the number of keys.
BLOOM_FILTER_BITS = 67_108_859


@dataclass(frozen=True)
class Sieve:
    """A broadcast single-hash Bloom filter. It has no false negatives; false positives grow with the key count."""

    bits: Broadcast

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "Sieve":
        words = _build_bitmap_words(df, key).toArrow()
        bitmap = np.zeros(BLOOM_FILTER_BITS // 64 + 1, np.int64)
        bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
        return cls(df.sparkSession.sparkContext.broadcast(bitmap))

    def passes(self, keys: np.ndarray) -> np.ndarray:
        bit_index = keys.view(np.int64) % BLOOM_FILTER_BITS
        return (self.bits.value[bit_index >> 6] >> (bit_index & 63) & 1).astype(bool)


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str, *, passing: bool = True
) -> DataFrame:
    """Return the rows that pass a Spark-native Bloom filter of `keys_df`, or the rest if `passing` is false."""
    words_df, (word_index, bit_mask) = _build_bitmap_words(
        keys_df, key
    ), _word_index_and_mask(key)
    might_contain = (word_index == words_df["word"]) & (
        bit_mask.bitwiseAND(words_df["bits"]) != 0
    )
    return df.join(
        F.broadcast(words_df), might_contain, "left_semi" if passing else "left_anti"
    )


def _build_bitmap_words(keys_df: DataFrame, key: str) -> DataFrame:
    word_index, bit_mask = _word_index_and_mask(key)
    return keys_df.groupBy(word_index.alias("word")).agg(
        F.bit_or(bit_mask).alias("bits")
    )


def _word_index_and_mask(key: str) -> tuple[Column, Column]:
    bit_index_sql = f"int(pmod(`{key}`, {BLOOM_FILTER_BITS}))"
    return F.expr(f"{bit_index_sql} div 64"), F.expr(
        f"shiftleft(1L, {bit_index_sql} % 64)"
    )
