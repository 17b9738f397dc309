import operator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from keelwatch.llm.arrays import WHITESPACE, Words, build_normalization_table
from keelwatch.llm.columns import prefix_scan
from keelwatch.llm.parcels import compress_columns, unpack
from keelwatch.llm.sieve import BLOOM_FILTER_BITS, Sieve


def test_column_compression_is_lossless():
    columns = [
        np.array([-1, 0, 2**62]),
        np.array([], int),
        np.zeros(3, int),
        np.array([True]),
        np.int32([-5, 300]),
    ]
    assert [column.tolist() for column in unpack(compress_columns(*columns))] == [
        column.tolist() for column in columns
    ]


def test_word_hashes_match_iff_normalized_words_match():
    words = [
        prefix + "x" * size + suffix
        for size in range(1, 30)
        for prefix in ("", "y")
        for suffix in ("", "\0", "y")
    ]
    hashes = Words.of(
        pa.array([" ".join(words), "", "\n".join(words).upper()]),
        build_normalization_table(WHITESPACE),
    ).hashes.tolist()
    assert hashes[: len(words)] == hashes[len(words) :] and len(set(hashes)) == len(
        words
    )


def test_bloom_filter_accepts_members_with_few_false_positives(spark):
    members = [-(2**63), -1, 0, 63, BLOOM_FILTER_BITS - 1, 2**63 - 1]
    bloom_filter = Sieve.of(
        spark.createDataFrame([(key,) for key in members], "key long"), "key"
    )
    assert (
        bloom_filter.passes(np.array(members)).all()
        and not bloom_filter.passes(np.arange(64, 10_000)).any()
    )


def test_prefix_scan_accumulates_across_chunk_boundaries(spark):
    arrays = [list(range(size)) for size in (0, 1, 256, 257, 1_000)]
    df = spark.createDataFrame([(numbers,) for numbers in arrays], "numbers array<int>")
    actual = [
        row[0]
        for row in df.select(prefix_scan(F.col("numbers"), operator.add)).collect()
    ]
    assert actual == [list(accumulate(numbers, initial=0)) for numbers in arrays]
