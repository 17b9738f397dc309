"""Estimate the bucket count and detect hot keys for a corpus-wide shuffle."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.llm.arrays import rebatch_by_size, mix64

LoadEstimator = Callable[
    [pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray | float]]
]
"""Takes a batch and yields the keys, source row indices and loads of its shuffle records."""

MIN_BUCKETS = 8
# Texts of at least this size are always sampled. Shorter ones are sampled with probability proportional to size.
SAMPLED_BYTES = 1 << 20
# A key is hot if its load exceeds both this fraction of a bucket and a millionth of the total load, which caps
# the hot key broadcast at 8 MB.
HOT_SHARE, MAX_HOT_KEYS = 1 / 16, 1_000_000


@dataclass(frozen=True)
class Routes:
    """Partitioning plan estimated from a sample. Sampling error affects record placement only, never correctness."""

    buckets: int
    hot_keys: Broadcast

    @classmethod
    def estimate(
        cls, texts: DataFrame, estimate_loads: LoadEstimator, bucket_load: int
    ) -> "Routes":
        def sum_loads_by_key(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_size(batches):
                for keys, rows, load in estimate_loads(batch):
                    unique_keys, inverse = np.unique(
                        keys.view(np.int64), return_inverse=True
                    )
                    weighted_loads = np.bincount(
                        inverse, load / batch["chance"].to_numpy()[rows]
                    )
                    yield pa.record_batch(
                        {"key": unique_keys, "load": weighted_loads.astype(float)}
                    )

        sample_prob = F.least((F.octet_length("text") + 1) / SAMPLED_BYTES, F.lit(1.0))
        uniform_hash = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / (1 << 40)
        load_by_key = (
            texts.withColumn("chance", sample_prob)
            .filter(uniform_hash < F.col("chance"))
            .mapInArrow(sum_loads_by_key, "key long, load double")
            .groupBy("key")
            .agg(F.sum("load").alias("load"))
        )
        hot_threshold = F.greatest(
            load_by_key.agg(F.sum("load")).scalar() / MAX_HOT_KEYS,
            F.lit(HOT_SHARE * bucket_load),
        )
        hot_key = F.when(F.col("load") > hot_threshold, F.col("key"))
        totals = (
            load_by_key.withColumn("hot_key", hot_key)
            .groupBy("hot_key")
            .agg(F.sum("load").alias("load"))
            .toArrow()
        )
        n_buckets = max(
            MIN_BUCKETS, math.ceil(totals["load"].to_numpy().sum() / bucket_load)
        )
        hot_keys = np.sort(totals["hot_key"].drop_null().to_numpy())
        return cls(n_buckets, texts.sparkSession.sparkContext.broadcast(hot_keys))

    def is_hot(self, keys: np.ndarray) -> np.ndarray:
        hot_keys = self.hot_keys.value
        keys = keys.view(np.int64)
        return (
            hot_keys.take(np.searchsorted(hot_keys, keys), mode="clip") == keys
            if len(hot_keys)
            else np.zeros(len(keys), bool)
        )

    def bucket_of(self, keys: np.ndarray) -> np.ndarray:
        return (mix64(keys.view(np.uint64)) % np.uint64(self.buckets)).view(np.int64)
