"""Hot key detection and skew-aware joins.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a shuffle. A join
against an aggregate on the same key doesn't qualify, and that is the most common pattern in this project:
readings joined to a per-machine summary, or requests joined to the state of their target.

This is also the only module that uses broadcast hints, and only for a fixed-size filter or after checking the
size against the session's `spark.sql.autoBroadcastJoinThreshold`.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StringType, StructType

from keelwatch.operators.scratch import checkpoint_with_metrics

MAX_GROUP_ROWS_SETTING = "spark.keelwatch.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000

# Maximum number of hot keys to list individually. Above this, every key is treated as hot.
MAX_LISTED_KEYS = 1_000

# Expected number of sampled rows for a key at the `max_group_rows` limit; determines the sample fraction.
SAMPLED_ROWS_AT_LIMIT = 100

# Conservative size estimate for one fixed-width field in a broadcast hash table.
FIXED_FIELD_BYTES = 16

# Size of the `sift_by_day` bitmap filter: 64-bit words per day, and number of day buckets (4 MB at most).
SIEVE_WORDS, SIEVE_DAYS = 256, 1_024


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task should process."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def sample_keys(rows: DataFrame, count: str | None = None) -> DataFrame:
    """Return a sample just large enough for `detect_hot_keys_in_sample` to detect hot keys.

    `count` names an optional weight column: each row is sampled as if it occurred that many times.
    """
    if count:
        num_copies = F.floor(
            F.col(count) * _sample_fraction(rows.sparkSession) + F.rand(seed=0)
        ).cast("int")
        return rows.withColumn(
            count, F.explode(F.array_repeat(F.lit(1), num_copies))
        ).drop(count)
    return rows.sample(_sample_fraction(rows.sparkSession), seed=0)


def detect_hot_keys_in_sample(sample: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the hot keys in a sample from `sample_keys`, or None if there are none.

    The predicate affects only the execution strategy, not the result, so an estimate is sufficient.
    """
    hot_hashes = _find_hot_key_hashes(sample, keys)
    if len(hot_hashes) > MAX_LISTED_KEYS:
        return F.lit(True)
    return F.xxhash64(*keys).isin(hot_hashes) if hot_hashes else None


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Sample `rows` and return a predicate matching the hot keys, or None if there are none."""
    return detect_hot_keys_in_sample(sample_keys(rows.select(*keys)), keys)


def join_dimension(
    facts: DataFrame, dimension: DataFrame, key: str | list[str], how: str = "left"
) -> DataFrame:
    """Join facts to a possibly aggregated dimension, keeping the join eligible for AQE skew handling.

    `coalesce` moves no rows here. It hides the dimension's existing key partitioning from the planner, so each
    side gets its own shuffle and AQE can split a hot key, including null, across several tasks.
    """
    return facts.join(
        dimension.coalesce(shuffle_partitions(facts.sparkSession)), key, how
    )


def prefilter_by_ids(rows: DataFrame, ids: DataFrame, at_most: int) -> DataFrame:
    """Drop unmatched rows before a join, provided that `at_most` numeric IDs fit the broadcast threshold."""
    if at_most * FIXED_FIELD_BYTES * len(ids.columns) > _broadcast_threshold_bytes(
        rows.sparkSession
    ):
        return rows
    return rows.join(F.broadcast(ids), ids.columns, "left_semi")


def sift_by_day(rows: DataFrame, wanted: DataFrame, key: str, day: str) -> DataFrame:
    """Prefilter rows before a shuffle, using a Bloom-style filter of the (key, day) pairs in `wanted`.

    The filter's size is bounded regardless of the number of pairs, and false positives are possible. Each day has
    its own bitmap, so a day that matches every key doesn't saturate the filter for the other days.
    """
    word_index = F.pmod(F.unix_date(day), F.lit(SIEVE_DAYS)) * SIEVE_WORDS + F.pmod(
        F.hash(key), F.lit(SIEVE_WORDS)
    )
    mask = F.expr(f"shiftleft(1L, int(pmod(xxhash64(`{key}`), 64)))")
    bitmap = wanted.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    return rows.join(
        F.broadcast(bitmap),
        (word_index == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) != 0),
        "left_semi",
    )


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    tallies: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a dimension with few rows per key, salting the hot keys in `facts`.

    The salt is derived from the input partition ID, which separates identical rows and is stable across retries.
    `how` must not preserve unmatched dimension rows, and key types must match on both sides. With more than
    `MAX_LISTED_KEYS` hot keys, skew handling is left to AQE. Pass `tallies`, pre-aggregated fact counts in a
    `count` column, to avoid scanning `facts` for hot keys.
    """
    sample = (
        sample_keys(facts.select(*keys))
        if tallies is None
        else sample_keys(tallies, "count")
    )
    hot_hashes = _find_hot_key_hashes(sample, keys)
    if not hot_hashes or len(hot_hashes) > MAX_LISTED_KEYS:
        return join_dimension(facts, dimension, list(keys), how)
    is_hot = F.xxhash64(*keys).isin(hot_hashes)
    num_salts = shuffle_partitions(facts.sparkSession)
    salted_facts = facts.withColumn(
        "_salt", F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    )
    max_salt = F.when(is_hot, num_salts - 1).otherwise(0)
    salted_dimension = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), max_salt))
    )
    return salted_facts.join(salted_dimension, [*keys, "_salt"], how).drop("_salt")


def join_summary(
    facts: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sift: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    tallies: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a computed summary, broadcasting it to avoid a shuffle if it is small enough.

    The planner doesn't know an aggregate's size until it has already shuffled the facts, so the summary is
    checkpointed and measured first. If it exceeds the session's broadcast threshold, a salted join is used.
    In that case, the optional `sift(facts, summary)` callback prefilters facts that the caller doesn't need.
    `tallies` has the same meaning as in `salted_join` and goes through the same prefilter.
    """
    summary, metrics = checkpoint_with_metrics(
        summary, size=F.sum(_estimate_row_bytes(summary.schema))
    )
    if (metrics["size"] or 0) <= _broadcast_threshold_bytes(facts.sparkSession):
        return facts.join(F.broadcast(summary), list(keys), how)
    if sift and tallies is not None:
        tallies = sift(tallies, summary)
    return salted_join(
        sift(facts, summary) if sift else facts, summary, keys, how, tallies
    )


def _find_hot_key_hashes(sample: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hot key hashes, capped at `MAX_LISTED_KEYS + 1` so that callers can detect overflow."""
    threshold = max_group_rows(sample.sparkSession) * _sample_fraction(
        sample.sparkSession
    )
    counts = sample.groupBy(F.xxhash64(*keys).alias("fingerprint")).count()
    return [
        row.fingerprint
        for row in counts.filter(F.col("count") > threshold).take(MAX_LISTED_KEYS + 1)
    ]


def _sample_fraction(spark: SparkSession) -> float:
    return min(1.0, SAMPLED_ROWS_AT_LIMIT / max_group_rows(spark))


def _estimate_row_bytes(schema: StructType) -> Column:
    row_bytes = F.lit(FIXED_FIELD_BYTES * len(schema))
    for field in schema:
        if isinstance(field.dataType, StringType):
            row_bytes += F.zeroifnull(F.octet_length(field.name))
        elif not isinstance(field.dataType, AtomicType):
            row_bytes += F.zeroifnull(F.octet_length(F.to_json(field.name)))
    return row_bytes


def _broadcast_threshold_bytes(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
