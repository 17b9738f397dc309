"""Exact quantiles for groups that are too large for a single task.

Spark's `percentile` and `median` collect every distinct value of a group in one buffer. This module works on a
histogram instead, using cumulative counts to look up the value at a given rank.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.functions.numbers import floor_divide
from keelwatch.operators.ordering import OrderedGroups
from keelwatch.operators.scratch import checkpoint_with_metrics


def with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add the columns required by the quantile aggregates to a histogram with one row per group and value.

    Rows with a null value are not ranked, but are retained to preserve their group and counts.
    """
    histogram, metrics = checkpoint_with_metrics(histogram, bins=F.count("*"))
    groups = OrderedGroups.of(histogram, keys, [value_col], at_most=metrics["bins"])
    weight = F.when(F.col(value_col).isNotNull(), F.col(count_col)).otherwise(0)
    cumulative = groups.scan(
        histogram, running={"_through": weight}, overall={"_size": weight}
    )
    return cumulative.withColumn("_value", F.col(value_col))


def percentile_by_rank(percent: int) -> Column:
    """Return the value at 0-based rank floor(n * percent / 100), or null for a group with no values.

    Unlike `percentile_disc`, this picks the upper neighbour when n * percent / 100 is an integer.
    """
    size = F.col("_size")
    return _value_at_rank(F.least(floor_divide(size * percent, 100), size - 1))


def median() -> Column:
    """Return the exact median, averaging the two middle values when the count is even."""
    size = F.col("_size")
    return (
        _value_at_rank(floor_divide(size - 1, 2))
        + _value_at_rank(floor_divide(size, 2))
    ) / 2


def _value_at_rank(rank: Column) -> Column:
    return F.min(F.when(F.col("_through") > rank, F.col("_value")))
