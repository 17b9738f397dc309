"""Row numbers, running totals and lagged values that avoid sorting a large group in a single task."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelwatch.operators.reshape import alias_columns, union_all
from keelwatch.operators.scratch import checkpoint
from keelwatch.operators.skew import find_hot_keys, max_group_rows, shuffle_partitions

SortOrder = Sequence[Column | str]
Measures = Mapping[str, Column]

# Number of low bits in which monotonically_increasing_id stores the row index within a partition.
ROW_INDEX_BITS = 33

# Each `first_per_key` task sorts up to roughly this multiple of `max_group_rows`.
GROUPS_PER_RANGE = 10


def top_n(df: DataFrame, order_by: SortOrder, count: int, offset: int = 0) -> DataFrame:
    """Return the first `count` rows after `offset`, with their row number in `posicao`.

    A top-k sort sends all `offset + count` rows to a single task, so deep pages use distributed row numbering.
    """
    if offset + count > max_group_rows(df.sparkSession):
        page = with_row_numbers(df, order_by, "posicao").filter(
            F.col("posicao").between(offset + 1, offset + count)
        )
        return page.withColumn(
            "posicao", (F.col("posicao") - offset).cast("int") + offset
        )
    top_rows = df.orderBy(*order_by).offset(offset).limit(count)
    return top_rows.withColumn(
        "posicao", F.row_number().over(Window.orderBy(*order_by)) + offset
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, count: int
) -> DataFrame:
    """Return the first `count` rows of each group, with their row number in `posicao`.

    For a `count` of up to 1,000, Spark also applies the limit map-side, so a hot group shuffles only that many
    rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("posicao", row_number).filter(F.col("posicao") <= count)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    return top_n_per_group(df, keys, order_by, 1).drop("posicao")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, at_most: int
) -> DataFrame:
    """Deduplicate mostly unique keys like `first_per_group`, with the output range-partitioned and sorted by key.

    A map-side limit would sort every input split to remove very few rows, so it is applied only to hot keys.
    The partition count scales with `at_most`, an upper bound on the row count, which keeps task size bounded.
    """
    spark = df.sparkSession
    num_groups = ceil(at_most / max_group_rows(spark))
    if num_groups > 1 and (is_hot := find_hot_keys(df, keys)) is not None:
        df = df.filter(~is_hot).unionByName(
            first_per_group(df.filter(is_hot), keys, order_by)
        )
    num_partitions = max(
        ceil(num_groups / GROUPS_PER_RANGE),
        min(num_groups, spark.sparkContext.defaultParallelism),
        1,
    )
    return first_per_group(df.repartitionByRange(num_partitions, *keys), keys, order_by)


def with_row_numbers(
    df: DataFrame, order_by: SortOrder, output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers by sorting range partitions and offsetting each by the row count before it."""
    indexed = _materialize_sorted_partitions(df.repartitionByRange(*order_by), order_by)
    sizes = dict(indexed.groupBy("_slice").count().collect())
    offsets = accumulate(
        (sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))),
        initial=start,
    )
    offset = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice]")
    return indexed.withColumn(output_col, offset + F.col("_index")).drop(
        "_slice", "_index"
    )


@dataclass(frozen=True, eq=False)
class OrderedGroups:
    """Skew-aware window functions over groups of any size.

    Regular groups use a plain window. Hot groups are range-partitioned and each partition is windowed separately,
    preceded by a seed row that summarizes the rest of its group. `order` must be a total order within each group.
    """

    keys: Sequence[str]
    order: SortOrder
    is_hot: Column | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: SortOrder,
        at_most: int | None = None,
    ) -> "OrderedGroups":
        """Detect hot keys once and return an instance reusable for `df` and any DataFrame derived from it.

        Detection is skipped if `at_most`, an upper bound on the row count, is within the limit for a single task.
        """
        is_small = at_most is not None and at_most <= max_group_rows(df.sparkSession)
        return cls(keys, order_by, None if is_small else find_hot_keys(df, keys))

    def scan(
        self,
        df: DataFrame,
        running: Measures | None = None,
        overall: Measures | None = None,
        previous: Measures | None = None,
    ) -> DataFrame:
        """Add one window column per measure.

        `running` gives the cumulative sum including the current row, `overall` the group total, and `previous`
        the last non-null value before the current row.
        """
        running = running or {}
        overall = overall or {}
        previous = previous or {}
        df = df.withColumns({**running, **overall, **previous})
        measure_names = list(running), list(overall), list(previous)
        if self.is_hot is None:
            return _apply_window_functions(df, self.keys, self.order, *measure_names)
        regular_groups = _apply_window_functions(
            df.filter(~self.is_hot), self.keys, self.order, *measure_names
        )
        return regular_groups.unionByName(
            self._in_slices(df.filter(self.is_hot), *measure_names)
        )

    def positions(self, df: DataFrame, size: str | None = None) -> DataFrame:
        """Add the 1-based row number within each group as `posicao`; `size` names an optional group size column."""
        numbered = self.scan(
            df, {"posicao": F.lit(1)}, {size: F.lit(1)} if size else None
        )
        return numbered.withColumn("posicao", F.col("posicao").cast("int"))

    def _in_slices(
        self, df: DataFrame, running: list[str], overall: list[str], previous: list[str]
    ) -> DataFrame:
        num_partitions = shuffle_partitions(df.sparkSession)
        order_by = [*self.keys, *self.order]
        partition_keys = [*self.keys, "_slice"]
        indexed = _materialize_sorted_partitions(
            df.repartitionByRange(num_partitions, *order_by), order_by
        )
        summaries = indexed.groupBy(*partition_keys).agg(
            *(F.sum(name).alias(name) for name in [*running, *overall]),
            *(
                F.max_by(name, F.when(F.isnotnull(name), F.col("_index"))).alias(name)
                for name in previous
            ),
        )

        window = Window.partitionBy(*self.keys).orderBy("_slice")
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        seed_values = (
            {name: F.sum(name).over(preceding_window) for name in running}
            | {
                name: F.sum(name).over(full_window) - F.zeroifnull(name)
                for name in overall
            }
            | {
                name: F.last(name, ignorenulls=True).over(preceding_window)
                for name in previous
            }
        )
        seeds = summaries.select(
            *partition_keys, F.lit(-1).alias("_index"), *alias_columns(seed_values)
        )

        # Force one task per `_slice`: hash partitioning and AQE coalescing could recombine a group's partitions.
        seeded = union_all([indexed, seeds]).repartitionById(num_partitions, "_slice")
        windowed = _apply_window_functions(
            seeded, partition_keys, ["_index"], running, overall, previous
        )
        return windowed.filter(F.col("_index") >= 0).drop("_slice", "_index")


def _materialize_sorted_partitions(
    partitioned: DataFrame, order_by: SortOrder
) -> DataFrame:
    """Sort each range partition and add the partition ID as `_slice` and the row index as `_index`.

    Range boundaries are sampled and can change on recomputation, so the result is checkpointed.
    """
    row_index = F.monotonically_increasing_id().bitwiseAND(2**ROW_INDEX_BITS - 1)
    index_cols = {"_slice": F.spark_partition_id(), "_index": row_index}
    return checkpoint(
        partitioned.sortWithinPartitions(*order_by).withColumns(index_cols)
    )


def _apply_window_functions(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    running: list[str],
    overall: list[str],
    previous: list[str],
) -> DataFrame:
    """Replace each named column with its running total, group total or previous non-null value."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumns(
        {name: F.sum(name).over(running_window) for name in running}
        | {name: F.sum(name).over(full_window) for name in overall}
        | {
            name: F.last(name, ignorenulls=True).over(preceding_window)
            for name in previous
        }
    )
