import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keelwatch.operators import skew
from keelwatch.operators.changes import apply_changes, diff_snapshots
from keelwatch.operators.ordering import (
    OrderedGroups,
    first_per_key,
    with_row_numbers,
    top_n,
)
from keelwatch.operators.quantiles import (
    with_cumulative_counts,
    median,
    percentile_by_rank,
)
from keelwatch.operators.skew import (
    find_hot_keys,
    salted_join,
    join_summary,
    join_dimension,
    prefilter_by_ids,
    sift_by_day,
)
from tests.building import values
from tests.comparing import assert_same_rows

HOT_ROWS = 600


@pytest.fixture
def facts(spark):
    """Return a skewed fact table with two hot keys (one null) and many small groups; a third of the values are null."""
    key = F.when(F.col("id") % 3 == 0, -1).when(F.col("id") % 3 == 1, F.col("id") % 100)
    value = F.when(F.xxhash64("id") % 3 != 0, F.xxhash64("id", F.lit(1)) % 50)
    return spark.range(3 * HOT_ROWS, numPartitions=6).select(
        "id", key.alias("key"), value.alias("value")
    )


def get_final_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out


def max_rows_per_partition(df, condition) -> int:
    return max(
        values(
            df.groupBy(F.spark_partition_id()).agg(F.count_if(condition).alias("rows")),
            "rows",
        )
    )


def test_finds_no_hot_keys_below_threshold(facts):
    assert find_hot_keys(facts, ["key"]) is None


@pytest.mark.usefixtures("strained")
class TestSkewHandling:
    def test_finds_hot_keys_including_null(self, facts):
        assert values(
            facts.filter(find_hot_keys(facts, ["key"])).select("key").distinct(), "key"
        ) == [-1, None]

    def test_splitting_hot_groups_preserves_window_results(self, facts):
        measures = (
            {"sum": F.col("value")},
            {"total": F.col("value")},
            {"before": F.col("value")},
        )
        order_by = [F.desc("id")]
        actual_df = OrderedGroups.of(facts, ["key"], order_by).scan(facts, *measures)
        assert_same_rows(
            actual_df, OrderedGroups(["key"], order_by, None).scan(facts, *measures)
        )

    def test_hot_group_is_split_across_tasks_despite_partition_coalescing(
        self, facts, configure
    ):
        configure(
            {
                "spark.sql.shuffle.partitions": "8",
                "spark.sql.adaptive.coalescePartitions.enabled": "true",
            }
        )
        numbered_df = OrderedGroups.of(facts, ["key"], ["id"]).positions(
            facts, size="size"
        )
        assert (
            max_rows_per_partition(numbered_df, F.col("size") == HOT_ROWS)
            <= HOT_ROWS / 3
        )

    def test_row_numbers_are_contiguous_across_partitions(self, facts):
        numbered_df = with_row_numbers(facts, [F.desc("id")], "n", start=10)
        assert values(numbered_df, "n", "id") == list(
            enumerate(reversed(range(3 * HOT_ROWS)), start=10)
        )
        assert values(with_row_numbers(facts.filter("id < 0"), ["id"], "n")) == []

    def test_quantiles_match_sorted_values(self, facts):
        cumulative_df = with_cumulative_counts(
            facts.groupBy("key", "value").count(), ["key"], "value", "count"
        )
        quantiles_df = cumulative_df.groupBy("key").agg(
            median().alias("median"), percentile_by_rank(95).alias("p95")
        )
        rows = values(facts.dropna(subset="value"), "value", "key")
        for key, p50, p95 in values(quantiles_df):
            samples = [value for value, row_key in rows if row_key == key]
            assert (
                p50
                == (samples[(len(samples) - 1) // 2] + samples[len(samples) // 2]) / 2
            )
            assert p95 == samples[len(samples) * 95 // 100]

    @pytest.mark.parametrize("how", ["inner", "left"])
    def test_salted_join_distributes_hot_key_and_matches_unsalted_join(
        self, facts, configure, how
    ):
        configure({"spark.sql.shuffle.partitions": "16"})
        key_counts_df = facts.groupBy("key").count()
        joined_df = salted_join(facts, key_counts_df, ["key"], how)
        assert_same_rows(joined_df, facts.join(key_counts_df, "key", how))
        assert (
            max_rows_per_partition(joined_df, F.col("count") == HOT_ROWS)
            <= HOT_ROWS / 2
        )

    def test_salted_join_distributes_hot_key_when_sampling_small_partial_counts(
        self, facts, configure
    ):
        configure(
            {"spark.sql.shuffle.partitions": "16", skew.MAX_GROUP_ROWS_SETTING: "400"}
        )
        key_counts_df = facts.groupBy("key").count()
        partial_counts_df = facts.groupBy("key", F.expr("id div 6")).count()
        joined_df = salted_join(
            facts, key_counts_df, ["key"], "left", partial_counts_df
        )
        assert_same_rows(joined_df, facts.join(key_counts_df, "key", "left"))
        assert (
            max_rows_per_partition(joined_df, F.col("count") == HOT_ROWS)
            <= HOT_ROWS / 2
        )

    def test_does_not_broadcast_above_threshold(self, facts, capsys):
        assert "Broadcast" not in get_final_plan(
            join_summary(facts, facts.groupBy("key").count(), ["key"]), capsys
        )
        assert prefilter_by_ids(facts, facts.select("id").limit(1), at_most=1) is facts

    def test_aqe_splits_skewed_join_with_aggregated_dimension(
        self, facts, configure, capsys
    ):
        configure(
            {
                "spark.sql.shuffle.partitions": "16",
                "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            }
        )
        assert "skew=true" in get_final_plan(
            join_dimension(facts, facts.groupBy("key").count(), "key"), capsys
        )


def test_join_summary_broadcasts_small_summary(facts, capsys):
    assert "BroadcastHashJoin" in get_final_plan(
        join_summary(facts, facts.groupBy("key").count(), ["key"]), capsys
    )


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_join_summary_supports_self_join_on_computed_key(facts, configure, adaptive):
    configure({"spark.sql.adaptive.enabled": adaptive})
    key_counts_df = facts.groupBy("key").count()
    assert_same_rows(
        join_summary(facts, key_counts_df, ["key"]), facts.join(key_counts_df, "key")
    )


def test_top_n_numbers_rows_from_offset(facts):
    assert values(top_n(facts, [F.desc("id")], 2, offset=3), "posicao", "id") == [
        (4, 1796),
        (5, 1795),
    ]


def test_applying_snapshot_diff_reproduces_new_snapshot(spark):
    rng = random.Random(0)
    snapshots = (
        {"id": rng.sample(range(60), 40), "text": rng.choices(["a", "A", None], k=40)}
        for _ in range(2)
    )
    old_df, new_df = (spark.createDataFrame(pa.table(columns)) for columns in snapshots)
    assert_same_rows(
        apply_changes(old_df, diff_snapshots(old_df, new_df, ["id"]), ["id"]), new_df
    )
    assert values(diff_snapshots(new_df, new_df, ["id"])) == []


@pytest.mark.usefixtures("strained")
def test_all_keys_are_treated_as_hot_when_max_listed_keys_is_exceeded(
    facts, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", 1)
    assert facts.filter(~find_hot_keys(facts, ["key"])).isEmpty()
    key_counts_df = facts.groupBy("key").count()
    assert_same_rows(
        salted_join(facts, key_counts_df, ["key"]), facts.join(key_counts_df, "key")
    )


@pytest.mark.usefixtures("strained")
def test_top_n_with_large_offset_avoids_single_task_take_ordered(facts, capsys):
    page_df = top_n(facts, [F.desc("id")], count=2, offset=1_000)
    assert values(page_df, "posicao", "id") == [(1_001, 799), (1_002, 798)]
    assert "TakeOrdered" not in get_final_plan(page_df, capsys)


def test_day_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000).selectExpr(
        "string(id div 20) AS key", "date_from_unix_date(int(id % 20) - 9) AS day"
    )
    requested_df = df.filter(
        "unix_date(day) = 0 OR (key LIKE '%00' AND unix_date(day) < 0)"
    )
    filtered_df = sift_by_day(df, requested_df, "key", "day")
    assert (
        requested_df.exceptAll(filtered_df).isEmpty()
        and filtered_df.count() < 1.1 * requested_df.count()
    )


@pytest.mark.usefixtures("strained")
def test_first_per_key_handles_hot_null_and_regular_keys(facts):
    first_rows_df = first_per_key(facts, ["key"], [F.desc("id")], at_most=3 * HOT_ROWS)
    assert values(first_rows_df, "key", "id") == values(
        facts.groupBy("key").agg(F.max("id"))
    )
