"""Point-in-time health scores at a series of daily cutoffs, computed in two passes over the readings.

As the cutoff advances, a reading is first in the future, then in the recent window for at most two cutoffs, then in
neither window, and finally in the baseline permanently. It is therefore emitted only for the cutoffs where it is
recent or enters the baseline, and a running total carries the baseline forward. The cost doesn't grow with the number
of cutoffs. Days already in the baseline at the first cutoff use daily totals, so their readings are never shuffled.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelwatch.functions.clock import (
    DAY,
    DEFAULT_AS_OF,
    count_cutoffs_before,
    to_utc_date,
    add_interval,
    utc_date,
    window_start,
)
from keelwatch.functions.conditions import is_not_true
from keelwatch.functions.status import ended_at, is_corrective
from keelwatch.operators.scratch import checkpoint
from keelwatch.operators.skew import join_summary, sift_by_day
from keelwatch.plans.drift import (
    BASELINE_AGE,
    RECENT_WINDOW,
    baseline_column_name,
    is_full_baseline_day,
    recent_column_name,
    aggregate_full_baseline_days,
    with_drifts,
)
from keelwatch.plans.health import with_health_score
from keelwatch.plans.telemetry import (
    COUNT_COLUMNS,
    SUM_COLUMNS,
    compute_daily_totals,
    clean_readings,
)
from keelwatch.schemas import EQUIPMENT, TELEMETRY, WORK_ORDERS
from keelwatch.signals import SIGNAL_COLUMNS, SIGNALS
from keelwatch.sources.tables import Source, read_tables


def health_score_history(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = 14,
) -> DataFrame:
    """Backfill each machine's daily health score to track changes in risk.

    Each of the last `days` days has a cutoff at the time of day of `as_of`. Scores use the readings measured up to
    the cutoff and the corrective orders open at that time. `risco_anterior` is the previous day's risk class.
    """
    telemetry, equipment, orders = read_tables(
        spark, source, TELEMETRY, EQUIPMENT, WORK_ORDERS
    )
    first_cutoff = as_of - (days - 1) * DAY
    drifts = drifts_at_cutoffs(clean_readings(telemetry), first_cutoff, days)
    scored = with_health_score(
        drifts.join(equipment, "tag", "left_semi")
        .join(
            _count_open_orders_at_cutoffs(
                orders.filter(is_corrective()), first_cutoff, days
            ),
            ["tag", "cutoff"],
            "left",
        )
        .fillna(0, ["os_corretivas_abertas"])
    )
    return scored.select(
        "tag",
        F.date_add(F.lit(to_utc_date(first_cutoff)), "cutoff").alias("data"),
        "health_score",
        "risco",
        F.lag("risco")
        .over(Window.partitionBy("tag").orderBy("cutoff"))
        .alias("risco_anterior"),
    )


def drifts_at_cutoffs(
    readings: DataFrame, first_cutoff: datetime, days: int
) -> DataFrame:
    """Compute signal drifts per machine and zero-based `cutoff`, using the readings measured up to that cutoff."""
    is_recent = F.col("is_recent")
    assigned_readings = _assign_readings_to_cutoffs(
        readings.filter(F.col("leitura_em") <= first_cutoff + (days - 1) * DAY),
        first_cutoff,
        days,
    )
    totals = assigned_readings.groupBy("tag", "cutoff").agg(
        F.bool_or(is_recent).alias("reported"),
        *(
            F.avg(F.when(is_recent, F.col(signal.column))).alias(
                recent_column_name(signal)
            )
            for signal in SIGNALS
        ),
        *(
            F.sum(F.when(~is_recent, F.col(column))).alias(f"sum_{column}")
            for column in SIGNAL_COLUMNS
        ),
        *(
            F.count(F.when(~is_recent, F.col(column))).alias(f"count_{column}")
            for column in SIGNAL_COLUMNS
        ),
        *(
            F.zeroifnull(F.first(name)).alias(name)
            for name in [*SUM_COLUMNS, *COUNT_COLUMNS]
        ),
    )
    machine_window = Window.partitionBy("tag").orderBy("cutoff")

    def compute_baseline_mean(column: str) -> Column:
        running_total = F.col(f"soma_{column}") + F.zeroifnull(
            F.sum(f"sum_{column}").over(machine_window)
        )
        return F.try_divide(
            running_total,
            F.col(f"n_{column}") + F.sum(f"count_{column}").over(machine_window),
        )

    means = totals.withColumns(
        {
            baseline_column_name(signal): compute_baseline_mean(signal.column)
            for signal in SIGNALS
        }
    ).filter("reported")
    # The recent and baseline windows are anchored to the latest reading, so forward-fill cutoffs with no new readings.
    intervals = with_drifts(means).withColumn(
        "next_report", F.lead("cutoff", default=days).over(machine_window)
    )
    return intervals.withColumn(
        "cutoff", F.explode(F.sequence("cutoff", F.col("next_report") - 1))
    )


def _assign_readings_to_cutoffs(
    readings: DataFrame, first_cutoff: datetime, days: int
) -> DataFrame:
    """Emit each reading for the `cutoff` where it enters the baseline and for each cutoff where it `is_recent`.

    Recent rows are emitted only for cutoffs where the machine has new readings. Every row carries its machine's
    `aggregate_full_baseline_days` totals at the first cutoff; readings covered by those totals are not emitted.
    """
    time_columns = {
        "seen_at": count_cutoffs_before("leitura_em", first_cutoff, days),
        "data": utc_date("leitura_em"),
    }
    readings = readings.withColumns(time_columns)
    is_before_cutoff = F.col("seen_at") == count_cutoffs_before(
        window_start("leitura_em", DAY), first_cutoff, days
    )
    daily_totals = checkpoint(
        compute_daily_totals(
            readings,
            F.max(F.when(is_before_cutoff, F.col("leitura_em"))).alias("early"),
        )
    )
    last_reading_times = (
        daily_totals.select(
            "tag",
            F.explode(F.array_compact(F.array("early", "ultima_leitura"))).alias("at"),
        )
        .groupBy("tag", count_cutoffs_before("at", first_cutoff, days).alias("seen_at"))
        .agg(F.max("at").alias("last"))
    )
    last_reading_at_first_cutoff = F.greatest(
        *(
            F.when(F.col(name) <= first_cutoff, F.col(name))
            for name in ("early", "ultima_leitura")
        )
    )
    machine_summary = (
        last_reading_times.groupBy("tag")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("seen_at", "last"))).alias(
                "last"
            )
        )
        .join(
            aggregate_full_baseline_days(
                daily_totals.withColumn("ultima_leitura", last_reading_at_first_cutoff)
            ),
            "tag",
        )
    )
    needs_raw_readings = is_not_true(is_full_baseline_day())

    def prune_full_baseline_days(facts: DataFrame, summary: DataFrame) -> DataFrame:
        return sift_by_day(
            facts,
            daily_totals.select("tag", "data")
            .join(summary, "tag")
            .filter(needs_raw_readings),
            "tag",
            "data",
        )

    def get_cutoff_if_recent(cutoff: Column) -> Column:
        return F.when(
            F.try_element_at("last", cutoff)
            <= add_interval("leitura_em", RECENT_WINDOW),
            cutoff,
        )

    baseline_eligible_at = add_interval("leitura_em", BASELINE_AGE)
    eligible_cutoff = F.col("due_at")
    baseline_cutoff = F.when(
        F.try_element_at("last", eligible_cutoff) > baseline_eligible_at,
        eligible_cutoff,
    ).otherwise(eligible_cutoff + 1)
    cutoffs = F.array(
        baseline_cutoff,
        get_cutoff_if_recent(F.col("seen_at")),
        get_cutoff_if_recent(F.col("seen_at") + 1),
    )
    return (
        join_summary(readings, machine_summary, ["tag"], sift=prune_full_baseline_days)
        .filter(needs_raw_readings)
        .withColumn(
            "due_at", count_cutoffs_before(baseline_eligible_at, first_cutoff, days)
        )
        .select(
            "tag",
            *SIGNAL_COLUMNS,
            *SUM_COLUMNS,
            *COUNT_COLUMNS,
            F.posexplode(cutoffs).alias("entry", "cutoff"),
        )
        .filter(F.col("cutoff") < days)
        .withColumn("is_recent", F.col("entry") > 0)
    )


def _count_open_orders_at_cutoffs(
    orders: DataFrame, first_cutoff: datetime, days: int
) -> DataFrame:
    intervals = orders.select(
        F.col("equipamento_tag").alias("tag"),
        count_cutoffs_before("data_abertura", first_cutoff, days).alias("opened"),
        count_cutoffs_before(ended_at(), first_cutoff, days).alias("ended"),
    ).filter(F.col("opened") < F.col("ended"))
    open_order_cutoffs = intervals.select(
        "tag", F.explode(F.sequence("opened", F.col("ended") - 1)).alias("cutoff")
    )
    return open_order_cutoffs.groupBy("tag", "cutoff").agg(
        F.count("*").alias("os_corretivas_abertas")
    )
