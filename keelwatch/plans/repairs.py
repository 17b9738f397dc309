"""Compare vibration before and after each repair without a range join between orders and readings.

A 24-hour period is a suffix of one UTC day plus a prefix of the next. Running totals within each day, backwards
for suffix sums and forwards for prefix sums, cover all periods at once. The cost per machine therefore scales
with orders + readings rather than orders * readings, and no total is ever subtracted from another.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.functions.clock import (
    DAY,
    MICROSECOND,
    MINUTE,
    add_interval,
    utc_date,
    window_start,
)
from keelwatch.operators.ordering import OrderedGroups
from keelwatch.operators.reshape import explode_variants, union_all
from keelwatch.operators.scratch import checkpoint, checkpoint_with_metrics
from keelwatch.operators.skew import join_summary, sift_by_day
from keelwatch.plans.backlog import filter_timed_repairs
from keelwatch.plans.telemetry import clean_readings
from keelwatch.schemas import TELEMETRY, WORK_ORDERS
from keelwatch.signals import VIBRATION
from keelwatch.sources.tables import Source, read_tables

FORWARDS, BACKWARDS = 1, -1
SWEEP_KEY = ["tag", "day", "direction"]


def repair_effect(spark: SparkSession, source: Source) -> DataFrame:
    """Measure repair effectiveness by comparing mean vibration before and after each repair.

    Returns one row per completed order whose machine has readings both in the 24 hours before work started and in
    the 24 hours after it ended. A `razao` below 1 means that vibration decreased.
    """
    orders, telemetry = read_tables(spark, source, WORK_ORDERS, TELEMETRY)
    samples = clean_readings(telemetry).select(
        "tag", "leitura_em", F.col(VIBRATION.column).alias("value")
    )
    # Orders are retained for years, unlike readings, so most repairs predate the earliest reading.
    repairs = filter_timed_repairs(orders).filter(
        F.col("data_inicio") > telemetry.agg(F.min("leitura_em")).scalar()
    )
    period_starts = {
        "antes": add_interval("data_inicio", -DAY),
        "depois": add_interval("data_conclusao", MICROSECOND),
    }
    periods = repairs.select(
        "id",
        F.col("equipamento_tag").alias("tag"),
        "tipo",
        explode_variants(
            {"period": period, "start": start}
            for period, start in period_starts.items()
        ),
    )
    partial_totals = compute_24h_totals(
        checkpoint(periods), samples.filter(F.col("value").isNotNull())
    )

    def sum_period(period: str, column: str) -> Column:
        return F.sum(F.when(F.col("period") == period, F.col(column)))

    repair_stats = partial_totals.groupBy(
        "id", F.col("tag").alias("equipamento_tag"), "tipo"
    ).agg(
        *(
            sum_period(period, "count").alias(f"leituras_{period}")
            for period in period_starts
        ),
        *(
            (sum_period(period, "sum") / sum_period(period, "count")).alias(
                f"vibracao_{period}"
            )
            for period in period_starts
        ),
    )
    comparable_repairs = repair_stats.dropna(
        subset=["leituras_antes", "leituras_depois"]
    )
    return comparable_repairs.withColumn(
        "razao", F.try_divide("vibracao_depois", "vibracao_antes")
    )


def compute_24h_totals(periods: DataFrame, samples: DataFrame) -> DataFrame:
    """Compute the `sum` and `count` of a machine's samples in the 24 hours from `start`, in up to two rows each."""
    bounds = {BACKWARDS: F.col("start"), FORWARDS: add_interval("start", DAY)}
    probes = periods.select(
        "*",
        explode_variants(
            {"day": utc_date(ts), "direction": direction, "at": ts}
            for direction, ts in bounds.items()
        ),
    )
    events, metrics = checkpoint_with_metrics(
        union_all([_preaggregate_samples(samples, probes), probes]), rows=F.count("*")
    )

    # Periods are half-open: suffix sums include samples exactly on the boundary and prefix sums exclude them.
    is_probe = F.col("start").isNotNull()
    direction = F.col("direction")
    sort_keys = [
        F.unix_micros("at") * direction,
        F.when(is_probe, -direction).otherwise(0),
    ]
    groups = OrderedGroups.of(events, SWEEP_KEY, sort_keys, at_most=metrics["rows"])
    running_totals = groups.scan(
        events, running={"sum": F.col("value"), "count": F.col("samples")}
    )
    return running_totals.filter(is_probe & F.col("count").isNotNull()).select(
        *periods.columns, "sum", "count"
    )


def _preaggregate_samples(samples: DataFrame, probes: DataFrame) -> DataFrame:
    """Aggregate samples by `SWEEP_KEY` and minute, or by exact timestamp in minutes containing a period boundary."""
    # The collected set is bounded by the 1,440 minutes in a day, regardless of the number of orders.
    boundary_minutes = probes.groupBy(*SWEEP_KEY).agg(
        F.collect_set(window_start("at", MINUTE)).alias("cut_minutes")
    )
    with_day = samples.withColumn("day", utc_date("leitura_em"))
    joined = join_summary(
        with_day,
        boundary_minutes,
        ["tag", "day"],
        sift=partial(sift_by_day, key="tag", day="day"),
    )
    minute = window_start("leitura_em", MINUTE)
    ts = F.when(F.array_contains("cut_minutes", minute), F.col("leitura_em")).otherwise(
        minute
    )
    return joined.groupBy(*SWEEP_KEY, ts.alias("at")).agg(
        F.sum("value").alias("value"), F.count("*").alias("samples")
    )
