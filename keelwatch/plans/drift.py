"""Drift of each machine's recent readings from its own baseline.

Both windows are anchored to the machine's last reading, so a machine that stops reporting keeps its last result.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelwatch.functions.clock import DAY, DEFAULT_AS_OF, HOUR, add_interval, utc_date
from keelwatch.functions.conditions import any_of, first_match
from keelwatch.functions.numbers import relative_change, round_half_up
from keelwatch.operators.reshape import explode_variants
from keelwatch.operators.skew import join_summary, sift_by_day
from keelwatch.plans.backlog import with_open_order_count
from keelwatch.plans.telemetry import compute_daily_totals, clean_readings
from keelwatch.schemas import EQUIPMENT, TELEMETRY, WORK_ORDERS
from keelwatch.signals import DRIFT_LIMITS, SIGNALS, TEMPERATURE, VIBRATION, Signal
from keelwatch.sources.tables import Source, read_table, read_tables

# The baseline covers readings older than BASELINE_AGE; "recent" covers the last RECENT_WINDOW, start inclusive.
BASELINE_AGE = 10 * DAY
RECENT_WINDOW = 6 * HOUR


def baseline_column_name(signal: Signal) -> str:
    return f"base_{signal.column}"


def recent_column_name(signal: Signal) -> str:
    return f"recente_{signal.column}"


def drift_column_name(signal: Signal) -> str:
    return f"desvio_{signal.column}"


def is_baseline(last_reading: Column | str = "ultima_leitura") -> Column:
    return F.col("leitura_em") < add_interval(last_reading, -BASELINE_AGE)


def is_recent(last_reading: Column | str = "ultima_leitura") -> Column:
    return F.col("leitura_em") >= add_interval(last_reading, -RECENT_WINDOW)


def severity(signal: Signal) -> Column:
    """Return the absolute drift normalized by the signal's sensitivity, so that signals are comparable."""
    return F.abs(drift_column_name(signal)) / signal.sensitivity


def is_degrading() -> Column:
    """Return whether any monitored signal exceeds its drift limit."""
    return any_of(
        F.abs(drift_column_name(signal)) > limit
        for signal, limit in DRIFT_LIMITS.items()
    )


def get_last_reading_times(readings: DataFrame) -> DataFrame:
    return readings.groupBy("tag").agg(F.max("leitura_em").alias("ultima_leitura"))


def with_drifts(means: DataFrame, signals: Sequence[Signal] = SIGNALS) -> DataFrame:
    """Add each signal's signed relative drift; null if a mean is missing or the baseline is zero."""
    return means.withColumns(
        {
            drift_column_name(signal): relative_change(
                F.col(recent_column_name(signal)), F.col(baseline_column_name(signal))
            )
            for signal in signals
        }
    )


def compute_signal_drifts(
    readings: DataFrame, signals: Sequence[Signal] = SIGNALS
) -> DataFrame:
    """Return each machine's last reading time and the baseline, recent mean and drift of each signal."""
    return with_drifts(
        compute_window_means(
            aggregate_full_baseline_days(compute_daily_totals(readings), signals),
            readings,
            signals,
        ),
        signals,
    )


def boundary_days() -> Column:
    """Return the UTC dates of a machine's window boundaries: baseline end, recent start and recent end."""
    return F.array(
        _last_baseline_day(),
        utc_date(add_interval("ultima_leitura", -RECENT_WINDOW)),
        utc_date("ultima_leitura"),
    )


def is_full_baseline_day() -> Column:
    """Return whether the day in `data` falls entirely within the machine's baseline window."""
    return F.col("data") < _last_baseline_day()


def aggregate_full_baseline_days(
    daily_totals: DataFrame, signals: Sequence[Signal] = SIGNALS
) -> DataFrame:
    """Roll up `compute_daily_totals` per machine: last reading time, and sums and counts over full baseline days."""
    with_last_reading = daily_totals.withColumn(
        "ultima_leitura", F.max("ultima_leitura").over(Window.partitionBy("tag"))
    )
    is_full_day = is_full_baseline_day()
    measures = (
        f"{measure}_{signal.column}" for signal in signals for measure in ("soma", "n")
    )
    sums = (
        F.zeroifnull(F.sum(F.when(is_full_day, F.col(measure)))).alias(measure)
        for measure in measures
    )
    return with_last_reading.groupBy("tag", "ultima_leitura").agg(*sums)


def compute_window_means(
    baseline_totals: DataFrame,
    readings: DataFrame,
    signals: Sequence[Signal] = SIGNALS,
    daily_counts: DataFrame | None = None,
) -> DataFrame:
    """Compute baseline and recent means from `aggregate_full_baseline_days` totals and boundary-day readings.

    No readings are shuffled if `baseline_totals` can be broadcast; otherwise they are prefiltered to boundary days
    before the shuffle. Pass `daily_counts`, a `count` of readings per `tag` and day of `leitura_em`, to avoid
    scanning the readings for hot keys.
    """

    def prefilter_boundary_days(facts: DataFrame, summary: DataFrame) -> DataFrame:
        boundary_keys = summary.select("tag", F.explode(boundary_days()).alias("data"))
        return sift_by_day(
            facts.withColumn("data", utc_date("leitura_em")),
            boundary_keys,
            "tag",
            "data",
        )

    def compute_baseline_mean(column: str) -> Column:
        boundary_value = F.when(F.col("is_on_edge"), F.col(column))
        total = F.first(f"soma_{column}") + F.zeroifnull(F.sum(boundary_value))
        return F.try_divide(total, F.first(f"n_{column}") + F.count(boundary_value))

    window_flags = {
        "is_on_edge": is_baseline() & (utc_date("leitura_em") == _last_baseline_day()),
        "is_recent": is_recent(),
    }
    flagged = join_summary(
        readings,
        baseline_totals,
        ["tag"],
        sift=prefilter_boundary_days,
        tallies=daily_counts,
    ).withColumns(window_flags)
    return (
        flagged.filter("is_on_edge OR is_recent")
        .groupBy("tag", "ultima_leitura")
        .agg(
            *(
                compute_baseline_mean(signal.column).alias(baseline_column_name(signal))
                for signal in signals
            ),
            *(
                F.avg(F.when(F.col("is_recent"), F.col(signal.column))).alias(
                    recent_column_name(signal)
                )
                for signal in signals
            ),
        )
    )


def _last_baseline_day() -> Column:
    return utc_date(add_interval("ultima_leitura", -BASELINE_AGE))


def signal_deviation(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each machine's last six hours with its baseline, returning one row per machine and signal.

    `desvio` is the signed drift as a fraction of the baseline, and `normalizado` is its absolute value divided by
    the signal's sensitivity. Machines missing from the equipment master table are included.
    """
    drifts = compute_signal_drifts(clean_readings(read_table(spark, source, TELEMETRY)))
    per_signal = explode_variants(
        {
            "sinal": signal.column,
            "ultima_leitura": F.col("ultima_leitura"),
            "base": F.col(baseline_column_name(signal)),
            "recente": F.col(recent_column_name(signal)),
            "desvio": F.col(drift_column_name(signal)),
            "normalizado": severity(signal),
        }
        for signal in SIGNALS
    )
    return drifts.select("tag", per_signal)


def degrading_equipment(spark: SparkSession, source: Source) -> DataFrame:
    """List machines whose vibration or temperature drift exceeds its limit, with their open order counts.

    The limits apply in both directions. Both drifts are reported as signed percentages.
    """
    telemetry, equipment, orders = read_tables(
        spark, source, TELEMETRY, EQUIPMENT, WORK_ORDERS
    )
    degrading = compute_signal_drifts(
        clean_readings(telemetry), list(DRIFT_LIMITS)
    ).filter(is_degrading())
    return with_open_order_count(
        degrading.join(equipment, "tag"), orders, "os_abertas"
    ).select(
        "tag",
        "nome",
        "unidade",
        "criticidade",
        round_half_up(F.col(drift_column_name(VIBRATION)) * 100, 1).alias(
            "desvio_vibracao_pct"
        ),
        round_half_up(F.col(drift_column_name(TEMPERATURE)) * 100, 1).alias(
            "desvio_temperatura_pct"
        ),
        "os_abertas",
    )


def degrading_without_order(spark: SparkSession, source: Source) -> DataFrame:
    """List the degrading machines that have no open work order."""
    return (
        degrading_equipment(spark, source)
        .filter(F.col("os_abertas") == 0)
        .drop("os_abertas")
    )


def sensor_faults(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    silent_hours: int = 24,
) -> DataFrame:
    """List the signals that cannot be evaluated, and why, for machines in the equipment master table.

    These signals make a machine appear healthy or leave its score stale, so the result serves as the instrument
    technician's work list. It has one row per machine and signal with a `problema`.
    """
    telemetry, equipment = read_tables(spark, source, TELEMETRY, EQUIPMENT)
    machines = equipment.join(
        compute_signal_drifts(clean_readings(telemetry)), "tag", "left"
    )

    def classify_fault(signal: Signal) -> Column:
        return first_match(
            {
                "never_reported": F.isnull("ultima_leitura"),
                "silent": F.col("ultima_leitura") < as_of - silent_hours * HOUR,
                "no_recent_values": F.isnull(recent_column_name(signal)),
                "no_baseline": F.isnull(baseline_column_name(signal)),
                "zero_baseline": F.col(baseline_column_name(signal)) == 0,
            }
        )

    per_signal = explode_variants(
        {"sinal": signal.column, "problema": classify_fault(signal)}
        for signal in SIGNALS
    )
    return machines.select("tag", "unidade", per_signal, "ultima_leitura").dropna(
        subset="problema"
    )
