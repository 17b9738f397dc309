"""Sensor reading aggregates by day and machine: trends, coverage and operating bands."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelwatch.functions.clock import (
    DAY,
    DEFAULT_AS_OF,
    to_utc_date,
    trailing_dates,
    start_of_day,
    utc_date,
)
from keelwatch.functions.numbers import finite_or_null, round_half_up
from keelwatch.operators.ordering import top_n_per_group
from keelwatch.operators.reshape import explode_variants
from keelwatch.schemas import DAILY_TELEMETRY, EQUIPMENT, TELEMETRY
from keelwatch.signals import SIGNAL_COLUMNS, SIGNALS, VIBRATION
from keelwatch.sources.store import Store
from keelwatch.sources.tables import Source, read_table, read_tables

BAND_QUANTILES = {"p01": 0.01, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# Approximate quantiles have a relative rank error of at most 1 / BAND_ACCURACY.
BAND_ACCURACY = 2_000

# 2^14 HyperLogLog registers give a standard error of 0.8%, and small counts are exact.
SKETCH_BITS = 14

SUM_COLUMNS = [f"soma_{column}" for column in SIGNAL_COLUMNS]
COUNT_COLUMNS = [f"n_{column}" for column in SIGNAL_COLUMNS]


def has_key() -> Column:
    return F.col("tag").isNotNull() & F.col("leitura_em").isNotNull()


def with_finite_signals(telemetry: DataFrame) -> DataFrame:
    return telemetry.withColumns(
        {
            column: finite_or_null(column)
            for column in SIGNAL_COLUMNS
            if column in telemetry.columns
        }
    )


def clean_readings(telemetry: DataFrame) -> DataFrame:
    """Drop readings with a null tag or timestamp and replace NaN and infinities with null. Duplicates are kept."""
    return with_finite_signals(telemetry.filter(has_key()))


def count_readings_by_day(telemetry: DataFrame) -> dict[date, int]:
    """Count readings per UTC day. Only one row per day is collected to the driver, regardless of input size."""
    daily_counts = (
        telemetry.select(utc_date("leitura_em").alias("day"))
        .dropna()
        .groupBy("day")
        .count()
    )
    return dict(sorted(daily_counts.collect()))


def compute_daily_totals(readings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the reading count, latest timestamp, and each signal's sum and count per machine and UTC day."""
    return readings.groupBy("tag", utc_date("leitura_em").alias("data")).agg(
        F.count("*").alias("leituras"),
        F.max("leitura_em").alias("ultima_leitura"),
        *(
            F.sum(column).alias(name)
            for column, name in zip(SIGNAL_COLUMNS, SUM_COLUMNS, strict=True)
        ),
        *(
            F.count(column).alias(name)
            for column, name in zip(SIGNAL_COLUMNS, COUNT_COLUMNS, strict=True)
        ),
        *extra_aggs,
    )


def totals_to_means(totals: DataFrame) -> DataFrame:
    """Convert the output of `compute_daily_totals` to the reading count and each signal's rounded mean."""
    means = {
        signal: F.try_divide(f"soma_{signal.column}", f"n_{signal.column}")
        for signal in SIGNALS
    }
    rounded_means = (
        round_half_up(mean, signal.daily_digits).alias(signal.column)
        for signal, mean in means.items()
    )
    return totals.select("tag", "data", "leituras", *rounded_means)


def compute_daily_means(readings: DataFrame) -> DataFrame:
    return totals_to_means(compute_daily_totals(readings))


def load_or_compute_daily_means(
    spark: SparkSession, source: Source, gold: str | None
) -> DataFrame:
    """Read the daily means from the store at `gold` if given; otherwise compute them from the source."""
    if gold:
        return Store(spark, gold).read(DAILY_TELEMETRY)
    return compute_daily_means(clean_readings(read_table(spark, source, TELEMETRY)))


def equipment_trend_summary(
    spark: SparkSession, source: Source, *, gold: str | None = None
) -> DataFrame:
    """Summarise the daily means per machine and signal: minimum, maximum, mean and latest value.

    Days are weighted equally regardless of reading count, and days with a null value for the signal are skipped.
    """
    daily = load_or_compute_daily_means(spark, source, gold)
    unpivoted = daily.unpivot(["tag", "data"], SIGNAL_COLUMNS, "sinal", "valor").filter(
        F.col("valor").isNotNull()
    )
    return unpivoted.groupBy("tag", "sinal").agg(
        F.count("*").alias("dias"),
        F.min("valor").alias("minimo"),
        F.max("valor").alias("maximo"),
        F.avg("valor").alias("media"),
        F.max_by("valor", "data").alias("ultimo"),
    )


def last_readings_per_machine(
    spark: SparkSession,
    source: Source,
    *,
    signal: str = VIBRATION.column,
    count: int = 30,
) -> DataFrame:
    """Return each machine's latest samples of one signal, ranked newest first, for a live chart."""
    samples = clean_readings(read_table(spark, source, TELEMETRY)).select(
        "tag", "leitura_em", signal
    )
    newest_first = [F.desc("leitura_em"), F.desc(signal)]
    latest = top_n_per_group(
        samples.filter(F.col(signal).isNotNull()), ["tag"], newest_first, count
    )
    return latest.select("tag", "posicao", "leitura_em", signal)


def telemetry_coverage(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = 30,
) -> DataFrame:
    """Report missing and duplicate telemetry for each machine in the equipment master on each of the last `days` days.

    `instantes` counts distinct timestamps, `repetidas` counts extra rows with a duplicate timestamp, and
    `dias_sem_dados` counts consecutive days without data, up to and including the row's date.
    """
    telemetry, equipment = read_tables(spark, source, TELEMETRY, EQUIPMENT)
    end_date = to_utc_date(as_of)
    cutoff = end_date - days * DAY
    in_period = (F.col("leitura_em") >= start_of_day(cutoff + DAY)) & (
        F.col("leitura_em") < start_of_day(end_date + DAY)
    )
    timestamp_counts = telemetry.filter(in_period).groupBy("tag", "leitura_em").count()
    daily_counts = timestamp_counts.groupBy(
        "tag", utc_date("leitura_em").alias("data")
    ).agg(
        F.count("*").alias("instantes"),
        (F.sum("count") - F.count("*")).alias("repetidas"),
    )
    date_spine = equipment.select(
        "tag", F.explode(trailing_dates(end_date, days)).alias("data")
    )
    running_window = Window.partitionBy("tag").orderBy("data")
    last_reading_date = F.max(
        F.when(F.col("instantes") > 0, F.col("data")).otherwise(cutoff)
    ).over(running_window)
    return (
        date_spine.join(daily_counts, ["tag", "data"], "left")
        .fillna(0, ["instantes", "repetidas"])
        .withColumn("dias_sem_dados", F.datediff("data", last_reading_date))
    )


def signal_quantiles_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each signal's normal operating band per machine type, using mergeable quantile sketches."""
    telemetry = with_finite_signals(read_table(spark, source, TELEMETRY))
    probabilities = list(BAND_QUANTILES.values())
    stats_by_type = telemetry.groupBy("tipo").agg(
        *(
            F.struct(
                F.count(column).alias("n"),
                F.percentile_approx(column, probabilities, BAND_ACCURACY).alias(
                    "quantiles"
                ),
            ).alias(column)
            for column in SIGNAL_COLUMNS
        )
    )
    bands = stats_by_type.unpivot("tipo", SIGNAL_COLUMNS, "sinal", "band").filter(
        F.col("band.n") > 0
    )
    quantiles = (
        F.col("band.quantiles")[index].alias(name)
        for index, name in enumerate(BAND_QUANTILES)
    )
    return bands.select("tipo", "sinal", "band.n", *quantiles)


def reporting_machines_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct reporting machines per unit and day. A null day marks the rollup over the whole period.

    Each reading is added to one daily HyperLogLog sketch, and the rollup is the union of those sketches.
    """
    readings = read_table(spark, source, TELEMETRY).filter(
        has_key() & F.col("unidade").isNotNull()
    )
    # Hash the tag first, because the sketch ignores empty strings.
    sketches = readings.groupBy("unidade", utc_date("leitura_em").alias("dia")).agg(
        F.count("*").alias("leituras"),
        F.hll_sketch_agg(F.xxhash64("tag"), SKETCH_BITS).alias("sketch"),
    )
    exploded = sketches.select(
        "*",
        explode_variants([{"data": F.col("dia")}, {"data": F.lit(None).cast("date")}]),
    )
    return exploded.groupBy("unidade", "data").agg(
        F.sum("leituras").alias("leituras"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("maquinas"),
    )
