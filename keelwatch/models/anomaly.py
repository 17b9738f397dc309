"""Unsupervised anomaly detection that scores each machine's daily telemetry against its early baseline."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.functions.clock import utc_date
from keelwatch.plans.telemetry import clean_readings
from keelwatch.schemas import DOUBLE, LONG, STRING, TELEMETRY, Table, required
from keelwatch.signals import SIGNAL_COLUMNS
from keelwatch.sources.store import Store
from keelwatch.sources.tables import Source, read_table

TRAINING_CUTOFF = datetime(2025, 6, 10, tzinfo=UTC)
MIN_TRAINING_READINGS = 20

# The interquartile range of a normal distribution, in standard deviations.
IQR_IN_SIGMAS = 1.349
QUARTILE_ACCURACY = 1_000

# Minimum spread for a near-constant signal: a fraction of its mean, plus an absolute term in case the mean is zero.
MIN_RELATIVE_SPREAD = 0.001
MIN_ABSOLUTE_SPREAD = 1e-9

# Scores saturate at this value when the distance overflows. The logarithm of any finite distance is far below it.
SCORE_LIMIT = 10_000.0

NORMAL_BEHAVIOUR = Table(
    "normal_behaviour",
    ["tag"],
    [
        required("tag", STRING, "Machine"),
        required("leituras_treino", LONG, "Readings learned from"),
        *(
            required(f"nivel_{column}", DOUBLE, "The signal's normal level")
            for column in SIGNAL_COLUMNS
        ),
        *(
            required(f"escala_{column}", DOUBLE, "How far it normally strays")
            for column in SIGNAL_COLUMNS
        ),
    ],
)


def fit_signal_baselines(readings_df: DataFrame) -> DataFrame:
    """Compute each signal's mean and spread per machine with enough readings. The IQR-based spread resists outliers."""
    spreads = []
    for column in SIGNAL_COLUMNS:
        quartiles = F.percentile_approx(column, [0.25, 0.75], QUARTILE_ACCURACY)
        min_spread = F.abs(F.avg(column)) * MIN_RELATIVE_SPREAD + MIN_ABSOLUTE_SPREAD
        spreads.append(
            F.greatest((quartiles[1] - quartiles[0]) / IQR_IN_SIGMAS, min_spread).alias(
                f"escala_{column}"
            )
        )
    means = (F.avg(column).alias(f"nivel_{column}") for column in SIGNAL_COLUMNS)
    baselines_df = readings_df.groupBy("tag").agg(
        F.count("*").alias("leituras_treino"), *means, *spreads
    )
    return baselines_df.filter(F.col("leituras_treino") >= MIN_TRAINING_READINGS)


def score_daily_anomalies(readings_df: DataFrame, baselines_df: DataFrame) -> DataFrame:
    """Score each machine and day by the log-scaled Euclidean norm of the z-scores of its daily means."""
    daily_df = readings_df.groupBy("tag", utc_date("leitura_em").alias("data")).agg(
        F.count("*").alias("leituras"),
        *(F.avg(column).alias(column) for column in SIGNAL_COLUMNS),
    )
    z_scores = (
        (F.col(column) - F.col(f"nivel_{column}")) / F.col(f"escala_{column}")
        for column in SIGNAL_COLUMNS
    )
    distance = F.nanvl(reduce(F.hypot, z_scores), F.lit(float("inf")))
    score = SCORE_LIMIT * F.tanh(F.log1p(distance) / SCORE_LIMIT)
    return daily_df.join(baselines_df, "tag").select(
        "tag", "data", "leituras", score.alias("anomalia")
    )


def telemetry_anomaly_model(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    trained_until: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Fit and store each machine's baseline from readings before `trained_until`, and score every later day.

    Only readings with all four signals are used. `anomalia` is about log(1 + distance), or 0 for a day exactly at
    the baseline. The distance is standardised by each machine's own spreads, so it is comparable across machines.
    """
    readings_df = clean_readings(read_table(spark, source, TELEMETRY)).dropna(
        subset=SIGNAL_COLUMNS
    )
    is_training = F.col("leitura_em") < trained_until
    store = Store(spark, target)
    with store.transaction() as transaction:
        transaction.replace(
            NORMAL_BEHAVIOUR, fit_signal_baselines(readings_df.filter(is_training))
        )
    return score_daily_anomalies(
        readings_df.filter(~is_training), store.read(NORMAL_BEHAVIOUR)
    )
