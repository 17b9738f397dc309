"""Health scores, risk classes and diagnoses from signal drift and open corrective orders.

A signal's severity is the magnitude of its drift divided by its sensitivity. A machine's score starts at 100 and is
penalised for its maximum severity, its mean severity and each open corrective order, down to 0. Risk class and
failure probability are derived from that score, rounded to one decimal.
"""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.functions.clock import DEFAULT_AS_OF
from keelwatch.functions.conditions import bucketize
from keelwatch.functions.numbers import round_half_up
from keelwatch.functions.status import is_corrective
from keelwatch.plans.backlog import with_open_order_count
from keelwatch.plans.drift import drift_column_name, severity, compute_signal_drifts
from keelwatch.plans.telemetry import clean_readings
from keelwatch.schemas import EQUIPMENT, EQUIPMENT_HEALTH, TELEMETRY, WORK_ORDERS
from keelwatch.signals import SIGNALS
from keelwatch.sources.store import Store
from keelwatch.sources.tables import Source, read_tables

# Points deducted from 100: per unit of maximum severity, per unit of mean severity, and per open corrective order.
WORST_PENALTY = 60
MEAN_PENALTY = 15
OPEN_ORDER_PENALTY = 5

# Minimum score for each risk class; anything lower is CRITICO.
RISK_THRESHOLDS = {"BAIXO": 80, "MEDIO": 60, "ALTO": 40}
HIGH_RISKS = ("ALTO", "CRITICO")

# Logistic curve parameters: the score at 50% failure probability, and score points per unit of log-odds.
EVEN_ODDS_SCORE = 45
ODDS_SCALE = 8

# Diagnosis messages. Below NORMAL_SEVERITY_THRESHOLD, operation is reported as normal.
NORMAL_SEVERITY_THRESHOLD = 0.15
NORMAL_FINDING = "Operação dentro da linha de base"
FINDING_TEMPLATE = "%s %s%% %s da linha de base"
DEFAULT_RECOMMENDATION = "Manter o plano de manutenção preventiva"


def risk_class(
    score: Column, thresholds: Mapping[str, float] = RISK_THRESHOLDS
) -> Column:
    return bucketize(score, thresholds, below="CRITICO")


def failure_probability(score: Column) -> Column:
    """Return the probability of failure within 30 days as a logistic function of the score."""
    return round_half_up(1 / (1 + F.exp((score - EVEN_ODDS_SCORE) / ODDS_SCALE)), 3)


def with_health_score(drifts: DataFrame) -> DataFrame:
    """Add `pior_desvio`, `health_score` and `risco`, computed from the drift columns and `os_corretivas_abertas`.

    A machine with a null drift for any signal scores 100. Use `health_strict_missing` to identify those machines.
    """
    severities = [severity(signal) for signal in SIGNALS]
    max_severity = F.greatest(*severities)
    penalty = (
        max_severity * WORST_PENALTY
        + reduce(add, severities) / len(severities) * MEAN_PENALTY
        + F.col("os_corretivas_abertas") * OPEN_ORDER_PENALTY
    )
    raw_scores = drifts.withColumns(
        {
            "pior_desvio": max_severity,
            "_left": 100 - F.least(F.zeroifnull(penalty), F.lit(100)),
        }
    )
    scored = raw_scores.withColumn(
        "health_score", round_half_up(F.col("_left"), 1)
    ).drop("_left")
    return scored.withColumn("risco", risk_class(F.col("health_score")))


def with_diagnosis(scored: DataFrame) -> DataFrame:
    """Add `principal_sinal`, describing the most severe signal, and `recomendacao`, the recommended action."""
    candidates = (
        F.when(
            severity(signal) == F.col("pior_desvio"),
            F.struct(
                F.lit(signal.label).alias("label"),
                F.lit(signal.advice).alias("advice"),
                F.col(drift_column_name(signal)).alias("drift"),
            ),
        )
        for signal in SIGNALS
    )
    drift = F.col("_worst.drift")
    direction = F.when(drift < 0, "abaixo").otherwise("acima")
    finding = F.format_string(
        FINDING_TEMPLATE,
        "_worst.label",
        F.format_number(F.abs(drift) * 100, 0),
        direction,
    )
    is_normal = F.col("pior_desvio") < NORMAL_SEVERITY_THRESHOLD
    diagnosis_columns = {
        "principal_sinal": F.when(is_normal, NORMAL_FINDING).when(~is_normal, finding),
        "recomendacao": F.when(
            F.col("risco") == "BAIXO", DEFAULT_RECOMMENDATION
        ).otherwise(F.col("_worst.advice")),
    }
    return (
        scored.withColumn("_worst", F.coalesce(*candidates))
        .withColumns(diagnosis_columns)
        .drop("_worst")
    )


def assess_health(
    drifts: DataFrame, equipment: DataFrame, orders: DataFrame, as_of: datetime
) -> DataFrame:
    """Build the full health record for each machine present in both `equipment` and `drifts`."""
    machines = drifts.join(equipment.select("tag", "unidade"), "tag")
    scored = with_health_score(
        with_open_order_count(
            machines, orders.filter(is_corrective()), "os_corretivas_abertas"
        )
    )
    return with_diagnosis(scored).withColumns(
        {
            "prob_falha_30d": failure_probability(F.col("health_score")),
            "atualizado_em": F.lit(as_of),
        }
    )


def compute_current_health(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute health records from the source's readings and orders."""
    telemetry, equipment, orders = read_tables(
        spark, source, TELEMETRY, EQUIPMENT, WORK_ORDERS
    )
    return assess_health(
        compute_signal_drifts(clean_readings(telemetry)), equipment, orders, as_of
    )


def load_or_compute_health(
    spark: SparkSession,
    source: Source,
    gold: str | None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Read health records from the store at `gold` if given, otherwise compute them from the source."""
    return (
        Store(spark, gold).read(EQUIPMENT_HEALTH)
        if gold
        else compute_current_health(spark, source, as_of)
    )


def health_strict_missing(spark: SparkSession, source: Source) -> DataFrame:
    """Score every machine, returning null where a failed sensor or insufficient history would otherwise score 100.

    `sinais_ausentes` counts the signals with a null drift, and `pior_desvio` is the maximum severity among the
    remaining signals.
    """
    telemetry, equipment, orders = read_tables(
        spark, source, TELEMETRY, EQUIPMENT, WORK_ORDERS
    )
    machines = equipment.select("tag").join(
        compute_signal_drifts(clean_readings(telemetry)), "tag", "left"
    )
    scored = with_health_score(
        with_open_order_count(
            machines, orders.filter(is_corrective()), "os_corretivas_abertas"
        )
    )
    missing_count = reduce(
        add, (F.isnull(drift_column_name(signal)).cast("int") for signal in SIGNALS)
    )
    return scored.select(
        "tag",
        missing_count.alias("sinais_ausentes"),
        "pior_desvio",
        *(
            F.when(missing_count == 0, F.col(column)).alias(column)
            for column in ("health_score", "risco")
        ),
    )
