"""Streaming throughput and latency metrics for a load test."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.operators.scratch import checkpoint
from keelwatch.plans.read_load import window_histogram, window_metrics
from keelwatch.schemas import (
    DOUBLE,
    LONG,
    QUERY_LATENCY,
    TIMESTAMP,
    Table,
    optional,
    required,
)
from keelwatch.sources.store import Store, Transaction
from keelwatch.sources.tables import Source
from keelwatch.streaming.runner import (
    REPLAY_INTAKE,
    Intake,
    StreamJob,
    union_with_stored_rows,
)

WINDOW_START = required("inicio", TIMESTAMP, "Start of the ten-second window")
ERRORS = required("erros", LONG, "Queries that failed")

LATENCY_HISTOGRAM = Table(
    "load_durations",
    [],
    [
        WINDOW_START,
        optional("ms", DOUBLE, "Duration; null for the rows that give none"),
        required("amostras", LONG, "Queries of one batch that succeeded in this time"),
        ERRORS,
    ],
)
LOAD_METRICS = Table(
    "load_metrics",
    ["inicio"],
    [
        WINDOW_START,
        required("consultas_por_s", DOUBLE, "Successful queries per second"),
        required("p50_ms", DOUBLE, "Median duration, 0 without samples"),
        required(
            "p95_ms", DOUBLE, "95th percentile of the duration, 0 without samples"
        ),
        ERRORS,
    ],
)


def stream_load_metrics(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    intake: Intake = REPLAY_INTAKE
) -> DataFrame:
    """Compute throughput, exact p50 and p95 latency, and error counts per ten-second window of a running load test.

    Histograms are additive but percentiles are not, so each micro-batch's histogram is stored and used to
    recompute a window when late data arrives.
    """
    store = Store(spark, target)
    store.create(LOAD_METRICS)
    input_table = QUERY_LATENCY.without("consulta", "conexao", "comando")
    job = StreamJob(LOAD_METRICS.name, input_table, arrival=None, step=_upsert_metrics)
    job.run(store, source, intake)
    return store.read(LOAD_METRICS)


def _upsert_metrics(transaction: Transaction, timings: DataFrame) -> None:
    batch_histogram = checkpoint(window_histogram(timings))
    transaction.append(LATENCY_HISTOGRAM, batch_histogram)
    bins = union_with_stored_rows(
        transaction.store, LATENCY_HISTOGRAM, batch_histogram, ["inicio"]
    ).groupBy("inicio", "ms")
    histogram = bins.agg(
        F.sum("amostras").alias("amostras"), F.sum("erros").alias("erros")
    )
    transaction.upsert(LOAD_METRICS, window_metrics(histogram))
