"""Query latency and throughput reports for load tests against the serving database."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.functions.clock import (
    MINUTE,
    SECOND,
    to_micros,
    micros_between,
    add_interval,
    window_start,
)
from keelwatch.functions.numbers import finite_or_null, round_half_up
from keelwatch.operators.ordering import with_row_numbers, top_n
from keelwatch.operators.quantiles import (
    with_cumulative_counts,
    median,
    percentile_by_rank,
)
from keelwatch.operators.scratch import checkpoint
from keelwatch.operators.skew import join_summary
from keelwatch.schemas import QUERY_LATENCY
from keelwatch.sources.tables import Source, read_table

STATEMENT_WIDTH = 90
THROUGHPUT_WINDOW = 10 * SECOND

# Approximate percentiles have a relative rank error of at most 1 / LATENCY_ACCURACY.
LATENCY_ACCURACY = 1_000


def successful_latency_ms() -> Column:
    """Return a successful query's duration. Failures yield null because their duration does not reflect latency."""
    return F.when(F.col("ok"), finite_or_null("ms"))


def latency_histogram(log: DataFrame, group_keys: Sequence[Column | str]) -> DataFrame:
    """Count samples per group and duration. Failures are counted under a null duration."""
    return log.groupBy(*group_keys, successful_latency_ms().alias("ms")).agg(
        F.count(successful_latency_ms()).alias("amostras"),
        F.count_if(~F.col("ok")).alias("erros"),
    )


def window_histogram(log: DataFrame) -> DataFrame:
    """Build a latency histogram per 10-second tumbling window, with the window start in `inicio`."""
    return latency_histogram(
        log, [window_start("ts", THROUGHPUT_WINDOW).alias("inicio")]
    )


def window_metrics(histogram: DataFrame) -> DataFrame:
    """Compute successful queries per second, exact p50 and p95 (0 if no samples), and error count per window."""
    windows = with_cumulative_counts(histogram, ["inicio"], "ms", "amostras").groupBy(
        "inicio"
    )
    return windows.agg(
        (F.sum("amostras") / THROUGHPUT_WINDOW.total_seconds()).alias(
            "consultas_por_s"
        ),
        F.zeroifnull(percentile_by_rank(50)).alias("p50_ms"),
        F.zeroifnull(percentile_by_rank(95)).alias("p95_ms"),
        F.sum("erros").alias("erros"),
    )


def read_load_throughput(spark: SparkSession, source: Source) -> DataFrame:
    """Report throughput, exact p50 and p95, and errors per 10-second window of a completed load test."""
    return window_metrics(window_histogram(read_table(spark, source, QUERY_LATENCY)))


def read_load_report(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise a load test per query: executions, errors, and mean, median and exact p50 and p95 latency.

    Percentiles are observed values selected by rank, so p50 can differ from the median when the sample count is
    even.
    """
    histogram = latency_histogram(
        read_table(spark, source, QUERY_LATENCY), ["consulta"]
    )
    mean = F.try_divide(F.sum(F.col("ms") * F.col("amostras")), F.sum("amostras"))
    cumulative_counts = with_cumulative_counts(
        histogram, ["consulta"], "ms", "amostras"
    )
    return cumulative_counts.groupBy("consulta").agg(
        F.sum("amostras").alias("execucoes"),
        F.sum("erros").alias("erros"),
        round_half_up(mean, 1).alias("media_ms"),
        round_half_up(median(), 1).alias("mediana_ms"),
        round_half_up(percentile_by_rank(50), 1).alias("p50_ms"),
        round_half_up(percentile_by_rank(95), 1).alias("p95_ms"),
    )


def read_load_runs(
    spark: SparkSession, source: Source, *, pause_minutes: int = 5
) -> DataFrame:
    """Sessionize a load test log into runs and report throughput, errors and exact p50 and p95 per run.

    A run ends after `pause_minutes` whole minutes without a query. Gap detection sorts only the distinct minutes,
    not the individual queries.
    """
    log = read_table(spark, source, QUERY_LATENCY).withColumn(
        "minute", window_start("ts", MINUTE)
    )
    activity = checkpoint(
        log.groupBy("minute", "conexao").agg(
            F.min("ts").alias("first"), F.max("ts").alias("last")
        )
    )
    runs = _sessionize_minutes(activity.select("minute").distinct(), pause_minutes)

    bounds = (
        activity.join(runs, "minute")
        .groupBy("run")
        .agg(
            F.min("first").alias("inicio"),
            F.max("last").alias("fim"),
            F.count_distinct("conexao").alias("conexoes"),
        )
    )
    histogram = latency_histogram(join_summary(log, runs, ["minute"]), ["run"])
    stats = (
        with_cumulative_counts(histogram, ["run"], "ms", "amostras")
        .groupBy("run")
        .agg(
            F.sum("amostras").alias("execucoes"),
            F.sum("erros").alias("erros"),
            percentile_by_rank(50).alias("p50_ms"),
            percentile_by_rank(95).alias("p95_ms"),
        )
    )
    qps = F.try_divide(
        "execucoes", micros_between("inicio", "fim") / to_micros(SECOND)
    ).alias("consultas_por_s")
    return bounds.join(stats, "run").select(
        "inicio", "fim", "conexoes", "execucoes", "erros", qps, "p50_ms", "p95_ms"
    )


def latency_percentiles_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate p50 and p95 per query and minute in one pass. A null minute marks the rollup over the whole log."""
    log = read_table(spark, source, QUERY_LATENCY).filter(
        F.col("ok") & successful_latency_ms().isNotNull()
    )
    samples = log.select("consulta", window_start("ts", MINUTE).alias("minuto"), "ms")
    grouped = samples.groupingSets(
        [["consulta", "minuto"], ["consulta"]], "consulta", "minuto"
    )
    percentiles = F.percentile_approx("ms", [0.5, 0.95], LATENCY_ACCURACY)
    return grouped.agg(
        F.count("*").alias("n"),
        percentiles[0].alias("p50_ms"),
        percentiles[1].alias("p95_ms"),
    )


def top_statements(
    spark: SparkSession, source: Source, *, count: int = 10
) -> DataFrame:
    """Return the top statements by total execution time, grouping texts that differ only in whitespace.

    Rows are pre-aggregated by raw text, so each text is normalised once rather than once per call.
    """
    log = read_table(spark, source, QUERY_LATENCY)
    calls = log.filter(
        F.col("ok") & successful_latency_ms().isNotNull() & F.col("comando").isNotNull()
    )
    totals_by_text = calls.groupBy("comando").agg(
        F.count("*").alias("chamadas"), F.sum("ms").alias("total_ms")
    )
    statements = totals_by_text.groupBy(
        F.regexp_replace("comando", r"\s+", " ").alias("statement")
    ).agg(F.sum("chamadas").alias("chamadas"), F.sum("total_ms").alias("total_ms"))
    return top_n(statements, [F.desc("total_ms"), "statement"], count).select(
        "posicao",
        F.substring("statement", 1, STATEMENT_WIDTH).alias("texto"),
        "chamadas",
        round_half_up(F.col("total_ms") / F.col("chamadas"), 2).alias("media_ms"),
        round_half_up(F.col("total_ms") / 1000, 1).alias("total_s"),
    )


def _sessionize_minutes(minutes: DataFrame, pause_minutes: int) -> DataFrame:
    """Assign a `run` key to each active minute and the `pause_minutes - 1` minutes that follow it.

    Uses gaps and islands: minute minus row number is constant across consecutive minutes and changes at each gap.
    """
    offset = F.explode(F.sequence(F.lit(0), F.lit(pause_minutes - 1)))
    padded = (
        minutes.withColumn("step", offset)
        .select(add_interval("minute", MINUTE, F.col("step")).alias("minute"))
        .distinct()
    )
    ranked = with_row_numbers(padded, ["minute"], "rank")
    return ranked.select(
        "minute", add_interval("minute", -MINUTE, F.col("rank")).alias("run")
    )
