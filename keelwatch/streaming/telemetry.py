"""Daily means and degradation alerts from the telemetry stream.

Each micro-batch writes only the affected days and windows. By default, late readings are always included.
If `max_lateness` is set (e.g. "30 days"), readings that lag the latest event time by more than that may be dropped.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from keelwatch.functions.clock import DEFAULT_AS_OF, SECOND, utc_date
from keelwatch.jobs.totals import MEASURED, add_readings
from keelwatch.operators.changes import any_difference
from keelwatch.plans.drift import (
    BASELINE_AGE,
    RECENT_WINDOW,
    baseline_column_name,
    drift_column_name,
    is_degrading,
    recent_column_name,
    with_drifts,
)
from keelwatch.plans.telemetry import clean_readings
from keelwatch.schemas import (
    DAILY_TELEMETRY,
    DOUBLE,
    LONG,
    STRING,
    TELEMETRY,
    TIMESTAMP,
    Table,
    optional,
    required,
)
from keelwatch.signals import CURRENT, DRIFT_LIMITS, PRESSURE, TEMPERATURE, VIBRATION
from keelwatch.sources.store import Store, Transaction
from keelwatch.sources.tables import Source, read_table
from keelwatch.streaming.runner import REPLAY_INTAKE, Intake, StreamJob

READINGS = TELEMETRY.without("unidade", "tipo")
READING_COUNT = required("leituras", LONG, "Readings, whatever their signals")

ALERT_BASELINES = Table(
    "alert_baselines",
    ["tag"],
    [
        required("tag", STRING, "Machine"),
        *(
            optional(
                baseline_column_name(signal), DOUBLE, "Mean before the watch began"
            )
            for signal in DRIFT_LIMITS
        ),
    ],
)
ALERTS = Table(
    "degradation_alerts",
    ["tag", "inicio"],
    [
        required("tag", STRING, "Machine"),
        required("inicio", TIMESTAMP, "Start of the six-hour window"),
        READING_COUNT,
        optional(
            "desvio_vibracao",
            DOUBLE,
            "Drift of the vibration, as a fraction of its baseline",
        ),
        optional(
            "desvio_temperatura",
            DOUBLE,
            "Drift of the temperature, as a fraction of its baseline",
        ),
    ],
)


def stream_daily_telemetry(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    intake: Intake = REPLAY_INTAKE,
    max_lateness: str | None = None,
) -> DataFrame:
    """Incrementally update daily signal means per machine from a stream of readings, and return the stored table.

    Late readings update their day, so the result matches a full batch recompute. This is the gold table read by
    the UI, and the stream adds to any totals written by a batch refresh.
    """
    store = Store(spark, target)
    store.create(DAILY_TELEMETRY)

    def process_batch(transaction: Transaction, readings: DataFrame) -> None:
        if max_lateness and (max_event_micros := store.mark(MEASURED)) is not None:
            watermark = F.timestamp_micros(F.lit(max_event_micros)) - F.lit(
                max_lateness
            ).cast("interval")
            readings = readings.filter(utc_date("leitura_em") >= utc_date(watermark))
        add_readings(transaction, readings, rewrite=any_difference)

    StreamJob(
        DAILY_TELEMETRY.name, READINGS, arrival="recebido_em", step=process_batch
    ).run(store, source, intake)
    return store.read(DAILY_TELEMETRY)


def stream_degradation_alerts(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    intake: Intake = REPLAY_INTAKE,
    watch_from: datetime = DEFAULT_AS_OF - BASELINE_AGE,
    max_lateness: str | None = None,
) -> DataFrame:
    """Raise an alert for each six-hour window in which a machine's vibration or temperature drifts from its baseline.

    Baselines are computed once, from the source's readings before `watch_from`. A late reading updates its
    window and may retract the alert. Returns the active alerts.
    """
    store = Store(spark, target)
    source_readings = read_table(spark, source, TELEMETRY)
    is_monitored = F.col("leitura_em") >= watch_from
    if not store.exists(ALERT_BASELINES):
        means = (
            F.avg(signal.column).alias(baseline_column_name(signal))
            for signal in DRIFT_LIMITS
        )
        baselines = (
            clean_readings(source_readings.filter(~is_monitored))
            .groupBy("tag")
            .agg(*means)
        )
        with store.transaction() as transaction:
            transaction.replace(ALERT_BASELINES, baselines)
            transaction.create(ALERTS)

    def aggregate_windows(stream: DataFrame) -> DataFrame:
        return _group_by_machine_window(
            stream.filter(is_monitored), RECENT_WINDOW, max_lateness
        ).agg(
            F.count("*").alias("leituras"),
            *(
                F.avg(signal.column).alias(recent_column_name(signal))
                for signal in DRIFT_LIMITS
            ),
        )

    input_table = READINGS.without(PRESSURE.column, CURRENT.column)
    job = StreamJob(
        ALERTS.name,
        input_table,
        arrival="recebido_em",
        plan=aggregate_windows,
        step=_merge_alerts,
    )
    job.run(store, {TELEMETRY.name: source_readings.filter(is_monitored)}, intake)
    return store.read(ALERTS)


def _group_by_machine_window(
    stream: DataFrame, window_duration: timedelta, max_lateness: str | None
) -> GroupedData:
    readings = clean_readings(stream)
    if max_lateness:
        readings = readings.withWatermark("leitura_em", max_lateness)
    return readings.groupBy(
        "tag", F.window("leitura_em", f"{window_duration // SECOND} seconds")
    )


def _merge_alerts(transaction: Transaction, windows: DataFrame) -> None:
    # Use a left join so that the batch is evaluated and the streaming state advances even if there are no baselines.
    drifts = with_drifts(
        windows.join(transaction.store.read(ALERT_BASELINES), "tag", "left"),
        list(DRIFT_LIMITS),
    )
    alert_columns = {
        "inicio": F.col("window.start"),
        "desvio_vibracao": F.col(drift_column_name(VIBRATION)),
        "desvio_temperatura": F.col(drift_column_name(TEMPERATURE)),
    }
    transaction.merge(ALERTS, drifts.withColumns(alert_columns), keep=is_degrading())
