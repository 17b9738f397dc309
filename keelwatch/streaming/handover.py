"""Backfill a lake in batch, then switch to streaming into the same tables."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.functions.clock import HOUR
from keelwatch.jobs.gold import PREVIOUS_RUN, latest_arrival, refresh_health
from keelwatch.jobs.ingest import UNIQUE_READINGS, get_new_readings
from keelwatch.jobs.serving import get_serving_store, sync
from keelwatch.jobs.totals import add_readings, advance_windows, stored_drifts
from keelwatch.operators.changes import any_difference
from keelwatch.schemas import (
    DAILY_TELEMETRY,
    EQUIPMENT,
    EQUIPMENT_CHANGES,
    EQUIPMENT_HEALTH,
    TELEMETRY,
    Table,
)
from keelwatch.session import timestamp_statistics
from keelwatch.signals import VIBRATION
from keelwatch.sources.store import Store, Transaction
from keelwatch.sources.tables import Source, read_tables, with_store_overlay
from keelwatch.streaming.runner import REPLAY_INTAKE, Intake, StreamJob
from keelwatch.streaming.sync import LIVE_EQUIPMENT, sync_equipment_master


def batch_stream_handover(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    intake: Intake = REPLAY_INTAKE,
    backfill_until: datetime = PREVIOUS_RUN,
    overlap_hours: int = 36,
) -> DataFrame:
    """Backfill a lake in batch, stream into the same tables, then score machine health and sync the serving store.

    The backfill loads the equipment master and readings received before `backfill_until`. The streams ingest equipment
    changes and all later readings, either from the `equipment_changes` and `telemetry` landing subdirectories or by
    replaying the source from `overlap_hours` before the cutoff. Readings are deduplicated by machine and timestamp, so
    overlap is safe. Returns each served machine with its health score, day and reading counts, and latest vibration.
    """
    lake = Store(spark, target)
    telemetry, equipment = read_tables(spark, source, TELEMETRY, EQUIPMENT)
    if not lake.exists(UNIQUE_READINGS):
        with lake.transaction() as transaction:
            transaction.replace(LIVE_EQUIPMENT, equipment)
            _ingest_delivery(
                transaction,
                telemetry.filter(F.col("recebido_em") < backfill_until),
                afresh=True,
            )

    def get_table_intake(table: Table) -> Intake:
        return replace(
            intake, landing=intake.landing and f"{intake.landing}/{table.name}"
        )

    sync_equipment_master(lake, source, get_table_intake(EQUIPMENT_CHANGES))
    replay_readings = telemetry.filter(
        F.col("recebido_em") >= backfill_until - overlap_hours * HOUR
    )
    readings_job = StreamJob(
        "unique_readings", TELEMETRY, arrival="recebido_em", step=_ingest_delivery
    )
    readings_job.run(
        lake, {TELEMETRY.name: replay_readings}, get_table_intake(TELEMETRY)
    )

    overlay_source = with_store_overlay(source, lake)
    serving = get_serving_store(lake)
    advance_windows(lake, lambda days: lake.read(TELEMETRY, days=days))
    refresh_health(
        lake, overlay_source, latest_arrival(lake, overlay_source), stored_drifts(lake)
    )
    sync(lake, serving, [EQUIPMENT, DAILY_TELEMETRY, EQUIPMENT_HEALTH])
    return _read_serving_machines(serving)


def _ingest_delivery(
    transaction: Transaction, delivery: DataFrame, afresh: bool = False
) -> None:
    """Append a batch's new readings and update the daily aggregates in one commit to keep them consistent."""
    # Timestamp statistics let `latest_arrival` skip files whose readings are already aggregated.
    with timestamp_statistics(delivery.sparkSession):
        transaction.append(
            UNIQUE_READINGS,
            get_new_readings(transaction.store, delivery),
            in_place=True,
        )
        new_readings = transaction.appended(UNIQUE_READINGS)
    add_readings(transaction, new_readings, afresh=afresh, rewrite=any_difference)


def _read_serving_machines(serving: Store) -> DataFrame:
    telemetry_stats = (
        serving.read(DAILY_TELEMETRY)
        .groupBy("tag")
        .agg(
            F.count("*").alias("dias"),
            F.sum("leituras").alias("leituras"),
            F.max_by(VIBRATION.column, "data").alias(VIBRATION.column),
        )
    )
    health = serving.read(EQUIPMENT_HEALTH).select(
        "tag", "health_score", "risco", "ultima_leitura"
    )
    machines = serving.read(EQUIPMENT).select("tag", "nome", "unidade")
    return (
        machines.join(health, "tag", "left")
        .join(telemetry_stats, "tag", "left")
        .fillna(0, ["dias", "leituras"])
    )
