"""Incrementally refresh the gold and serving tables from telemetry, at a cost proportional to the new data.

The lake's telemetry is append-only, and its change feed identifies readings not yet aggregated. Each refresh adds
those to the totals and reads a few daily partitions for the machines that reported, without rescanning the history.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.jobs.gold import refresh_health, refresh_kpis
from keelwatch.jobs.serving import sync
from keelwatch.jobs.totals import (
    add_readings,
    advance_windows,
    can_resume,
    stored_drifts,
)
from keelwatch.plans.panel import get_latest_kpis, get_least_healthy_machines
from keelwatch.schemas import EQUIPMENT_HEALTH, GOLD_TABLES, TELEMETRY, UNIT_KPIS
from keelwatch.sources.store import Store
from keelwatch.sources.tables import Source

log = logging.getLogger(__name__)

# Checkpoint key for the last version of the lake's telemetry processed into the gold tables.
TELEMETRY_CHECKPOINT_KEY = "digested:telemetry"


def run_turn(
    lake: Store, serving: Store, source: Source, as_of: datetime
) -> dict[str, int]:
    """Refresh the gold tables from the lake's readings and the source's current machines and orders, then sync.

    Returns the number of rows synced to each serving table. If a run fails, the next one completes the remaining work.
    """
    _refresh_telemetry_aggregates(lake)
    advance_windows(lake, lambda days: lake.read(TELEMETRY, days=days))
    refresh_health(lake, source, as_of, stored_drifts(lake))
    refresh_kpis(lake, source, as_of)
    return sync(lake, serving, GOLD_TABLES)


def ingest_readings_and_refresh(
    lake: Store, serving: Store, source: Source, readings: DataFrame, as_of: datetime
) -> DataFrame:
    """Append readings to a previously synced lake, run a refresh, and log the least healthy machines.

    Returns the serving health table, with each machine's previous score as `score_antes`.
    """
    previous_scores = serving.read(EQUIPMENT_HEALTH).select(
        "tag", F.col("health_score").alias("score_antes")
    )
    with lake.transaction() as transaction:
        transaction.append(TELEMETRY, readings)
    run_turn(lake, serving, source, as_of)
    current_health = serving.read(EQUIPMENT_HEALTH)
    for machine in get_least_healthy_machines(current_health).collect():
        log.info(
            "Worst %d: %s scores %.1f (%s)",
            machine.posicao,
            machine.tag,
            machine.health_score,
            machine.risco,
        )
    return current_health.join(previous_scores, "tag", "left")


def get_serving_summary(serving: Store) -> DataFrame:
    """Return each unit's latest KPIs and its critical and high-risk machine counts from the serving store."""
    health = serving.read(EQUIPMENT_HEALTH)
    risk_counts = health.groupBy("unidade").agg(
        F.count_if(F.col("risco") == "CRITICO").alias("criticos"),
        F.count_if(F.col("risco") == "ALTO").alias("altos"),
    )
    kpis = get_latest_kpis(serving.read(UNIT_KPIS))
    summary_kpis = kpis.select(
        "unidade",
        "backlog_os",
        "mttr_horas",
        "disponibilidade_pct",
        "health_score_medio",
    )
    return summary_kpis.join(risk_counts, "unidade", "left").fillna(
        0, ["criticos", "altos"]
    )


def _refresh_telemetry_aggregates(lake: Store) -> None:
    """Incrementally update the totals and daily means, or rebuild them if the telemetry table was overwritten."""
    processed_version = lake.mark(TELEMETRY_CHECKPOINT_KEY)
    current_version = lake.version(TELEMETRY)
    if processed_version == current_version:
        return
    with lake.transaction() as transaction:
        new_readings = (
            lake.changes(TELEMETRY, after=processed_version)
            if can_resume(transaction, "loop")
            else None
        )
        add_readings(
            transaction,
            lake.read(TELEMETRY) if new_readings is None else new_readings,
            afresh=new_readings is None,
        )
        transaction.marks[TELEMETRY_CHECKPOINT_KEY] = current_version
