"""Continuous enrichment loop: ingest readings, refresh and sync the gold tables, report, then pause."""

import logging
import time
from collections.abc import Iterator
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.functions.clock import DEFAULT_AS_OF
from keelwatch.jobs.enrichment import run_turn, get_serving_summary
from keelwatch.jobs.serving import get_serving_store
from keelwatch.operators.skew import max_group_rows
from keelwatch.plans.telemetry import count_readings_by_day, clean_readings
from keelwatch.schemas import GOLD_TABLES, LONG, TELEMETRY, UNIT_KPIS, Table, required
from keelwatch.sources.database import Database
from keelwatch.sources.database_copy import sync_to_database
from keelwatch.sources.store import Store, Transaction
from keelwatch.sources.tables import Source
from keelwatch.streaming.runner import (
    MAX_OPEN_FILES,
    REPLAY_INTAKE,
    Intake,
    StreamJob,
    unsorted_writes,
)

log = logging.getLogger(__name__)

CYCLE_REPORTS = Table(
    "turn_reports",
    ["volta", "unidade"],
    [
        required("volta", LONG, "Turn, counting those that succeeded"),
        *map(
            UNIT_KPIS.field,
            [
                "unidade",
                "backlog_os",
                "mttr_horas",
                "disponibilidade_pct",
                "health_score_medio",
            ],
        ),
        required("criticos", LONG, "Machines at critical risk"),
        required("altos", LONG, "Machines at high risk"),
    ],
)

INGEST_READINGS_JOB = StreamJob(
    TELEMETRY.name,
    TELEMETRY,
    arrival="recebido_em",
    step=lambda transaction, readings: _append_readings(transaction, readings),
)


def continuous_enrichment(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    intake: Intake = REPLAY_INTAKE,
    as_of: datetime | None = None,
    serving_database: Database | None = None,
) -> DataFrame:
    """Continuously refresh the gold tables and their serving copies, and return the latest summary per unit.

    Each cycle ingests new readings, refreshes the three tables, syncs their changes (also to `serving_database`, if
    set) and stores a summary. It runs even without new readings, since orders can also change. A failed cycle is
    logged and the next one retries its work; only a failure in the final cycle is raised. If `as_of` is omitted, a
    live run uses the current time.
    """
    lake = Store(spark, target)
    lake.create(TELEMETRY, CYCLE_REPORTS)
    serving = get_serving_store(lake)
    if intake.landing is None:
        cycles = INGEST_READINGS_JOB.replay(lake, source, intake.deliveries)
        as_of = as_of or DEFAULT_AS_OF
    else:
        cycles = _poll_landing_folder(intake)
    last_error = None
    for landing_dir in cycles:
        try:
            _run_cycle(
                lake,
                serving,
                source,
                intake.once(landing_dir),
                as_of or datetime.now(UTC),
            )
            if serving_database:
                sync_to_database(lake, serving_database, GOLD_TABLES)
            last_error = None
        except Exception as error:
            log.exception("A turn failed; the next one takes up its work")
            last_error = error
    if last_error:
        raise last_error
    reports = lake.changes(CYCLE_REPORTS, after=lake.version(CYCLE_REPORTS) - 1)
    return reports.select(*CYCLE_REPORTS.without("volta").columns)


def _append_readings(transaction: Transaction, readings: DataFrame) -> None:
    """Append readings. Shuffle only batches that are small or span many days, to avoid small files."""
    daily_counts = count_readings_by_day(clean_readings(readings))
    is_large = sum(daily_counts.values()) > max_group_rows(readings.sparkSession)
    # Readings with a null timestamp need one extra partition.
    transaction.append(
        TELEMETRY,
        readings,
        in_place=is_large and len(daily_counts) + 1 < MAX_OPEN_FILES,
    )


def _poll_landing_folder(intake: Intake) -> Iterator[str]:
    """Yield the landing directory once per cycle until the deadline, sleeping between cycles."""
    deadline = time.monotonic() + intake.duration_seconds
    yield intake.landing
    while time.monotonic() + intake.pause_seconds < deadline:
        time.sleep(intake.pause_seconds)
        yield intake.landing


def _run_cycle(
    lake: Store, serving: Store, source: Source, intake: Intake, as_of: datetime
) -> None:
    start_time = time.monotonic()
    lake.refresh()
    serving.refresh()
    with unsorted_writes(lake.spark):
        INGEST_READINGS_JOB.follow(lake, intake)
    synced_counts = run_turn(lake, serving, source, as_of)
    cycle_number = lake.version(CYCLE_REPORTS) + 1
    with lake.transaction() as transaction:
        transaction.append(
            CYCLE_REPORTS,
            get_serving_summary(serving).withColumn("volta", F.lit(cycle_number)),
        )
    log.info(
        "Turn %d took %.0f s; rows synced: %s",
        cycle_number,
        time.monotonic() - start_time,
        synced_counts,
    )
