"""Continuous sync of the equipment master's change feed to a serving copy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.functions.conditions import is_in
from keelwatch.jobs.master import to_change_feed
from keelwatch.jobs.serving import publish_snapshot, get_serving_store
from keelwatch.operators.changes import (
    CHANGE_TYPE,
    COMMIT_VERSION,
    PRECEDENCE,
    change_precedence,
)
from keelwatch.schemas import EQUIPMENT, EQUIPMENT_CHANGES, LONG, optional
from keelwatch.sources.store import Store
from keelwatch.sources.tables import Source, read_table, with_store_overlay
from keelwatch.streaming.runner import REPLAY_INTAKE, Intake, StreamJob

LIVE_EQUIPMENT = EQUIPMENT.with_fields(
    optional(
        "commit_version",
        LONG,
        "The change that decided the row; null if none has touched it",
    )
)


def stream_sync_continuous(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    intake: Intake = REPLAY_INTAKE
) -> DataFrame:
    """Stream the master's change feed into a serving copy, applying the latest change per machine.

    Streaming state holds each machine's latest change, including deletes, so an out-of-order update cannot restore
    a deleted machine and batches are applied without reading the serving copy. Search queries read this copy.
    """
    serving_store = get_serving_store(Store(spark, target))
    sync_equipment_master(serving_store, source, intake)
    return serving_store.read(LIVE_EQUIPMENT)


def sync_equipment_master(store: Store, source: Source, intake: Intake) -> None:
    """Apply the change stream to the store's equipment master, bootstrapping it from the source if it is missing."""
    if (
        not store.exists(EQUIPMENT)
        or store.layout(EQUIPMENT).columns != LIVE_EQUIPMENT.columns
    ):
        publish_snapshot(
            store,
            LIVE_EQUIPMENT,
            read_table(store.spark, with_store_overlay(source, store), EQUIPMENT),
        )
    job = StreamJob(
        EQUIPMENT_CHANGES.name,
        EQUIPMENT_CHANGES,
        arrival=None,
        plan=_latest_change_per_key,
        step=lambda transaction, changes: transaction.change(LIVE_EQUIPMENT, changes),
    )
    job.run(store, source, intake)


def _latest_change_per_key(stream: DataFrame) -> DataFrame:
    feed = to_change_feed(stream).filter(is_in(CHANGE_TYPE, PRECEDENCE))
    change = F.struct(
        *EQUIPMENT.without("tag").columns,
        CHANGE_TYPE,
        F.col(COMMIT_VERSION).alias("commit_version")
    )
    latest_change = F.max_by(change, F.struct(COMMIT_VERSION, change_precedence()))
    return (
        feed.groupBy("tag").agg(latest_change.alias("change")).select("tag", "change.*")
    )
