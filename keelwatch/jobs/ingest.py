"""Ingest historian readings into the lake, partitioned by measurement date."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from keelwatch.functions.clock import utc_date
from keelwatch.functions.conditions import first_match, in_range
from keelwatch.functions.numbers import finite_or_null
from keelwatch.jobs.gold import PREVIOUS_RUN
from keelwatch.operators.ordering import first_per_key
from keelwatch.operators.reshape import union_all
from keelwatch.operators.scratch import checkpoint
from keelwatch.operators.skew import sift_by_day
from keelwatch.plans.telemetry import (
    has_key,
    count_readings_by_day,
    clean_readings,
    with_finite_signals,
)
from keelwatch.schemas import EQUIPMENT, STRING, TELEMETRY, optional
from keelwatch.signals import SIGNAL_COLUMNS
from keelwatch.sources.store import Store
from keelwatch.sources.tables import Source, read_table, read_tables

LABEL_COLUMNS = ["unidade", "tipo"]
QUARANTINED_READINGS = TELEMETRY.named("telemetry_quarantine").with_fields(
    optional("motivo", STRING, "Why it is set aside")
)

# The lake's telemetry table, keyed for jobs that deduplicate on machine and timestamp.
UNIQUE_READINGS = replace(TELEMETRY, key=["tag", "leitura_em"])

BatchWindow = tuple[datetime | None, datetime | None]
"""The (start, end) arrival time range of a batch of readings; None leaves that side unbounded."""

OVERLAPPING_BATCH_WINDOWS = (
    (None, PREVIOUS_RUN),
    (datetime(2025, 6, 26, tzinfo=UTC), None),
)


def telemetry_load(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Overwrite the lake's telemetry with raw readings enriched from the equipment master, and return load counts.

    Readings with a null tag or timestamp, or an unknown tag, are quarantined unchanged. The rest are stored,
    duplicates included, with the master's unit and type and with non-finite signals set to null. The counts of
    readings and finite values per destination, unit and day are computed from the written tables.
    """
    raw_readings, equipment = read_tables(spark, source, TELEMETRY, EQUIPMENT)
    master = equipment.select("tag", F.struct(*LABEL_COLUMNS).alias("machine"))
    quarantine_reason = first_match(
        {"null_key": ~has_key(), "unknown_tag": F.isnull("machine")}
    )
    is_valid = F.isnull("motivo")
    cleaned_columns = {label: F.col("machine")[label] for label in LABEL_COLUMNS} | {
        name: finite_or_null(name) for name in SIGNAL_COLUMNS
    }
    validated = (
        raw_readings.join(master, "tag", "left")
        .withColumn("motivo", quarantine_reason)
        .withColumns(
            {
                name: F.when(is_valid, value).otherwise(F.col(name))
                for name, value in cleaned_columns.items()
            }
        )
    )
    store = Store(spark, target)
    with store.transaction() as transaction:
        destination = F.when(is_valid, TELEMETRY.name).otherwise(
            QUARANTINED_READINGS.name
        )
        transaction.replace_several(
            [TELEMETRY, QUARANTINED_READINGS], validated, destination
        )

    stored = store.read(TELEMETRY).withColumn("motivo", F.lit("stored"))
    quarantined = with_finite_signals(store.read(QUARANTINED_READINGS)).drop("unidade")
    return (
        union_all([stored, quarantined])
        .groupBy(
            F.col("motivo").alias("destino"),
            "unidade",
            utc_date("leitura_em").alias("data"),
        )
        .agg(
            F.count("*").alias("leituras"),
            sum(map(F.count, SIGNAL_COLUMNS)).alias("valores"),
        )
    )


def telemetry_append_new(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    deliveries: Sequence[BatchWindow] = OVERLAPPING_BATCH_WINDOWS,
) -> DataFrame:
    """Append overlapping batches of readings, deduplicating on machine and timestamp.

    Historian delivery is at-least-once. Stored readings are never updated, so replaying a batch is a no-op.
    Writes to the lake's telemetry table, which the gold jobs can read, and returns the stored readings.
    """
    telemetry = read_table(spark, source, TELEMETRY)
    store = Store(spark, target)
    for start, end in deliveries:
        append_batch(store, telemetry.filter(in_range("recebido_em", start, end)))
    return store.read(UNIQUE_READINGS).drop(*LABEL_COLUMNS)


def append_batch(store: Store, batch: DataFrame) -> int:
    """Append the readings selected by `get_new_readings`, and return the number of rows written."""
    with store.transaction() as transaction:
        transaction.append(
            UNIQUE_READINGS, get_new_readings(store, batch), in_place=True
        )
    return transaction.row_counts[UNIQUE_READINGS.name]


def get_new_readings(store: Store, batch: DataFrame) -> DataFrame:
    """Return the deduplicated readings whose (machine, timestamp) key is not yet in the store.

    Among duplicates within the batch, the earliest arrival is kept. Only the date partitions that the batch touches
    are read, and their keys are unioned in and always rank first. A single shuffle therefore handles both kinds of
    duplicate and leaves the rows sorted by day and machine.
    """
    day = utc_date("leitura_em").alias("day")
    candidates = clean_readings(batch).select("*", day, F.lit(True).alias("is_new"))
    counts_by_day = count_readings_by_day(candidates)
    max_rows = sum(counts_by_day.values())
    if counts_by_day and not store.is_blank(UNIQUE_READINGS):
        stored_keys = store.read(UNIQUE_READINGS, days=counts_by_day).select(
            *UNIQUE_READINGS.key, day
        )
        scan_metrics = Observation()
        filtered_keys = sift_by_day(
            stored_keys.observe(scan_metrics, F.count("*").alias("rows")),
            candidates,
            "tag",
            "day",
        )
        # `first_per_key` samples its input twice before shuffling; checkpoint so each pass doesn't rescan the partitions.
        existing_keys = checkpoint(filtered_keys.drop("day"))
        max_rows += scan_metrics.get["rows"]
        candidates = union_all(
            [candidates, existing_keys.select("*", day, F.lit(False).alias("is_new"))]
        )
    order_by = [
        "is_new",
        "recebido_em",
        *map(F.asc_nulls_last, [*SIGNAL_COLUMNS, *LABEL_COLUMNS]),
    ]
    return (
        first_per_key(candidates, ["day", *UNIQUE_READINGS.key], order_by, max_rows)
        .filter("is_new")
        .drop("day", "is_new")
    )
