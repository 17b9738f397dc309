"""Sync lake tables to serving copies, either as full snapshots or incrementally.

The application reads only these copies, never the lake, so it is isolated from slow or failed refreshes.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.functions.conditions import any_of
from keelwatch.jobs.gold import PREVIOUS_RUN, refresh_daily, refresh_gold
from keelwatch.operators.changes import (
    CHANGE_TYPE,
    COMMIT_VERSION,
    PREIMAGE,
    diff_snapshots,
    net_changes,
)
from keelwatch.operators.reshape import union_all
from keelwatch.schemas import (
    DAILY_TELEMETRY,
    EQUIPMENT,
    GOLD_TABLES,
    LAKE_VERSION,
    Table,
)
from keelwatch.sources.database import Database
from keelwatch.sources.database_copy import sync_to_database
from keelwatch.sources.store import Store
from keelwatch.sources.tables import Source, read_table

# Default cutoff for the daily table's first run.
FIRST_RUN = datetime(2025, 6, 20, 6, tzinfo=UTC)


class InvalidKeyError(ValueError):
    """Raised when a table being published has a null or duplicate key."""


def sync_gold_triggered(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    cutoffs: Sequence[datetime] = (FIRST_RUN, PREVIOUS_RUN),
) -> DataFrame:
    """Sync the daily table after its first run, then apply all later runs incrementally from the change feed.

    The runs are the same as in `gold_daily_telemetry`. Returns the serving copy, where `versao` is the version of
    the daily table that last changed the row.
    """
    lake = Store(spark, target)
    serving = get_serving_store(lake)
    for run_index, cutoff in enumerate([*cutoffs, None]):
        refresh_daily(lake, source, before=cutoff)
        if run_index in (0, len(cutoffs)):
            sync(lake, serving, [DAILY_TELEMETRY])
    return serving.read(DAILY_TELEMETRY).drop("leituras")


def sync_serving_copies(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    as_of: datetime | None = None,
    serving_database: Database | None = None,
) -> DataFrame:
    """Sync the master as a full snapshot and the gold tables incrementally, then reconcile each copy with its source.

    The gold tables are refreshed first if any is missing. If `serving_database` is given, its copies are synced too.
    Returns one row per table with the serving row count, the number of keys that differ from the source (expected
    to be zero), and the number of rows sent by this sync.
    """
    lake = Store(spark, target)
    if not all(map(lake.exists, GOLD_TABLES)):
        refresh_gold(spark, source, target=lake.root, as_of=as_of)
        lake.refresh()
    serving = get_serving_store(lake)
    master = read_table(spark, source, EQUIPMENT)
    synced_counts = {
        EQUIPMENT.name: publish_snapshot(serving, EQUIPMENT, master),
        **sync(lake, serving, GOLD_TABLES),
    }
    if serving_database:
        sync_to_database(serving, serving_database, [EQUIPMENT])
        sync_to_database(lake, serving_database, GOLD_TABLES)

    source_dfs = {
        EQUIPMENT: master,
        **{table: lake.read(table) for table in GOLD_TABLES},
    }
    return union_all(
        reconcile(serving, table, source_df).withColumn(
            "enviadas", F.lit(synced_counts.get(table.name, 0)).cast("long")
        )
        for table, source_df in source_dfs.items()
    )


def get_serving_store(lake: Store) -> Store:
    """Return the store that holds a lake's serving copies."""
    return Store(lake.spark, f"{lake.root}/serving")


def publish_snapshot(serving: Store, table: Table, df: DataFrame) -> int:
    """Overwrite the serving copy and return its row count. Null or duplicate keys raise, leaving the old copy intact."""
    is_invalid_key = any_of(map(F.isnull, table.key)) | (F.col("count") > 1)
    if violation := df.groupBy(*table.key).count().filter(is_invalid_key).first():
        raise InvalidKeyError(
            f"Null or repeated key in {table.name}: {violation.asDict()}"
        )
    with serving.transaction() as transaction:
        transaction.replace(table, df)
    return transaction.row_counts[table.name]


def sync(lake: Store, serving: Store, tables: Sequence[Table]) -> dict[str, int]:
    """Update the serving copies in one commit, and return the number of rows synced per table.

    Falls back to a full copy on the first sync, or when the change feed no longer covers the last synced version.
    The synced version is committed atomically with the rows, so an interrupted sync is safe to retry.
    """
    with serving.transaction() as transaction:
        for table in tables:
            watermark_key = f"synced:{table.name}"
            synced_version = serving.mark(watermark_key)
            if synced_version == lake.version(table):
                continue
            serving_table = lake.layout(table).with_fields(LAKE_VERSION)
            feed = (
                None
                if synced_version is None
                else lake.changes(table, after=synced_version)
            )
            if feed is None or serving.layout(table).columns != serving_table.columns:
                transaction.replace(
                    serving_table,
                    _with_lake_version(lake.read(table, with_version=True)),
                )
            else:
                transaction.change(
                    serving_table, _with_lake_version(net_changes(feed, table.key))
                )
            transaction.marks[watermark_key] = lake.version(table)
    return transaction.row_counts


def reconcile(serving: Store, table: Table, source_df: DataFrame) -> DataFrame:
    """Return one row with the serving copy's row count and its number of missing, extra or mismatched keys."""
    serving_df = serving.read(table).select(*source_df.columns)
    differences = diff_snapshots(serving_df, source_df, table.key).filter(
        F.col(CHANGE_TYPE) != PREIMAGE
    )
    return union_all([serving_df, differences]).select(
        F.lit(table.name).alias("tabela"),
        F.count_if(F.isnull(CHANGE_TYPE)).alias("servidas"),
        F.count(CHANGE_TYPE).alias("divergentes"),
    )


def _with_lake_version(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed(COMMIT_VERSION, LAKE_VERSION.name)
