"""Maintenance jobs for the application's tables: test data cleanup and schema migrations."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.operators.reshape import union_all
from keelwatch.schemas import LOCKOUTS, STATUS_HISTORY, WORK_ORDERS, WORK_PERMITS
from keelwatch.sources.store import Store
from keelwatch.sources.tables import Source, open_store

log = logging.getLogger(__name__)

# Markers that identify the orders and audit rows written by the load generator.
LOAD_TEST_TITLE = "[carga]"
LOAD_TEST_COMMENT = "gerador de carga"


def purge_load_test(store: Store) -> dict[str, int]:
    """Delete load test orders and audit rows in one commit, and return the deleted row count per table."""
    with store.transaction() as transaction:
        transaction.delete(WORK_ORDERS, F.col("titulo").startswith(LOAD_TEST_TITLE))
        transaction.delete(STATUS_HISTORY, F.col("comentario") == LOAD_TEST_COMMENT)
    for table, count in transaction.row_counts.items():
        log.info("Purged %d rows from %s", count, table)
    return transaction.row_counts


def purge_load_test_orders(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Delete load test data from the stored orders and audit log, and return the remaining row ids per table."""
    tables = (WORK_ORDERS, STATUS_HISTORY)
    store = open_store(spark, source, target, *tables)
    purge_load_test(store)
    return union_all(
        store.read(table).select(F.lit(table.name).alias("tabela"), "id")
        for table in tables
    )


def migrate_lockout_schema(store: Store) -> None:
    """Add the `requer_loto` column to stored permits, false for existing rows, and create the lockout table.

    The migration is idempotent and rewrites no rows.
    """
    with store.transaction() as transaction:
        transaction.add_column(
            WORK_PERMITS, WORK_PERMITS.field("requer_loto"), default=False
        )
        transaction.create(LOCKOUTS)


def append_flagged_permits(store: Store, permits: DataFrame) -> DataFrame:
    """Append permits that include the lockout flag, migrating the schema if needed, and return the full table."""
    migrate_lockout_schema(store)
    with store.transaction() as transaction:
        transaction.append_new(WORK_PERMITS, permits)
    return store.read(WORK_PERMITS)
