"""Read input tables from any supported source using their declared schemas."""

from collections.abc import Callable, Mapping
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.schemas import ADDED_ROW_TABLES, APPLICATION_TABLES, Table
from keelwatch.sources.database import Database
from keelwatch.sources.store import Store

Source = str | PathLike | Mapping[str, DataFrame] | Callable[[Table], DataFrame]
"""The source of a query's input tables.

Either a directory with one `<table>.parquet` file or directory per table, a mapping of table names to DataFrames,
or a reader function such as those returned by `from_catalog`, `with_database` and `with_store_overlay`.
"""


def read_table(spark: SparkSession, source: Source, table: Table) -> DataFrame:
    """Read the table's declared columns. The explicit schema avoids a schema inference job."""
    if path := _table_path(source, table):
        return spark.read.schema(table.schema).parquet(path)
    rows = source[table.name] if isinstance(source, Mapping) else source(table)
    return rows.select(
        *(rows[field.name].cast(field.dataType) for field in table.fields)
    )


def read_tables(spark: SparkSession, source: Source, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, source, table) for table in tables]


def from_catalog(spark: SparkSession, schema: str) -> Source:
    """Return a source that reads tables of any format from a schema in the session catalog."""
    return lambda table: spark.read.table(f"{schema}.{table.name}")


def with_database(spark: SparkSession, lake: Source, database: Database) -> Source:
    """Return a source that reads application tables from the live database and all others from the lake."""
    app_table_names = {table.name for table in APPLICATION_TABLES}

    def read(table: Table) -> DataFrame:
        if table.name in app_table_names:
            return database.read(spark, database.name_of(table))
        return read_table(spark, lake, table)

    return read


def with_store_overlay(source: Source, store: Store) -> Source:
    """Return a source that prefers the store's tables, falling back to `source` plus any rows added in the store."""

    def read(table: Table) -> DataFrame:
        if store.exists(table):
            return store.read(table)
        rows = read_table(store.spark, source, table)
        return (
            rows.unionByName(_read_added_rows(store, table, rows))
            if _has_added_rows(store, table)
            else rows
        )

    return read


def open_store(
    spark: SparkSession, source: Source, target: str | None, *tables: Table
) -> Store:
    """Open the store at `target`, initializing any missing tables from `source`.

    File-based tables are shallow-cloned: the store references their files and writes only changes.
    """
    store = Store(spark, target)
    with store.transaction() as transaction:
        for table in tables:
            if store.exists(table):
                continue
            if (path := _table_path(source, table)) and not _has_added_rows(
                store, table
            ):
                transaction.clone(table, path)
            else:
                transaction.replace(
                    table, read_table(spark, with_store_overlay(source, store), table)
                )
    return store


def _has_added_rows(store: Store, table: Table) -> bool:
    return table.name in ADDED_ROW_TABLES and not store.is_blank(
        ADDED_ROW_TABLES[table.name]
    )


def _read_added_rows(store: Store, table: Table, source_rows: DataFrame) -> DataFrame:
    """Read the rows added in the store, excluding those the application has since imported under the same id."""
    added_rows = store.read(ADDED_ROW_TABLES[table.name])
    return added_rows.join(
        source_rows.filter(F.col("id") >= added_rows.agg(F.min("id")).scalar()),
        "id",
        "left_anti",
    )


def _table_path(source: Source, table: Table) -> str | None:
    return (
        f"{source}/{table.name}.parquet" if isinstance(source, str | PathLike) else None
    )
