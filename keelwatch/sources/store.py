"""Parquet tables with atomic multi-table commits and change feeds.

The jobs need merges, change feeds and multi-table commits, none of which plain Parquet supports. Each write is
an ordinary Spark write to a new directory, and a single manifest, published last, commits the directories to their
tables. Files left by an interrupted job are invisible to readers. A merge writes only the changed rows, and its
output directory also serves as the change feed. Files are never modified or deleted.

    store = Store(spark, "hdfs:///maintenance/lake")
    with store.transaction() as transaction:
        transaction.merge(WORK_ORDERS, orders)
        transaction.append(STATUS_HISTORY, events)
    store.read(WORK_ORDERS)
"""

import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import replace
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from keelwatch.functions.clock import falls_on, utc_date
from keelwatch.functions.conditions import is_in, lookup
from keelwatch.operators.changes import (
    CHANGE_TYPE,
    COMMIT_VERSION,
    DELETE,
    INSERT,
    POSTIMAGE,
    UpdateCondition,
    any_difference,
    apply_changes,
    with_change_type,
    compute_upsert_changes,
    net_changes,
)
from keelwatch.operators.reshape import union_all
from keelwatch.operators.scratch import new_scratch_path
from keelwatch.schemas import DATE, LONG, STRING, Table, optional, required
from keelwatch.sources.files import HadoopFileSystem
from keelwatch.sources.manifest import Manifest, TableState

# Files are stored in `<table>/write_id=<id>`, with `utc_day=<date>` subdirectories for date-partitioned tables.
# If `dated_by` is a DATE column, the table holds aggregates, so it has monthly partitions named after their first day.
WRITE_ID = "write_id"
UTC_DAY = "utc_day"
TABLE_NAME = "table_name"
PARTITION_FIELDS = [
    required(WRITE_ID, STRING, "The write"),
    optional(UTC_DAY, DATE, "The row's day"),
]

# Metadata columns added to every row the store writes. Cloned files have neither.
CHANGE_METADATA_FIELDS = [
    optional(CHANGE_TYPE, STRING, "What the row does to its key"),
    optional(COMMIT_VERSION, LONG, "Version of the table that wrote it"),
]

# A table with more directories than this is compacted after the commit.
MAX_FOLDERS = 32

# Compaction rewrites the whole table once its patches reach this fraction of the snapshot size in bytes.
REWRITE_SHARE = 0.25


class Store:
    """The tables under a root directory, as of the last commit this instance loaded or made."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        """If `root` is omitted, create an empty store in the cluster's checkpoint directory."""
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark, "store")
        self._files = HadoopFileSystem(spark, self.root)
        self.refresh()

    def refresh(self) -> None:
        """Load the latest manifest to pick up commits from other writers."""
        self._manifest = Manifest.latest(self._files, self.root)

    def exists(self, table: Table) -> bool:
        return table.name in self._manifest.tables

    def is_blank(self, table: Table) -> bool:
        """Return whether the table is missing or has no data directories."""
        return not self.exists(table) or not self.state(table).folders

    def state(self, table: Table) -> TableState:
        if not self.exists(table):
            raise LookupError(f"There is no table {table.name} in {self.root}")
        return self._manifest.tables[table.name]

    def layout(self, table: Table) -> Table:
        """Return the table definition with its stored key, schema and partitioning."""
        state = self.state(table)
        return _with_stored_schema(table, state)

    def version(self, table: Table) -> int:
        """Return the table version, which increments on every write."""
        return self.state(table).version

    def mark(self, name: str) -> int | None:
        """Return a progress marker that a job committed along with its data."""
        return self._manifest.marks.get(name)

    def peak(self, table: Table, name: str) -> int:
        """Return the high-water mark for one of the table's `peaks`, or 0 if there is none.

        Writes keep high-water marks up to date. The table is scanned once to cover rows added without a write.
        """
        if not self.is_blank(table) and not self.mark(f"scanned:{table.name}"):
            max_values = (
                self.read(table)
                .agg(*_high_water_mark_aggregates(table))
                .first()
                .asDict()
            )
            self._commit({}, self._raised(max_values) | {f"scanned:{table.name}": 1})
        return self.mark(f"peak:{table.name}:{name}") or 0

    def read(
        self,
        table: Table,
        *,
        days: Collection[date] | None = None,
        with_version: bool = False,
    ) -> DataFrame:
        """Read the table, optionally filtered to `days` if it is date-partitioned.

        `with_version` adds the `_commit_version` that last wrote each row.
        """
        state = self.state(table)
        rows = self._scan(table, state.snapshot, days).drop(CHANGE_TYPE)
        if state.patches:
            rows = apply_changes(rows, self._net_patches(table, days), state.key)
        if days is not None and state.dated_by:
            rows = rows.filter(
                (is_in if _is_date(rows, state.dated_by) else falls_on)(
                    state.dated_by, days
                )
            )
        return rows if with_version else rows.drop(COMMIT_VERSION)

    def changes(self, table: Table, after: int) -> DataFrame | None:
        """Return the change feed for versions above `after`, or None if the table has since been overwritten."""
        directories = self._manifest.feed(self._files, self.root, table.name, after)
        return (
            None
            if directories is None
            else self._scan(
                table, [directory for directory in directories if directory]
            )
        )

    def create(self, *tables: Table) -> None:
        """Create any missing tables as empty tables."""
        with self.transaction() as transaction:
            for table in tables:
                transaction.create(table)

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Open a transaction whose writes run concurrently and commit when the block exits."""
        with ThreadPoolExecutor() as pool:
            transaction = Transaction(self, pool)
            yield transaction
            table_states = transaction.wait()
        self._commit(table_states, transaction.marks | self._raised(transaction.peaks))
        for table in transaction.written:
            if len(self.state(table).folders) > MAX_FOLDERS:
                self.compact(table)

    def compact(self, table: Table) -> None:
        """Compact the table's directories and files, avoiding large rewrites. Preserve rows, version and change feed."""
        state = self.state(table)
        sizes = {directory: self._size(directory) for directory in state.folders}

        def write_compacted(rows: DataFrame) -> str:
            rebalanced = rows if state.dated_by else rows.hint("rebalance")
            return self.write_folder(self.layout(table), rebalanced)[0]

        if sum(map(sizes.get, state.patches)) >= REWRITE_SHARE * sum(
            map(sizes.get, state.snapshot)
        ):
            state = replace(
                state,
                snapshot=[write_compacted(self.read(table, with_version=True))],
                patches=[],
            )
        elif len(state.patches) > len(state.snapshot):
            state = replace(state, patches=[write_compacted(self._net_patches(table))])
        else:
            by_size = sorted(state.snapshot, key=sizes.get, reverse=True)
            large_dirs = by_size[: len(by_size) // 2]
            small_dirs = by_size[len(by_size) // 2 :]
            state = replace(
                state,
                snapshot=[*large_dirs, write_compacted(self._scan(table, small_dirs))],
            )
        self._commit({table.name: state}, {})

    def write_folder(
        self, table: Table, rows: DataFrame, in_place: bool = False
    ) -> tuple[str, dict[str, int | None]]:
        """Write rows to a new, uncommitted directory. Return its path with the row count and high-water marks."""
        directory = _new_write_path(table.name)
        observation = Observation()
        if table.dated_by:
            rows = _partition_by_day(rows, table.dated_by, in_place=in_place)
        writer = rows.observe(
            observation, F.count("*").alias("rows"), *_high_water_mark_aggregates(table)
        ).write
        writer.parquet(
            self._location(directory), partitionBy=UTC_DAY if table.dated_by else None
        )
        return directory, dict(observation.get)

    def write_folders(
        self, names: list[str], rows: DataFrame, dated_by: str
    ) -> dict[str, str | None]:
        """Route rows by `table_name` to a new directory per table. Return each table's path, or None if it got no rows."""
        staging_path = self._location(_new_write_path("_drafts"))
        directories = {name: _new_write_path(name) for name in names}
        _partition_by_day(rows, dated_by, TABLE_NAME).write.parquet(
            staging_path, partitionBy=[TABLE_NAME, UTC_DAY]
        )
        for name in names:
            self._files.make_folder(self._location(name))
            if not self._files.exists(
                partition_path := f"{staging_path}/{TABLE_NAME}={name}"
            ):
                directories[name] = None
            elif not self._files.publish(
                partition_path, self._location(directories[name])
            ):
                raise OSError(f"Could not move {partition_path} into its table")
        return directories

    def read_folders(
        self, table: Table, directories: list[str], days: Collection[date] | None = None
    ) -> DataFrame:
        """Read the directories, including change type and commit version. Prune partitions outside `days`."""
        layout = table.with_fields(*CHANGE_METADATA_FIELDS)
        partitioned_dirs = [
            directory
            for directory in directories
            if layout.dated_by and not _is_cloned(directory)
        ]
        unpartitioned_dirs = [
            directory for directory in directories if directory not in partitioned_dirs
        ]
        scans = (
            [self._scan_days(layout, partitioned_dirs, days)]
            if partitioned_dirs
            else []
        )
        if unpartitioned_dirs or not partitioned_dirs:
            scans.append(
                self.spark.read.schema(layout.schema).parquet(
                    *map(self._location, unpartitioned_dirs)
                )
            )
        # limit(0) tells the optimizer the relation is empty, so it can eliminate joins against it.
        rows = union_all(scans) if directories else union_all(scans).limit(0)
        defaults = {
            field.name: field.metadata["default"]
            for field in layout.fields
            if "default" in field.metadata
        }
        return rows.fillna(defaults) if defaults else rows

    def _location(self, directory: str) -> str:
        return directory if _is_cloned(directory) else f"{self.root}/{directory}"

    def _size(self, directory: str) -> int:
        location = self._location(directory)
        return HadoopFileSystem(self.spark, location).size(location)

    def _scan(
        self, table: Table, directories: list[str], days: Collection[date] | None = None
    ) -> DataFrame:
        return self.read_folders(self.layout(table), directories, days)

    def _scan_days(
        self, layout: Table, directories: list[str], days: Collection[date] | None
    ) -> DataFrame:
        rows = (
            self.spark.read.schema(layout.with_fields(*PARTITION_FIELDS).schema)
            .option("basePath", self._location(layout.name))
            .parquet(*map(self._location, directories))
        )
        if days is not None and _is_date(rows, layout.dated_by):
            days = {day.replace(day=1) for day in days}
        return (rows if days is None else rows.filter(is_in(UTC_DAY, days))).drop(
            WRITE_ID, UTC_DAY
        )

    def _net_patches(
        self, table: Table, days: Collection[date] | None = None
    ) -> DataFrame:
        state = self.state(table)
        patches = self._scan(
            table, state.patches, days if state.dated_by in state.key else None
        )
        return net_changes(patches, state.key) if len(state.patches) > 1 else patches

    def _raised(self, peaks: dict[str, int | None]) -> dict[str, int]:
        return {
            mark: value
            for mark, value in peaks.items()
            if (value or 0) > (self.mark(mark) or 0)
        }

    def _commit(
        self, table_states: dict[str, TableState], marks: dict[str, int]
    ) -> None:
        if table_states or marks:
            manifest = self._manifest.followed_by(table_states, marks)
            manifest.publish(self._files, self.root)
            self._manifest = manifest


class Transaction:
    """An atomic set of writes to a store, at most one per table. Missing tables are created on write.

    Entries in `marks` are committed with the data. After the commit, `row_counts` holds the number of rows
    written to each table.
    """

    def __init__(self, store: Store, pool: ThreadPoolExecutor):
        self.store = store
        self.marks: dict[str, int] = {}
        self.peaks: dict[str, int | None] = {}
        self.written: list[Table] = []
        self.row_counts: dict[str, int] = {}
        self._pool = pool
        self._states: dict[str, TableState] = {}
        self._running: dict[str, Future[TableState]] = {}

    def create(self, table: Table) -> None:
        """Create an empty table if it doesn't exist."""
        if not self.store.exists(table):
            self._states.setdefault(table.name, self._state(table))

    def clone(self, table: Table, path: str) -> None:
        """Initialize the table as a shallow clone of existing Parquet files, which must remain unchanged."""
        self._states[table.name] = self._state(table).replaced(
            HadoopFileSystem(self.store.spark, path).qualified(path)
        )
        if table.peaks:
            self.marks[f"scanned:{table.name}"] = 0

    def add_column(
        self, table: Table, field: StructField, default: bool | int | float | str
    ) -> None:
        """Add a column if it doesn't exist. Existing files aren't rewritten; `default` is filled in on read."""
        state = self._state(table)
        schema = StructType.fromJson(state.schema)
        if field.name not in schema.names:
            schema.add(
                field.name, field.dataType, False, field.metadata | {"default": default}
            )
            self._states[table.name] = replace(state, schema=schema.jsonValue())

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the table's data, key and schema."""
        self._states[table.name] = replace(
            _initial_table_state(table), version=self._state(table).version
        )
        self._start(table, with_change_type(rows, INSERT), TableState.replaced)

    def replace_several(
        self, tables: Sequence[Table], rows: DataFrame, table_name: Column
    ) -> None:
        """Overwrite tables with the same date partitioning in a single pass, routing each row by `table_name`."""
        fields = {field.name: field for table in tables for field in table.fields}
        columns = [
            F.expr(_conform_column_sql(field, rows.columns))
            for field in fields.values()
        ]
        states = {
            table.name: replace(
                _initial_table_state(table), version=self._state(table).version
            )
            for table in tables
        }
        version = lookup(
            table_name, {name: state.version + 1 for name, state in states.items()}
        ).cast("long")
        changes = with_change_type(
            rows.select(
                *columns, version.alias(COMMIT_VERSION), table_name.alias(TABLE_NAME)
            ),
            INSERT,
        )
        for name, directory in self.store.write_folders(
            list(states), changes, tables[0].dated_by
        ).items():
            self._states[name] = states[name].replaced(directory)

    def touch(self, table: Table) -> None:
        """Increment the table version without changing data or running a Spark job."""
        self._states[table.name] = self._state(table).patched(None)

    def append(self, table: Table, rows: DataFrame, *, in_place: bool = False) -> None:
        """Append rows. For a keyed table, the caller must ensure the keys are new.

        For a date-partitioned table, use `in_place` to skip the shuffle if each input partition spans only a few days.
        """
        self._start(
            table, with_change_type(rows, INSERT), TableState.appended, in_place
        )

    def append_new(
        self, table: Table, rows: DataFrame, days: Collection[date] | None = None
    ) -> None:
        """Append rows whose keys aren't already in the table. The input must be unique by key.

        If the table is date-partitioned on a key column, pass the input's `days` to prune other partitions.
        """
        if not self.store.is_blank(table):
            rows = rows.join(self.store.read(table, days=days), table.key, "left_anti")
        self.append(table, rows)

    def upsert(self, table: Table, rows: DataFrame) -> None:
        """Upsert rows without reading the table. The input must be unique by key."""
        self.change(table, with_change_type(rows, POSTIMAGE))

    def merge(
        self,
        table: Table,
        rows: DataFrame,
        replace_if: UpdateCondition = any_difference,
        keep: Column | None = None,
        days: Collection[date] | None = None,
    ) -> None:
        """Upsert rows, writing only actual changes. The input must be unique by key. See `compute_upsert_changes`.

        If the table is date-partitioned on a key column, pass the input's `days` to prune other partitions.
        """
        if self.store.is_blank(table):
            self.append(table, rows if keep is None else rows.filter(keep))
        else:
            self.change(
                table,
                compute_upsert_changes(
                    self.store.read(table, days=days), rows, table.key, replace_if, keep
                ),
            )

    def delete(self, table: Table, condition: Column) -> None:
        """Delete rows matching the condition from a keyed table."""
        self.change(
            table, with_change_type(self.store.read(table).filter(condition), DELETE)
        )

    def change(self, table: Table, changes: DataFrame) -> None:
        """Apply a change feed with at most one change per key, without reading the table."""
        if not table.key:
            raise ValueError(f"{table.name} has no key by which to change rows")
        self._start(table, changes, TableState.patched)

    def appended(self, table: Table) -> DataFrame:
        """Wait for the table's pending append and return its rows for use by other writes in this transaction."""
        state = self._running[table.name].result()
        rows = self.store.read_folders(
            _with_stored_schema(table, state),
            [directory for directory in state.feed[-1:] if directory],
        )
        return rows.drop(CHANGE_TYPE, COMMIT_VERSION)

    def wait(self) -> dict[str, TableState]:
        """Wait for all writes, and return the new state of each table."""
        return self._states | {
            name: future.result() for name, future in self._running.items()
        }

    def _state(self, table: Table) -> TableState:
        if table.name in self._states:
            return self._states[table.name]
        return (
            self.store.state(table)
            if self.store.exists(table)
            else _initial_table_state(table)
        )

    def _start(
        self,
        table: Table,
        changes: DataFrame,
        update_state: Callable[[TableState, str | None], TableState],
        in_place: bool = False,
    ) -> None:
        if table.name in self._running:
            raise ValueError(f"{table.name} is written twice in one transaction")
        state = self._state(table)
        columns = (
            _conform_column_sql(field, changes.columns)
            for field in StructType.fromJson(state.schema)
        )
        rows = changes.selectExpr(
            *columns, CHANGE_TYPE, f"{state.version + 1}L AS {COMMIT_VERSION}"
        )

        @inheritable_thread_target(self.store.spark)
        def write() -> TableState:
            directory, metrics = self.store.write_folder(
                _with_stored_schema(table, state), rows, in_place
            )
            row_count = self.row_counts[table.name] = metrics.pop("rows")
            self.peaks.update(metrics)
            return update_state(state, directory if row_count else None)

        self.written.append(table)
        self._running[table.name] = self._pool.submit(write)


def _initial_table_state(table: Table) -> TableState:
    return TableState(table.schema.jsonValue(), table.key, table.dated_by)


def _new_write_path(name: str) -> str:
    return f"{name}/{WRITE_ID}={uuid.uuid4().hex}"


def _with_stored_schema(table: Table, state: TableState) -> Table:
    return replace(
        table,
        key=state.key,
        fields=StructType.fromJson(state.schema).fields,
        dated_by=state.dated_by,
    )


def _high_water_mark_aggregates(table: Table) -> list[Column]:
    return [
        F.expr(f"max({expression}) AS `peak:{table.name}:{name}`")
        for name, expression in table.peaks.items()
    ]


def _partition_by_day(
    rows: DataFrame, dated_by: str, *partition_cols: str, in_place: bool = False
) -> DataFrame:
    """Add the date partition column. Rebalancing gives low-volume days one file and splits high-volume days."""

    def rebalance(df: DataFrame, date_col: str) -> DataFrame:
        return df if in_place else df.hint("rebalance", *partition_cols, date_col)

    if _is_date(rows, dated_by):
        monthly = rebalance(
            rows.withColumn(UTC_DAY, F.trunc(dated_by, "month")), dated_by
        )
        return monthly.sortWithinPartitions(*partition_cols, UTC_DAY, dated_by)
    return rebalance(rows.withColumn(UTC_DAY, utc_date(dated_by)), UTC_DAY)


def _is_date(rows: DataFrame, column: str) -> bool:
    return rows.schema[column].dataType == DATE


def _is_cloned(directory: str) -> bool:
    """Return whether the directory is cloned. Clones use full URIs; managed paths are relative to the store root."""
    return ":/" in directory


def _conform_column_sql(field: StructField, given: list[str]) -> str:
    """Build SQL to cast a column (null if missing) to its stored type. A null in a required column fails the write."""
    source_expr = f"`{field.name}`" if field.name in given else "NULL"
    expression = f"CAST({source_expr} AS {field.dataType.simpleString()})"
    if not field.nullable and "default" not in field.metadata:
        expression = (
            f"coalesce({expression}, raise_error('{field.name} must not be null'))"
        )
    return f"{expression} AS `{field.name}`"
