"""Exactly-once streaming ingestion into a store, from a landing directory or a replayed source table."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.operators.scratch import unique_name
from keelwatch.operators.skew import join_dimension
from keelwatch.schemas import Table
from keelwatch.sources.files import HadoopFileSystem
from keelwatch.sources.store import Store, Transaction
from keelwatch.sources.tables import Source, read_table

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_FILES = 48


@dataclass(frozen=True)
class Intake:
    """Input and trigger settings for a streaming job.

    If `landing` is set, the job reads new Parquet files from that directory every `pause_seconds` for
    `duration_seconds` (which may be infinite), then processes any remaining files and stops. Each micro-batch reads
    at most `files_per_batch` files. Without `landing`, the source table is replayed in `deliveries` chunks, and the
    job is stopped and restarted after each one.
    """

    landing: str | None = None
    pause_seconds: float = 60
    duration_seconds: float = 0
    files_per_batch: int = 10_000
    deliveries: int = 3

    def once(self, landing: str) -> "Intake":
        """Return a copy configured to process only the files currently in `landing`."""
        return replace(self, landing=landing, duration_seconds=0)


REPLAY_INTAKE = Intake()


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that reads `table` rows and calls `step` to write each micro-batch.

    If `plan` is set, for example to a streaming aggregation, `step` receives the result rows updated by each batch.
    `arrival` is the column that defines arrival order, or None to use file order.
    """

    name: str
    table: Table
    arrival: str | None
    step: Callable[[Transaction, DataFrame], None]
    plan: Callable[[DataFrame], DataFrame] | None = None

    def run(self, store: Store, source: Source, intake: Intake) -> None:
        if intake.landing is None:
            for landing_dir in self.replay(store, source, intake.deliveries):
                self.follow(store, intake.once(landing_dir))
        else:
            self.follow(store, intake)

    def follow(self, store: Store, intake: Intake) -> None:
        """Run the query from its checkpoint, which is kept in the store so that both share a lifecycle."""
        stream = (
            store.spark.readStream.schema(self.table.schema)
            .options(
                recursiveFileLookup=True, maxFilesPerTrigger=intake.files_per_batch
            )
            .parquet(str(intake.landing))
        )
        writer = (
            (self.plan(stream) if self.plan else stream)
            .writeStream.outputMode("update")
            .option(
                "checkpointLocation", f"{store.root}/streams/{self.name}/checkpoint"
            )
            .foreachBatch(
                lambda batch, batch_id: self.commit_batch(store, batch, batch_id)
            )
        )
        if intake.duration_seconds:
            query = writer.trigger(
                processingTime=f"{intake.pause_seconds} seconds"
            ).start()
            try:
                query.awaitTermination(
                    None
                    if math.isinf(intake.duration_seconds)
                    else intake.duration_seconds
                )
            finally:
                query.stop()
        writer.trigger(availableNow=True).start().awaitTermination()

    def commit_batch(self, store: Store, batch: DataFrame, batch_id: int) -> None:
        """Commit a batch's writes with its id for idempotency, since Spark retries the last batch after a crash."""
        mark_key = f"batch:{self.name}"
        store.refresh()
        if store.mark(mark_key) == batch_id:
            # Already committed, but the batch must still be evaluated for the streaming state to advance.
            batch.write.format("noop").mode("append").save()
            return
        with store.transaction() as transaction:
            self.step(transaction, batch)
            transaction.marks[mark_key] = batch_id

    def replay(self, store: Store, source: Source, num_chunks: int) -> Iterator[str]:
        """Publish the source table in equal-width arrival ranges, yielding the landing directory after each chunk.

        Chunks published by an earlier run are left unchanged, so a replay is also resumable.
        """
        df = read_table(store.spark, source, self.table)
        arrival_order = (
            F.col(self.arrival) if self.arrival else F.monotonically_increasing_id()
        )
        df = df.withColumn("delivery", arrival_order.cast("double"))
        arrival = F.col("delivery")
        min_arrival, max_arrival = df.agg(F.min(arrival), F.max(arrival)).first()
        bucket = F.least(
            F.width_bucket(arrival, F.lit(min_arrival), F.lit(max_arrival), num_chunks),
            F.lit(num_chunks),
        )
        stream_dir = f"{store.root}/streams/{self.name}"
        staging_dir = f"{stream_dir}/{unique_name('staging')}"
        landing_dir = f"{stream_dir}/landing"
        with unsorted_writes(df.sparkSession):
            df.withColumn("delivery", bucket).write.partitionBy("delivery").parquet(
                staging_dir
            )
        fs = HadoopFileSystem(store.spark, stream_dir)
        fs.make_folder(landing_dir)
        for chunk_id in range(1, num_chunks + 1):
            if fs.exists(f"{staging_dir}/delivery={chunk_id}"):
                fs.publish(
                    f"{staging_dir}/delivery={chunk_id}", f"{landing_dir}/{chunk_id}"
                )
            yield landing_dir


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output writers so that partitioned writes avoid sorting each task's entire input split.

    This also applies to streams started in the block. A task that reaches `MAX_OPEN_FILES` sorts its remaining rows.
    """
    previous_limit = spark.conf.get(OPEN_FILES_SETTING)
    spark.conf.set(OPEN_FILES_SETTING, max(int(previous_limit), MAX_OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES_SETTING, previous_limit)


def union_with_stored_rows(
    store: Store, table: Table, batch: DataFrame, keys: list[str]
) -> DataFrame:
    """Union the batch with the stored rows that match it on `keys`.

    The last key should increase over time, so that filtering on its minimum in the batch can prune older files.
    """
    if store.is_blank(table):
        return batch
    candidates = store.read(table).filter(
        F.col(keys[-1]) >= batch.agg(F.min(keys[-1])).scalar()
    )
    return join_dimension(
        candidates, batch.select(*keys).distinct(), keys, "left_semi"
    ).unionByName(batch)
