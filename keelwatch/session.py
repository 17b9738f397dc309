"""Spark session configuration tuned for this library. Job results do not depend on these settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

TIMESTAMP_SETTING = "spark.sql.parquet.outputTimestampType"

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default INT96 encoding has no statistics, which prevents row group skipping on timestamp filters.
    TIMESTAMP_SETTING: "TIMESTAMP_MICROS",
    # Streaming queries keep state per machine and day, which is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative jobs rerun the same plans, and one iteration has more stages than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, use the one set by spark-submit."""
    builder = SparkSession.builder.appName("keelwatch").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def timestamp_statistics(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure any session to write Parquet timestamps with statistics, enabling predicate pushdown."""
    previous_value = spark.conf.get(TIMESTAMP_SETTING)
    spark.conf.set(TIMESTAMP_SETTING, SETTINGS[TIMESTAMP_SETTING])
    try:
        yield
    finally:
        spark.conf.set(TIMESTAMP_SETTING, previous_value)
