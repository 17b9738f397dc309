import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.operators.skew import MAX_GROUP_ROWS_SETTING
from keelwatch.schemas import TELEMETRY, Table
from keelwatch.session import build_session
from keelwatch.sources.store import Store
from tests.rough_tables import write_dirty_tables

# Force small tables through the large-table code paths, in a time zone far from UTC.
STRESS_SPARK_CONF = {
    MAX_GROUP_ROWS_SETTING: "40",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "Pacific/Chatham",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -Xmn1g -Dderby.stream.error.file={tmp_dir}/derby.log",
        # Spark renders every query plan for its listeners, and the tests run thousands of short queries.
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(test_data: Path) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def small_tables(test_data: Path) -> str:
    return str(test_data / "sf0.001")


@pytest.fixture(scope="session")
def rough_tables(small_tables: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dirty_tables(small_tables, tmp_path_factory.mktemp("rough"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def strained(configure: Callable[[dict[str, str]], None]) -> None:
    configure(STRESS_SPARK_CONF)


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def scanned_readings(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Accumulator:
    """Return an accumulator that counts the telemetry rows read through `Store.read`, once per scan."""
    original_read = Store.read
    rows_scanned = spark.sparkContext.accumulator(0)
    count_row = F.udf(
        lambda: rows_scanned.add(1) or True, "boolean"
    ).asNondeterministic()

    def read_and_count(store: Store, table: Table, **kwargs) -> DataFrame:
        df = original_read(store, table, **kwargs)
        return df.filter(count_row()) if table.name == TELEMETRY.name else df

    monkeypatch.setattr(Store, "read", read_and_count)
    return rows_scanned
