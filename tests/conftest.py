import os
import sys
from pathlib import Path

import pytest

from tests.builders import EdgeCaseDataGenerator, write_data_set
from tillhouse.operators.skew import HOT_ROWS_SETTING
from tillhouse.session import build_session
from tillhouse.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.compare")

DATA_SETS = ("recorded", "odd", "empty")

# Exercise the large-scale code paths on small data: hot keys, many partitions and no automatic broadcast joins.
CLUSTER_LIKE_SETTINGS = {
    HOT_ROWS_SETTING: 8,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.files.maxPartitionBytes": 16_384,
    "spark.sql.shuffle.partitions": 4,
}

# Speed up thousands of tiny jobs with a small memory footprint, a larger code cache for generated code, and a cheap
# way to spawn the ``chmod`` process that Hadoop runs for every local file.
SMALL_JOB_OPTIONS = (
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-Xmn400m",
    *(["-Djdk.lang.Process.launchMechanism=VFORK"] if sys.platform == "linux" else []),
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession in a time zone with daylight saving time. Results must not depend on the time zone."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": " ".join(SMALL_JOB_OPTIONS),
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Santiago",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def recorded_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return EdgeCaseDataGenerator().write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_data_set(tmp_path_factory.mktemp("empty"), {}, {})


@pytest.fixture(params=DATA_SETS)
def any_data(request) -> str:
    return request.getfixturevalue(f"{request.param}_data")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse.private(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def restart(monkeypatch):
    """Provide a function that simulates a process restart by resetting the set of directories it has created."""
    return lambda: monkeypatch.setattr("tillhouse.sources.files._MADE_HERE", set())


@pytest.fixture
def configure(spark):
    """Provide a function that overrides Spark session settings for the duration of a test."""
    original_settings = {}

    def set_conf(key: str, value) -> None:
        original_settings.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in reversed(original_settings.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def shuffled_rows(spark):
    """Provide a function that runs an action and returns the shuffle write record count for each of its stages."""

    def get_shuffle_write_counts() -> dict[int, int]:
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        stages = context.statusStore().stageList(
            None, False, False, no_quantiles, spark._jvm.java.util.ArrayList()
        )
        return {
            stage.stageId(): stage.shuffleWriteRecords()
            for stage in map(stages.apply, range(stages.size()))
        }

    def measure(action) -> list[int]:
        baseline = get_shuffle_write_counts()
        action()
        return [
            count
            for stage_id, count in get_shuffle_write_counts().items()
            if stage_id not in baseline
        ]

    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    return measure


@pytest.fixture
def as_on_a_cluster(configure):
    for key, value in CLUSTER_LIKE_SETTINGS.items():
        configure(key, value)
