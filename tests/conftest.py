import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from airtrust.scale.ordering import TASK_ROWS_SETTING
from airtrust.session import build_session
from airtrust.sources.files import Folder
from airtrust.sources.inputs import SCHEMAS
from tests import workers
from tests.compare import connect_duckdb

# Nullable columns by table. These tables may also contain duplicate rows.
NULLABLE_COLUMNS = {
    "measurements": [
        "sensor_id",
        "location_name",
        "datetime_utc",
        "lat",
        "lon",
        "parameter",
        "value",
        "unit",
    ],
    "fetch_log": ["http_status", "size_bytes", "header_line"],
    "alert_reviews": ["genuine"],
}
# Spark serializes about a thousand Hadoop defaults with every scan and write. The local filesystem needs none of these.
_CLUSTER_CONFIG_PATTERN = r"^(yarn|dfs|ipc|ha|fs\.(s3a|azure|viewfs)|hadoop\.(http|registry)|mapreduce\.jobhistory)\."


def pytest_addoption(parser: pytest.Parser) -> None:
    workers.add_options(parser)


def pytest_runtestloop(session: pytest.Session) -> bool | None:
    return workers.run(session)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "4",
        # Results must not depend on the session time zone, so the tests use an unusual one.
        "spark.sql.session.timeZone": "Australia/Lord_Howe",
        # The tests run many tiny jobs, so full JIT optimisation would cost more than running them.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
            "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
        ),
        "spark.driver.memory": "4g",
        # Listing local directories on the driver is faster than launching a parallel listing job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("FATAL")
    hadoop_conf = session._jsc.hadoopConfiguration()
    for key in list(hadoop_conf.getValByRegex(_CLUSTER_CONFIG_PATTERN)):
        hadoop_conf.unset(key)
    yield session
    session.stop()


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Folder:
    return Folder(spark, str(tmp_path / "out"))


@pytest.fixture
def with_task_rows(spark: SparkSession) -> Callable[[int], SparkSession]:
    """Return a session factory that sets the row count at which a group is too large for a single task."""

    def make_session(row_threshold: int) -> SparkSession:
        session = spark.newSession()
        session.conf.set(TASK_ROWS_SETTING, str(row_threshold))
        return session

    return make_session


def _sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def tiny_data() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_data() -> str:
    return _sample_data_dir("sf0.01")


def _make_dirty_copy(source_dir: str, target_dir: Path) -> str:
    """Copy the input tables, injecting nulls into nullable columns and duplicating some rows."""
    with connect_duckdb(source_dir) as connection:
        for name in SCHEMAS:
            query = f"SELECT * FROM {name}"
            if name in NULLABLE_COLUMNS:
                null_exprs = ", ".join(
                    f"IF(hash(t, '{c}') % 199 = 0, NULL, {c}) AS {c}"
                    for c in NULLABLE_COLUMNS[name]
                )
                query = f"SELECT t.* REPLACE ({null_exprs}) FROM {name} AS t, range(IF(hash(t) % 37 = 0, 2, 1))"
            connection.sql(query).write_parquet(str(target_dir / f"{name}.parquet"))
    return str(target_dir)


@pytest.fixture(scope="session")
def dirty_data(small_data: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return _make_dirty_copy(small_data, tmp_path_factory.mktemp("dirty"))


@pytest.fixture(scope="session")
def tiny_dirty_data(tiny_data: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return _make_dirty_copy(tiny_data, tmp_path_factory.mktemp("tiny-dirty"))
