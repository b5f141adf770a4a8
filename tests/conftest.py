import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from chargelens.plans.warehouse import Warehouse
from chargelens.session import build_session
from chargelens.settings import FILE_PART_BYTES, SMALL_INPUT_BYTES, TASK_GROUP_ROWS
from chargelens.sources.tables import read_table
from tests.support.awkward import write_edge_case_tables
from tests.support.build import write_input_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g -XX:ReservedCodeCacheSize=512m",
        "spark.sql.ui.explainMode": "simple",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("sql-warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # A fractional-hour UTC offset exposes any result that depends on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample data folder sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session", params=["sample", "awkward"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def table(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[[str, list[dict]], DataFrame]:
    """Return a factory that writes rows to the named input table and reads it back as a DataFrame."""
    return lambda name, rows: read_table(
        spark, write_input_tables(tmp_path_factory.mktemp(name), **{name: rows}), name
    )


@pytest.fixture
def warehouse(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Warehouse:
    return Warehouse(spark, str(tmp_path_factory.mktemp("ware house")))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Set Spark config values for one test. Use only for keys that are otherwise unset, as teardown unsets them."""
    keys = []

    def apply_settings(settings: dict) -> None:
        keys.extend(settings)
        for key, value in settings.items():
            spark.conf.set(key, str(value))

    yield apply_settings
    for key in keys:
        spark.conf.unset(key)


@pytest.fixture
def as_if_large(configure: Callable[[dict], None]) -> None:
    """Force the large-input code paths on small inputs: split groups and files, and disable broadcast joins."""
    configure(
        {
            SMALL_INPUT_BYTES.key: 0,
            TASK_GROUP_ROWS.key: 12,
            FILE_PART_BYTES.key: 100,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
