import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators.lookup import BROADCAST_LIMIT_SETTING
from ebbwatch.session import build_session
from ebbwatch.sources.store import ResultStore
from ebbwatch.sources.tables import read_table

TEST_SETTINGS = {"spark.driver.memory": "6g", "spark.sql.shuffle.partitions": "8"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    warehouse_conf = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse"))
    }
    session = build_session("local[*]", TEST_SETTINGS | warehouse_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path to the 1,000-customer dataset."""
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the path to the 10,000-customer dataset, which is large enough for model evaluation."""
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the path to the 100,000-customer dataset."""
    return sample_data_dir("sf0.1")


@pytest.fixture(params=["small_dir", "awkward_dir"])
def any_dir(request: pytest.FixtureRequest) -> str:
    """Run a test on the small dataset, and on the edge-case dataset with partition coalescing disabled."""
    if request.param == "awkward_dir":
        request.getfixturevalue("many_partitions")
    return request.getfixturevalue(request.param)


@pytest.fixture
def customers(spark: SparkSession, small_dir: str) -> DataFrame:
    return read_table(spark, small_dir, "bank_customers")


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> ResultStore:
    return ResultStore(spark, str(tmp_path / "results"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that sets Spark config values for the duration of one test."""
    changed_keys = []

    def set_conf(key: str, value: str) -> None:
        changed_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in changed_keys:
        spark.conf.unset(key)


@pytest.fixture
def many_partitions(configure) -> None:
    """Disable AQE partition coalescing so that even small inputs span multiple shuffle partitions."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def no_broadcasts(configure, many_partitions) -> None:
    """Treat every lookup table as too large to broadcast."""
    configure(BROADCAST_LIMIT_SETTING, "-1")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
