import os

import pytest

from riskframe.session import build_session

TEST_OPTIONS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "ERROR",
    # Tests run many short queries, so the JVM's optimising JIT compiler is not worth its overhead.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}


def get_test_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoint_options = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))
    }
    return build_session(
        "riskframe-tests", "local[*]", TEST_OPTIONS | checkpoint_options
    )


@pytest.fixture(scope="session")
def data():
    """Return the path to a dataset with about 2,000 applications."""
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_data():
    """Return the path to a dataset with about 200 applications."""
    return get_test_data_dir("sf0.001")


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so that small tables are partitioned like large ones."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
