import os

import pytest
from pyspark.sql import SparkSession

from gridseer.settings import RECOMMENDED_SPARK_CONF
from tests.awkward_tables import write_edge_case_tables

# The tests run thousands of tiny jobs, so Spark's default buffer allocation and bookkeeping would dominate the runtime.
LOW_OVERHEAD_CONF = {
    "spark.broadcast.blockSize": "64k",
    "spark.buffer.pageSize": "1m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config(map=RECOMMENDED_SPARK_CONF | LOW_OVERHEAD_CONF)
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_folder(data_folder):
    return os.path.join(data_folder, "sf0.001")


@pytest.fixture(scope="session")
def sample_folder(data_folder):
    return os.path.join(data_folder, "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session", params=["sample", "awkward"])
def folder(request):
    """Parametrize a test over the sample tables and the edge-case tables."""
    return request.getfixturevalue(f"{request.param}_folder")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
