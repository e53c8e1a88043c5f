import os

import pytest
from pyspark.sql import SparkSession

from tests.datasets import write_edge_case_tables, write_empty_tables
from tidelog.folders import Folder, create_scratch_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Deliberately use a time zone far from UTC: results must not depend on the session time zone.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dirs():
    """Return the sample data directories, keyed by scale factor."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return {scale: f"{root}/sf{scale}" for scale in ("0.001", "0.01", "0.1")}


@pytest.fixture(scope="session")
def sample_dir(sample_dirs):
    return sample_dirs["0.01"]


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def work(spark):
    """Return a scratch folder created by the library."""
    return create_scratch_folder(spark, "test")


@pytest.fixture
def given(spark, tmp_path):
    """Return a caller-provided folder that the library did not create."""
    return Folder(spark, str(tmp_path))
