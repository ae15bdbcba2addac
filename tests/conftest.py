import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from snapmart.session import CHECKPOINT_DIR_KEY, build_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.sessions import cramped
from tests.support.tables import SCHEMAS, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        # Retry a failed task once, to mimic task retries on a cluster.
        "local[*,2]",
        {
            CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", params=["roomy", "cramped"])
def any_spark(request, spark) -> SparkSession:
    """Run a test once with default settings and once forcing the large-data code paths."""
    return spark if request.param == "roomy" else cramped(spark)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a realistic dataset of about 2,000 employees."""
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    """Return the path to a realistic dataset of about 20,000 employees."""
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, []))


@pytest.fixture
def root(tmp_path) -> str:
    """The folder of a warehouse to which nothing has been published."""
    return str(tmp_path / "warehouse")


def _get_sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
