import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from skyledger.session import build_session
from skyledger.sources.workspace import CHECKPOINT_SETTING
from tests.awkward_data import generate_edge_case_tables
from tests.builders import write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a local SparkSession that retries failed tasks, as a cluster would.

    The session time zone has DST transitions within the test data, to catch results that depend on the time zone.
    """
    session = build_session(
        {
            "spark.master": "local[*, 2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            # The tests are too short to benefit from the optimizing (C2) JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get(CHECKPOINT_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Return a directory of small multi-file tables with ties, boundary values and malformed records."""
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Return a directory of empty tables."""
    return write_data_folder(tmp_path_factory.mktemp("empty"))
