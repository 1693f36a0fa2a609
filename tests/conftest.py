import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (required environment variable)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    # Tests run on a local master, so a local checkpoint folder is the shared folder.
    ckpt = tempfile.mkdtemp(prefix="sentinela-test-")
    s = (
        SparkSession.builder.master("local[*]")
        .appName("sentinela-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", ckpt)
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root(), "odd")
