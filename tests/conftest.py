import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("riskloom-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.sparkContext.getCheckpointDir() or session.conf.get("spark.checkpoint.dir", None)):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="riskloom-test-"))
    yield session
