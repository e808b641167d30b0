import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from farebox.session import SESSION_CONF


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[4]").appName("farebox-tests")
    for key, value in SESSION_CONF.items():
        builder = builder.config(key, value)
    session = builder.config("spark.sql.shuffle.partitions", "8").getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        configured = session.sparkContext.getConf().get("spark.checkpoint.dir", None)
        session.sparkContext.setCheckpointDir(configured or tempfile.mkdtemp(prefix="farebox-tests-"))
    yield session


def feed(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
