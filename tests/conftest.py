import os
import tempfile

import pytest

from tillsight.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tillsight-test-")
    session = build_session(
        app_name="tillsight-tests",
        master="local[4]",
        shuffle_partitions=4,
        extra_conf={
            "spark.checkpoint.dir": scratch + "/checkpoints",
            "spark.sql.warehouse.dir": scratch + "/warehouse",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def scratch_dir(spark):
    return spark.conf.get("spark.checkpoint.dir").rsplit("/", 1)[0]


@pytest.fixture(scope="session")
def root():
    return data_root()
