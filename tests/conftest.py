import os
import tempfile

import pytest

from furrow.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "furrow-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "4"})
    session.sparkContext.setLogLevel("ERROR")
    sc = session.sparkContext
    if not sc.getConf().get("spark.checkpoint.dir", None) and not sc.getCheckpointDir():
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="furrow-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    # A small copy of the tables with nulls, repeated rows and repeated keys,
    # beside the scale folders.
    for candidate in (os.path.join(data_root, "odd"),
                      os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")):
        if os.path.isdir(candidate):
            return candidate
    pytest.skip("no odd tables next to the scale folders")


@pytest.fixture()
def scratch(spark):
    from furrow.session import new_run_dir
    return new_run_dir(spark, "test")
