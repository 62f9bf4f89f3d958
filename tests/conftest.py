import os
import tempfile

import pytest

from dirsift.session import build_session


@pytest.fixture(scope="session")
def spark():
    extra = {}
    probe = build_session("local[4]", shuffle_partitions=8)
    if not (probe.conf.get("spark.checkpoint.dir", None) or probe.sparkContext.getCheckpointDir()):
        probe.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="dirsift-tests-"))
    probe.sparkContext.setLogLevel("ERROR")
    yield probe


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="dirsift-run-")
