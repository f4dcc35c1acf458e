import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    from lanewise.session import local_session

    s = local_session(cores=8, shuffle_partitions=8, app="lanewise-tests",
                      checkpoint=tempfile.mkdtemp(prefix="lanewise-test-ckpt-"))
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="lanewise-test-out-")
