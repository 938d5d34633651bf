import os
import tempfile

import pytest

from muniflow.session import get_spark


@pytest.fixture(scope="session")
def spark():
    session = get_spark(app_name="muniflow-tests", master="local[4]", shuffle_partitions=8)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="muniflow-test-checkpoint-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def tmp_folder():
    return tempfile.mkdtemp(prefix="muniflow-test-")
