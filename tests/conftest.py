import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from bankwatch.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="bankwatch-tests", shuffle_partitions=8,
                            extra={"spark.ui.enabled": "false",
                                   "spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="bankwatch-ckpt-"))
    yield session
    session.stop()


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="bankwatch-test-")
