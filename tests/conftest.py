import tempfile

import pytest

from clickscope.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=8, app_name="clickscope-tests")
    if not s.conf.get("spark.checkpoint.dir", None) and not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="clickscope-test-"))
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()
