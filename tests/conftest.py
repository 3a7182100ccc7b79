import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from gustline.session import build_session
    conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"}
    s = build_session("gustline-tests", master="local[8]", conf=conf)
    s.sparkContext.setLogLevel("ERROR")
    if not (s.conf.get("spark.checkpoint.dir", None) or s.sparkContext.getCheckpointDir()):
        s.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="gustline-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def sf001():
    from compare import data_dir
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck001(sf001):
    from compare import duck
    return duck(sf001)
