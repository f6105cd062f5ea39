import os
import tempfile

import pytest

from polytab.session import build_session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = build_session("local[4]", shuffle_partitions=4, checkpoint_dir=scratch)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def duck(data_dir):
    import duckdb

    def connect(scale):
        con = duckdb.connect()
        folder = f"{data_dir}/{scale}"
        for f in os.listdir(folder):
            if f.endswith(".parquet"):
                con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{folder}/{f}'")
        return con
    return connect
