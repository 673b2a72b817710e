import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from logtally.session import build_session, checkpoint_base

    s = build_session("local[4]", app_name="logtally-tests", shuffle_partitions=8)
    s.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    s.sparkContext.setLogLevel("ERROR")
    if not checkpoint_base(s):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="logtally-test-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck(tables_dir):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("access_lines", "text_lines", "kv_lines", "count_lines", "count_records"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con
