import os

import duckdb
import pytest

from plie.session import build_session

TABLES = ("users", "students", "instructors", "dance_groups", "group_members", "classes",
          "class_enrollments", "attendance", "instructor_class_attendance", "payments",
          "announcements", "requests")


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = build_session("local[4]", "plie-tests", shuffle_partitions=4)
    if not s.conf.get("spark.checkpoint.dir", None) and not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    yield con
    con.close()


def rows_of(df, key):
    """Spark rows as sorted tuples of plain values."""
    cols = df.columns
    out = [tuple(r[c] for c in cols) for r in df.collect()]
    idx = [cols.index(k) for k in key]
    return sorted(out, key=lambda r: tuple((v is None, v) for v in (r[i] for i in idx)))


def duck_rows(con, sql, cols, key):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    data = res.fetchall()
    out = [tuple(r[names.index(c)] for c in cols) for r in data]
    idx = [cols.index(k) for k in key]
    return sorted(out, key=lambda r: tuple((v is None, v) for v in (r[i] for i in idx)))
