import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from shelfwise.session import local_session
    s = local_session(shuffle_partitions=8, extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="run-")})
    yield s


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def rows_of(df, order=None):
    out = [r.asDict() for r in df.collect()]
    if order:
        out.sort(key=lambda r: tuple((r[c] is None, r[c]) for c in order))
    return out


class FakeTables:
    """In-memory stand-in for shelfwise.sources.tables.Tables, filled by the test."""

    def __init__(self, spark, **frames):
        from shelfwise.sources.tables import struct_of
        self.spark = spark
        self._frames = {}
        for name, rows in frames.items():
            self._frames[name] = spark.createDataFrame(rows, struct_of(name))

    def __getattr__(self, name):
        if name.startswith("_"):
            raise AttributeError(name)
        from shelfwise.sources.tables import struct_of
        if name not in self._frames:
            self._frames[name] = self.spark.createDataFrame([], struct_of(name))
        return self._frames[name]
