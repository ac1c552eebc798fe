import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from ontoloom.session import local_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(DATA_ROOT, scale)


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=4, shuffle_partitions=4, app="ontoloom-tests")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ontoloom-test-ckpt-"))
    yield s


@pytest.fixture
def tmp_out():
    return tempfile.mkdtemp(prefix="ontoloom-test-out-")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def triples_df(spark, data):
    """A triples frame from (s, p, o, kind, dt, lang) tuples."""
    return spark.createDataFrame(data, "s string, p string, o string, o_kind string, o_dt string, o_lang string")
