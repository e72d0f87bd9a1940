import os
import tempfile

import pytest

from parcelforge.session import build_session

# Folder holding sf0.001, sf0.01, sf0.1 and odd; it must be given.
DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="parcelforge-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="parcelforge-tests-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return f"{DATA_DIR}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir():
    return f"{DATA_DIR}/odd"


def rows(df, *cols):
    """The rows of `df` as sorted tuples of the given (default: all) columns."""
    cols = cols or tuple(df.columns)
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=_natural)


def _natural(row):
    return tuple((v is None, type(v).__name__, v if v is not None else 0) for v in row)
