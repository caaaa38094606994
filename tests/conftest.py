import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from returnlab.session import local_session, shared_dir_or_none
    s = local_session(cores="*", shuffle_partitions=8)
    if not shared_dir_or_none(s):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="returnlab-ck-", dir="/tmp"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    p = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    alt = os.path.join(data_root(), "odd")
    return alt if os.path.isdir(alt) else p
