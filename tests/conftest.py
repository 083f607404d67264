import os
import sys
import tempfile

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if REPO not in sys.path:
    sys.path.insert(0, REPO)


def data_dir() -> str:
    """Folder that holds the sf0.001, sf0.01, sf0.1 and odd table sets."""
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    from framewatch.session import local_session

    s = local_session(
        cores=4, shuffle_partitions=8, app="framewatch-tests", checkpoint_dir=tempfile.mkdtemp(prefix="framewatch-tests-")
    )
    yield s


@pytest.fixture
def work_dir():
    return tempfile.mkdtemp(prefix="framewatch-case-")
