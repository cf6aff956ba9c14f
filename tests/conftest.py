import os
import sys

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if REPO not in sys.path:
    sys.path.insert(0, REPO)
os.chdir(REPO)


def _session():
    from sluice.session import local_session

    return local_session(app_name="sluice-tests", cores=4, shuffle_partitions=8)


@pytest.fixture(scope="session")
def spark():
    session = _session()
    yield session
    session.stop()
