import os

import pytest

from parkwise.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("parkwise-tests", cores=4, shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
