import pytest

from support import make_session


@pytest.fixture(scope="session")
def spark():
    s = make_session()
    yield s
    s.stop()
