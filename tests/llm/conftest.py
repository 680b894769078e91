import pytest

from tests.support import sample_dir


@pytest.fixture(params=["broadcast", "shuffled"])
def either_size(request) -> None:
    """Run a test with both small-table (broadcast) and large-table (shuffle) query plans."""
    if request.param == "shuffled":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def sample() -> str:
    return sample_dir("sf0.01")
