import pytest

from tests.support import require_dataset_dir


@pytest.fixture(scope="session")
def corpus() -> str:
    """Directory of the 1,000-document sample corpus."""
    return require_dataset_dir("sf0.01")


@pytest.fixture(scope="session")
def larger_corpus() -> str:
    """Directory of the 10,000-document corpus, large enough for held-out classifier evaluation."""
    return require_dataset_dir("sf0.1")
