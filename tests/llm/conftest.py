import pytest

from quotewatch.llm.queries import load_piece_model


@pytest.fixture(scope="session")
def piece_model():
    return load_piece_model()


@pytest.fixture(scope="session")
def corpus(datasets):
    return datasets("sf0.01")
