import pytest

from starcast.llm.jobs import resolve_piece_model


@pytest.fixture(scope="session")
def bpe_model(spark):
    return resolve_piece_model(spark)
