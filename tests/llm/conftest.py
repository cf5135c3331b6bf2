import random

import pytest

from tests.llm.corpora import make_documents_df


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture
def no_documents(spark):
    return make_documents_df(spark, [])
