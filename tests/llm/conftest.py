import pytest

from barrelcast.llm.vocabularies import vocabulary_path
from tests.llm.corpus import make_edge_case_rows, make_documents_df


@pytest.fixture(scope="session")
def odd_docs(spark):
    return make_documents_df(spark, make_edge_case_rows())


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_documents_df(spark, [])


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return vocabulary_path("word_bpe_49k.json")


@pytest.fixture(scope="session")
def byte_ranks() -> str:
    return vocabulary_path("byte_bpe_50k.tiktoken")
