"""Fixtures for small test corpora, public vocabularies and reference tokenizers."""

import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import queries
from tallyhouse.llm.segmentation import Vocabulary
from tallyhouse.llm.tokenizer import resolve_tokenizer_path
from tests.llm.corpora import make_edge_case_rows, write_corpus


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("awkward-corpus"), make_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), [])


@pytest.fixture(params=["awkward_corpus", "medium_data", "empty_corpus"])
def corpus(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.from_rank_file(
        resolve_tokenizer_path(queries.LANGUAGE_VOCABULARY)
    )


@pytest.fixture(
    scope="session", params=[queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER]
)
def tokenizer_path(request):
    return resolve_tokenizer_path(request.param)


@pytest.fixture(scope="session")
def library(tokenizer_path):
    return Tokenizer.from_file(tokenizer_path)


@pytest.fixture(scope="session")
def word_library():
    return Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER))


@pytest.fixture(scope="session")
def byte_library():
    return Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_TOKENIZER))
