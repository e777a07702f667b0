"""Shared fixtures for the vocabulary and the reference tokenizer."""

import pytest
from tokenizers import Tokenizer

from shelfledger.llm.vocabulary import Vocabulary, read_vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return read_vocabulary()


@pytest.fixture(scope="session")
def library(vocabulary) -> Tokenizer:
    return Tokenizer.from_str(vocabulary.source)
