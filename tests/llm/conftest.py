"""Fixtures for the test vocabulary and the reference tokenizer from the tokenizers library."""

import os

import pytest
from tokenizers import Tokenizer

from quotemill.llm.vocabulary import DEFAULT_TOKENIZER_FILE, Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
