"""Fixtures for the corpus operators."""

import os

import pytest
from tokenizers import Tokenizer

from feedmill.llm.tokens import DEFAULT_TOKENIZER


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that converts a full text to token IDs using the tokenizer library directly."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
