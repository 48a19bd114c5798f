"""Fixtures for the BPE vocabulary and the reference tokenizer from the tokenizers package."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from permitloom.llm.bpe import Vocabulary


@pytest.fixture(scope="session")
def tokenizer_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"


@pytest.fixture(scope="session")
def vocabulary(tokenizer_file) -> Vocabulary:
    return Vocabulary.load(tokenizer_file)


@pytest.fixture(scope="session")
def tokenizer(tokenizer_file) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_file))
