"""Shared corpus and tokenizer fixtures for the corpus operator tests."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from marketlake.llm import staging
from marketlake.llm.jobs import VOCABULARY_FILE
from marketlake.llm.pretokens import resolve_tokenizer_path
from marketlake.llm.vocabulary import Vocabulary


@pytest.fixture(scope="session")
def corpus() -> str:
    """Path to 1,000 documents in four languages, including duplicates and low-quality text."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary(resolve_tokenizer_path(VOCABULARY_FILE))


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes a full text to token IDs with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(VOCABULARY_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def nothing_is_small(monkeypatch, many_partitions):
    """Force shuffle joins across multiple partitions to simulate a large corpus."""
    monkeypatch.setattr(staging, "BROADCAST_BYTES", -1)
