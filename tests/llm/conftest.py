"""Fixtures for the corpus tests."""

from __future__ import annotations

import os
from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from shopstream.llm.queries import VOCABULARY, documents


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


@pytest.fixture(scope="session")
def plain_ids(tokenizer_file: str) -> Callable[[str | None], list[int]]:
    """Return a reference encoder that converts a whole text to token IDs with a single tokenizer call."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def small_dir(test_data) -> str:
    return str(test_data / "sf0.001")


@pytest.fixture(scope="session")
def small_rows(spark, small_dir: str) -> list[tuple[int, str]]:
    return [
        tuple(row)
        for row in documents(spark, small_dir).select("doc_id", "text").collect()
    ]
