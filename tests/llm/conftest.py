from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from kentro.llm import recipe
from kentro.llm.tokens import get_vocabulary_path
from tests.llm.samples import EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return get_vocabulary_path(recipe.TOKENIZER_FILE)


@pytest.fixture(scope="session")
def library_ids(tokenizer_file):
    """Return a reference encoder that tokenizes a whole text, treating null as empty."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def odd_docs(spark) -> DataFrame:
    return documents(spark, EDGE_CASE_ROWS)


@pytest.fixture
def no_docs(spark) -> DataFrame:
    return documents(spark, [])
