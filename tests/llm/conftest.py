"""Fixtures for the corpus operator tests."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from reelmine.llm.token_counts import DEFAULT_TOKENIZER
from tests.llm.corpus import DOCS_SCHEMA


@pytest.fixture(scope="session")
def tokenizer():
    """Load the default tokenizer directly with the ``tokenizers`` library."""
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )


@pytest.fixture(scope="session")
def anonymous(frame):
    """Return a factory for documents with null IDs, a ``row`` index and a column named after an output column."""

    def create_docs_df(texts, conflicting_col):
        return frame(
            [(None, text, row, "old") for row, text in enumerate(texts)],
            f"{DOCS_SCHEMA}, row int, {conflicting_col} string",
        )

    return create_docs_df
