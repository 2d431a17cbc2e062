"""Small document tables with odd rows."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture()
def documents(spark):
    """Rows (doc_id, text) as a table with extra columns whose names clash."""
    def make(rows):
        return spark.createDataFrame([(i, t, "x", i) for i, t in rows], "doc_id long, text string, kept string, group_id long")
    return make
