"""Small helpers for the corpus tests; texts and secrets in them are made up for the tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

DOCS = "doc_id bigint, text string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def tokenizer():
    return lambda name: str(Path(os.environ["TOKENIZER_DIR"]) / name)


@pytest.fixture(scope="session")
def documents(spark):
    """Rows of (id, text, source), with n_chars filled in."""
    return lambda rows: spark.createDataFrame(
        [(i, t, s, len(t) if t is not None else None) for i, t, s in rows], DOCS)
