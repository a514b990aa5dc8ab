from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture
def docs(spark):
    """Build a small document table; extra columns may clash with those that operators add."""

    def build(texts, **extra):
        rows = [(i, t, *(v for v in extra.values())) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *(f"{name} string" for name in extra)]))

    return build
