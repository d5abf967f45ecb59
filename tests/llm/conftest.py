from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizers() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture(scope="session")
def odd_texts(spark):
    """Documents made up for the tests: null, empty and long texts, copies, and a clashing extra column."""
    texts = [None, "", " ", "one", "a b c d e f g h", "a b c d e f g h", "Ärger, don't stop!\n\n 42x ", "word " * 3000,
             "AbC " + "x1 " * 40 + "<|endoftext|> tail", "▁ é́ \U0001f600"]
    rows = [(i, t, "src", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, score long")


@pytest.fixture(scope="session")
def no_texts(odd_texts):
    return odd_texts.limit(0)
