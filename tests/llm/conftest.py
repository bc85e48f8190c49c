"""Small stored tables for the operators, which read rows from files."""

from __future__ import annotations

import os
import tempfile

import pytest


@pytest.fixture()
def store(spark):
    """Write rows as Parquet and read them back."""
    def write(rows, schema):
        path = os.path.join(tempfile.mkdtemp(prefix="partweave-llm-"), "rows")
        spark.createDataFrame(rows, schema).write.parquet(path)
        return spark.read.parquet(path)
    return write


#: Texts that are hard to handle, made up for the tests.
ODD_TEXTS = [None, "", " \n\t", "one", "two words", "same text here", "same text here", "Same text here",
             "ΑΣ ß İ é ñ 漢字 😀\x00\x1c", "word " * 30_000, "x" * 200_000, "<|endoftext|> a<|endoftext|>"]


@pytest.fixture()
def odd_docs(store):
    """Documents with null and repeated ids, repeated rows, and columns named like those of results."""
    rows = [(i, t, "en" if i % 2 else None, i, "x", True) for i, t in enumerate(ODD_TEXTS)]
    rows += [(5, "same text here", "en", 1, "x", False)] * 2 + [(None, "same text here", "en", 1, "x", False)] * 2
    rows += [(5, "another text", None, 1, None, None)]
    return store(rows, "doc_id long, text string, lang string, n_words int, keep_id string, kept boolean")


@pytest.fixture()
def no_docs(store):
    return store([], "doc_id long, text string, lang string, source string, n_chars long")


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
