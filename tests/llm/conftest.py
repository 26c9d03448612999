"""Small document tables for the corpus operators."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_TEXTS = [None, "", " \t\r\n", "Ünï", "word " * 30_000, "123 456", "a  b\x85\xa0c \x1c", "<|endoftext|>"]


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text, lang, source) rows."""
    def build(rows):
        return spark.createDataFrame([(i, t, lang, s, len(t or "")) for i, t, lang, s in rows], DOCUMENTS)
    return build


@pytest.fixture(scope="session")
def edge_documents(documents):
    """Odd texts, NULL languages and sources, rows repeated as a whole, and columns named like results."""
    rows = [(i, t, None if i % 2 else "en", None if i % 3 else "s") for i, t in enumerate(EDGE_TEXTS)]
    docs = documents(rows + rows[:5])
    return docs.selectExpr("*", "1 as size", "'x' as kept", "2 as score", "3 as sequence_id", "4 as rank", "5 as bits")


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents([])
