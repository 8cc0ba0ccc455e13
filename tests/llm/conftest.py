"""Small hand-made tables for the corpus operators."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, size string, value double"


@pytest.fixture()
def documents(spark):
    """Makes a document table from texts; ids count up from 0.

    The columns ``size`` and ``value`` clash with names that the operators use.
    """

    def make(texts, source="web"):
        rows = [(i, t, "en", source, "x", 0.5) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)

    return make


@pytest.fixture()
def odd_documents(spark):
    """Nulls in every column, empty and blank texts, a repeated row and a very long text."""
    long = " ".join(f"word{i % 977}" for i in range(60_000))
    rows = [
        (1, "a short text", "en", "web", None, None),
        (1, "a short text", "en", "web", None, None),
        (2, None, None, None, None, None),
        (3, "", "en", None, None, None),
        (4, " \n\t ", None, "web", None, None),
        (None, "no id at all", "en", "web", None, None),
        (5, long, "en", "books", "x", 1.0),
    ]
    return spark.createDataFrame(rows, SCHEMA)
