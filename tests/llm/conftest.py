"""Fixtures of the training-data tests."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) pairs, with a column whose name an operator might use itself."""
    def make(rows, lang="en", source="web"):
        return spark.createDataFrame([(k, t, lang, source, len(t or ""), "kept") for k, t in rows],
                                     "doc_id long, text string, lang string, source string, n_chars long, size string")
    return make
