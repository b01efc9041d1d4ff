"""Documents with odd rows, shared by the tests of the text operators."""

import pytest


@pytest.fixture
def documents(spark):
    """Makes a ``documents`` table of (doc_id, text, source) rows with extra columns."""
    def make(rows):
        full = [(i, t, "en", s, None if t is None else len(t), "own") for i, t, s in rows]
        return spark.createDataFrame(
            full, "doc_id long, text string, lang string, source string, n_chars long, kept string")
    return make
