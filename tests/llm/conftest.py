"""Documents that the tests of the text operators build."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars string, kept string"


@pytest.fixture(scope="session")
def documents(spark):
    """Make documents from (id, text) pairs, with columns that clash with operators' names."""
    def make(rows):
        return spark.createDataFrame(
            [(i, t, None if i is None or i % 3 == 0 else "en", "a", None, "x") for i, t in rows], DOCUMENTS)
    return make
