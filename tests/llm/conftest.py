"""Small document tables, built here, with odd rows among them."""

from __future__ import annotations

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, keep_id long, digest string, id long"


@pytest.fixture
def documents(spark):
    """Builds documents from texts; other columns clash with names the operators use."""

    def build(texts, first=0):
        return spark.createDataFrame([(first + i, t, None, "s", 7, "x", 1) for i, t in enumerate(texts)], DOCUMENT)

    return build
