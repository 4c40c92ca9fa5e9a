"""Rows for the corpus tests; the session comes from the folder above."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def make_docs(spark):
    def make(texts, **more):
        rows = [(i, t, *(v for v in more.values())) for i, t in enumerate(texts)]
        names = "".join(f", {c} string" for c in more)
        return spark.createDataFrame(rows, "doc_id long, text string" + names).repartition(3)

    return make
