"""Small document tables with the odd rows that real corpora have."""

from __future__ import annotations

import pytest

#: Column names that operators might use themselves.
EXTRA = "row string, hash long, component_id long, score double, line int, features string"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds ``doc_id``, ``text`` and clashing extra columns from (doc_id, text) pairs."""
    def build(pairs):
        rows = [(doc_id, text, "x", 1, 2, 0.5, 3, None) for doc_id, text in pairs]
        return spark.createDataFrame(rows, f"doc_id long, text string, {EXTRA}").repartition(3)
    return build


@pytest.fixture(scope="session")
def odd_rows():
    """Null, empty and very long texts, a missing id, and repeated rows; the words are made up."""
    long = " ".join(f"word{k % 977} and{k % 31}" for k in range(30_000))
    return [(1, None), (2, ""), (3, "  \n\t "), (4, long), (None, "no id at all here"), (5, "same row twice in the table"),
            (5, "same row twice in the table"), (6, "Été à l'œuvre: 東京   12  double  spaces \n end "), (7, "x")]
