from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, score string"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds small document tables; the column ``score`` clashes with names that operators add."""
    def build(rows):
        return spark.createDataFrame([(*row, "own") for row in rows], DOCUMENTS)

    return build
