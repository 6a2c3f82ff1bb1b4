"""Documents with the odd cases that every text operator must take."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key long, node string, places string"

# Made up for the tests: prose, copies, nulls, empty texts, one very long text and odd bytes.
PROSE = " ".join(f"word{i % 97} of line{i}" for i in range(120))
TEXTS = [
    PROSE, PROSE, PROSE + " and an end of its own", None, "", "   \n\t ", "one", "ONE two",
    "x" * 50_000, "a b c " * 5_000, "café   naïve \U0001f600 \x1c \x00 end", PROSE.upper(),
]


def documents(spark, texts, lang="en"):
    """Rows with extra columns whose names the operators use inside."""
    rows = [(i, t, lang, "made-up", len(t or ""), 7, "n", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def odd(spark):
    return documents(spark, TEXTS)


@pytest.fixture(scope="session")
def none(spark):
    return documents(spark, [])
