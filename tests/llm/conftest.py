"""Small made-up tables for the text operators."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int, vocabulary: int = 4000) -> list[str]:
    """Made-up words, repeatable by seed."""
    rng = random.Random(seed)
    return ["".join(rng.choice("aeiourstlnmdk") for _ in range(2 + rng.randrange(vocabulary) % 8)) for _ in range(n)]


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from texts, or from (doc_id, text, source) rows."""
    def build(rows):
        rows = [r if isinstance(r, tuple) else (i, r, "s") for i, r in enumerate(rows)]
        return spark.createDataFrame([(i, t, "en", s, None if t is None else len(t)) for i, t, s in rows], DOCUMENTS)
    return build
