"""Synthetic text and small document DataFrames for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tests.helpers import make_df

_SYLLABLES = "ba ko mi su te ran dol vé gü pix no la".split()


def random_words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(random_words(rng, n_words))


def documents(texts: Iterable[str | None] | Iterable[tuple]) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame from tuples, or from plain texts, which get sequential IDs."""
    records = [
        entry if isinstance(entry, tuple) else (doc_id, entry)
        for doc_id, entry in enumerate(texts)
    ]
    return make_df("doc_id bigint, text string", records)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add map-typed columns with the given names, to test for collisions with an operator's internal columns."""
    return df.withColumns({name: expr("map('kept', 1)") for name in names})
