"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Names the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "doc",
        "key",
        "text_hash",
        "position",
        "lines",
        "words",
        "word",
        "kept",
        "component",
        "crowd",
        "rest",
    ),
    *(
        "score",
        "verdict",
        "label",
        "rate",
        "copies",
        "n_tokens",
        "token_ids",
        "host",
        "page",
        "template",
        "part",
    ),
    *("list", "lists", "capture", "original", "odd.name"),
)


def generate_text(
    seed: int, n_words: int, alphabet: str = "abcdefghiklmnoprstu"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in ``text`` with new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}at{index}"
    return " ".join(words)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, enumerate(texts), DOCUMENT_SCHEMA)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )
