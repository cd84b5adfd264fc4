"""Helpers for generating synthetic words, texts and documents for tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.runtime import create_local_dataframe

SYLLABLES = ["ka", "lo", "mi", "ter", "zu", "ré", "on", "bis", "ña", "ul"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "two\vwords\f",
    "no\u00a0break",
    "\0",
    "🙂" * 3,
    "x" * 100_000,
]


def random_words(
    rng: random.Random, count: int, syllables: list[str] = SYLLABLES
) -> list[str]:
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(
    rng: random.Random, count: int, syllables: list[str] = SYLLABLES
) -> str:
    return " ".join(random_words(rng, count, syllables))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with random word substitutions, insertions and deletions."""
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = random_words(
            rng, rng.randint(0, 1)
        )
    return " ".join(words)


def split(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]


def make_documents(spark: SparkSession, rows, n_partitions: int = 3) -> DataFrame:
    return create_local_dataframe(
        spark, rows, "doc_id bigint, text string"
    ).repartition(n_partitions)


def with_columns_named(df: DataFrame, *names: str) -> DataFrame:
    """Add a literal column for each name, using the name as its value."""
    return df.withColumns({name: lit(name) for name in names})
