"""Helpers for building small test corpora."""

import random
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def documents(spark: SparkSession, texts: Mapping[int, str | None]) -> DataFrame:
    return spark.createDataFrame(
        list(texts.items()), "doc_id long, text string"
    ).coalesce(2)


def random_words(seed: int, num_words: int, vocabulary: int = 5000) -> list[str]:
    """Generate random words, some with non-ASCII characters and some longer than a machine word."""
    rng = random.Random(seed)
    word_ids = (rng.randrange(vocabulary) for _ in range(num_words))
    return [
        "".join("abcdefghéñ"[int(digit)] for digit in str(n)) * (1 + n % 3)
        for n in word_ids
    ]


def apply_random_edits(words: list[str], seed: int, edits: int) -> list[str]:
    """Return a copy with words replaced, deleted or duplicated at random."""
    rng, edited = random.Random(seed), list(words)
    for edit in range(edits):
        index = rng.randrange(len(edited))
        edited[index : index + 1] = rng.choice(
            [[f"new{seed}x{edit}"], [], [edited[index]] * 2]
        )
    return edited


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
