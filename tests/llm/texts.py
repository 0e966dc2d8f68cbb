"""Synthetic test data: prose generated from random syllables, and edge-case strings."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wa".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "  Two  words ",
    "İstanbul ΟΔΟΣ straße é ﬁn",
    "😀 漢字かな no\xa0break line \x00\x1c end",
    "it's 3.14, isn't it?., a., <|endoftext|> <s>",
    "x" * 20_000,
]


def make_prose(num_words: int, seed: int = 0, syllables: list[str] = SYLLABLES) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + rng.choice([*[""] * 14, ",", "."]) for word in words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of ``texts`` with sequential ``doc_id`` values starting at 0."""
    return create_df(spark, "doc_id bigint, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output and intermediate columns."""
    intermediate_columns = (
        "row",
        "count",
        "id",
        "digest",
        "size",
        "_key",
        "_word",
        "_bits",
        "_source",
        "a.b",
    )
    return df.withColumns(
        {name: F.lit("extra") for name in (*intermediate_columns, *column_names)}
    )
