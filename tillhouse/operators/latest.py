"""Deduplicate to one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.skew import has_hot_key


def build_precedence_key(
    df: DataFrame, keys: Sequence[str], by: Sequence[str] = ()
) -> Column:
    """Build a struct of the non-key columns that sorts on ``by``, then on the remaining columns, with nulls first."""
    return F.struct(*by, *(name for name in df.columns if name not in (*keys, *by)))


def deduplicate_by_precedence(
    df: DataFrame, keys: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the row with the highest ``build_precedence_key`` value for each key.

    All columns are compared, so the result never depends on input order. Using an aggregate allows
    partial aggregation before the shuffle, so a hot key sends only one row per task.
    """
    packed = df.select(*keys, build_precedence_key(df, keys, by).alias("_row"))
    return (
        packed.groupBy(*keys)
        .agg(F.max("_row").alias("_row"))
        .select(*keys, "_row.*")
        .select(*df.columns)
    )


def deduplicate_daily_loads(loads: DataFrame, key: str) -> DataFrame:
    """Return one row per non-null ``key`` and ``dt``, resolving duplicates and conflicts within a load."""
    return deduplicate_by_precedence(loads.filter(F.col(key).isNotNull()), [key, "dt"])


def repartition_loads_by_key(loads: DataFrame, key: str) -> DataFrame:
    """Repartition ``loads`` by ``key`` so ``deduplicate_daily_loads`` and downstream windows share one shuffle.

    Hot keys are deduplicated first, so each contributes only one row per load.
    """
    is_hot = has_hot_key(loads, key)
    return (
        loads.filter(~is_hot)
        .unionByName(deduplicate_daily_loads(loads.filter(is_hot), key))
        .repartition(key)
    )


def get_latest_records(loads: DataFrame, key: str) -> DataFrame:
    """Return one row per non-null ``key``, taken from the latest load that contains it."""
    return deduplicate_by_precedence(
        loads.filter(F.col(key).isNotNull()), [key], by=["dt"]
    )
