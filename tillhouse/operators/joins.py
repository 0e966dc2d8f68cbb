"""Join a large, skewed table to a lookup table with few rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    where: Column | None = None,
    skewed: bool = True,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on ``keys`` and the optional extra condition ``where``.

    No broadcast is forced: Spark broadcasts ``lookup_df`` if it is small enough and otherwise uses a
    shuffle join, where one key may account for a large share of ``df``. Adaptive query execution (AQE)
    splits skewed partitions across tasks, but not when the join shares its partitioning with an
    upstream or downstream aggregate or window, which is the usual case here. Also joining on a hash of
    the keys gives the join its own partitioning, so hot keys can always be split.

    Pass ``skewed=False`` for input already aggregated to a few rows per key, so the join can reuse that shuffle.
    """
    keys = [keys] if isinstance(keys, str) else keys
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    if skewed:
        conditions.append(F.hash(*key_aliases) == F.hash(*key_aliases.values()))
    if where is not None:
        conditions.append(where)
    cast_keys = {
        alias: F.col(key).cast(df.schema[key].dataType)
        for key, alias in key_aliases.items()
    }
    return df.join(lookup_df.withColumns(cast_keys).drop(*keys), conditions, how).drop(
        *key_aliases.values()
    )
