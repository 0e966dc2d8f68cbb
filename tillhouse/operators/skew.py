"""Detect hot keys, which have too many rows for a single task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_KEY_ROWS = 500_000

_SAMPLES_PER_HOT_KEY = 50


def has_hot_key(rows: DataFrame, key: str) -> Column:
    """Return a non-null boolean column flagging rows whose ``key`` occurs about ``HOT_KEY_ROWS`` times or more.

    Detection is based on a sample, so use it only to choose between code paths that give the same result.
    """
    sample_counts = (
        rows.select(key)
        .sample(min(1.0, _SAMPLES_PER_HOT_KEY / HOT_KEY_ROWS), seed=0)
        .groupBy(key)
        .count()
    )
    hot_keys = [
        row[key]
        for row in sample_counts.filter(
            F.col("count") >= _SAMPLES_PER_HOT_KEY
        ).collect()
    ]
    if not hot_keys:
        return F.lit(False)
    non_null_keys = [value for value in hot_keys if value is not None]
    return F.when(F.col(key).isNull(), None in hot_keys).otherwise(
        F.col(key).isin(non_null_keys)
    )
