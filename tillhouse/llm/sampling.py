"""Stratified sampling of labelled rows for classifier training."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_CLASSES = 1000
_DRAWS = 1 << 53


def sample_per_class(df: DataFrame, label: Column, key: Column, size: int) -> DataFrame:
    """Downsample each class to about ``size`` rows, keeping classes of at most ``size`` rows in full.

    Rows are selected by a hash of ``key``, so the sample does not depend on partitioning. Null labels are excluded.
    """
    counts = df.filter(label.isNotNull()).groupBy(label).count().take(_MAX_CLASSES + 1)
    if len(counts) > _MAX_CLASSES:
        raise ValueError(f"expected at most {_MAX_CLASSES} different labels")
    if not counts:
        return df.limit(0)
    fractions = F.create_map(
        *chain.from_iterable(
            (F.lit(value), F.lit(size / count)) for value, count in counts
        )
    )
    return df.filter(
        F.pmod(F.xxhash64(key), F.lit(_DRAWS)) / _DRAWS
        < F.try_element_at(fractions, label)
    )
