"""Compute row numbers, lag and lead per key, even for heavily skewed keys.

Rows are sorted into evenly sized range partitions, which split up hot keys, and a window runs within each
partition. Only the first and last key of a partition can span other partitions, so combining the results
requires just two small summary rows per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.numbering import sorted_ranges
from tillhouse.scratch import materialize


def with_lag_and_lead(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add each row's 1-based ``position`` per key and the ``order`` columns of its ``previous`` and ``following`` row."""
    partitioned = sorted_ranges(df, [*keys, *order]).withColumns(
        {"_key": F.struct(*keys), "_step": F.struct(*order)}
    )
    min_max_keys = F.explode(F.array(F.min("_key"), F.max("_key")))
    boundary_keys = materialize(
        partitioned.groupBy("_range").agg(min_max_keys.alias("_key"))
    )
    boundary_stats = (
        partitioned.join(boundary_keys, ["_range", "_key"], "left_semi")
        .groupBy("_range", "_key")
        .agg(
            F.count("*").alias("size"),
            F.min("_step").alias("first"),
            F.max("_step").alias("last"),
        )
    )
    cross_partition_window = Window.partitionBy("_key").orderBy("_range")
    boundary_values = boundary_stats.select(
        "_range",
        "_key",
        (F.sum("size").over(cross_partition_window) - F.col("size")).alias(
            "_rows_before"
        ),
        F.lag("last").over(cross_partition_window).alias("_before"),
        F.lead("first").over(cross_partition_window).alias("_after"),
    )
    partition_window = Window.partitionBy("_range", *keys).orderBy("_index")
    return partitioned.join(
        materialize(boundary_values), ["_range", "_key"], "left"
    ).select(
        *df.columns,
        (F.zeroifnull("_rows_before") + F.row_number().over(partition_window)).alias(
            "position"
        ),
        F.coalesce(F.lag("_step").over(partition_window), "_before").alias("previous"),
        F.coalesce(F.lead("_step").over(partition_window), "_after").alias("following"),
    )
