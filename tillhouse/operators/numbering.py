"""Compute gapless row numbers and running totals over a whole table without a single-partition window.

Rows are range-partitioned, sorted and materialized. Each partition's row numbers are then offset by the
sizes of the preceding partitions, so only one aggregate value per partition is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.scratch import materialize

Order = Sequence[Column | str]

# monotonically_increasing_id stores a row's index within its partition in this many low bits.
_INDEX_BITS = 33
_RUN_LENGTH = 100


def add_row_numbers(
    rows: DataFrame, order: Order, name: str, after: int = 0
) -> DataFrame:
    """Add the 64-bit row number column ``name``, ordered by ``order`` and starting at ``after + 1``."""
    partitioned = sorted_ranges(rows, order)
    row_offset = _sum_preceding_ranges(partitioned, F.count("*"))
    return partitioned.withColumn(
        name, row_offset + F.col("_index") + (after + 1)
    ).drop("_range", "_index")


def add_row_number_by_group(
    rows: DataFrame, group_cols: Sequence[str], order: Order, name: str
) -> DataFrame:
    """Like ``add_row_numbers``, but restart at 1 in each group. A group may span any number of partitions."""
    partitioned = sorted_ranges(rows, [*group_cols, *order]).withColumn(
        "_group", F.struct(*group_cols)
    )
    group_stats = partitioned.groupBy("_range", "_group").agg(
        F.count("*").alias("size"), F.max("_index").alias("last_index")
    )
    last_number = F.sum("size").over(Window.partitionBy("_group").orderBy("_range"))
    offsets = materialize(
        group_stats.select(
            "_range", "_group", (last_number - F.col("last_index")).alias("_shift")
        )
    )
    row_number = F.col("_index") + F.col("_shift")
    return partitioned.join(offsets, ["_range", "_group"]).select(
        *rows.columns, row_number.alias(name)
    )


def running_total(rows: DataFrame, order: Order, value_col: str) -> DataFrame:
    """Add each row's 1-based ``position`` in ``order`` and the inclusive ``running_total`` of ``value_col``."""
    partitioned = sorted_ranges(rows, order)
    total = F.sum(F.coalesce(value_col, F.lit(0)))
    partition_window = (
        Window.partitionBy("_range")
        .orderBy("_index")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.select(
        *rows.columns,
        (_sum_preceding_ranges(partitioned, F.count("*")) + F.col("_index") + 1).alias(
            "position"
        ),
        (
            _sum_preceding_ranges(partitioned, total) + total.over(partition_window)
        ).alias("running_total"),
    )


def compute_exact_quantiles(rows: DataFrame, value: Column, num_buckets: int) -> list:
    """Return the smallest ``value`` whose exact CDF is at least k/num_buckets, for k from 1 to ``num_buckets - 1``."""
    histogram = materialize(rows.groupBy(value.alias("value")).count())
    row_cnt = histogram.agg(F.sum("count")).first()[0]
    if not row_cnt:
        return []
    target_ranks = [-(-row_cnt * k // num_buckets) for k in range(1, num_buckets)]
    cumulative = running_total(histogram, ["value"], "count").withColumn(
        "wanted", F.explode(F.lit(target_ranks))
    )
    quantiles = cumulative.filter(
        F.col("wanted").between(
            F.col("running_total") - F.col("count") + 1, F.col("running_total")
        )
    )
    return sorted(row.value for row in quantiles.collect())


def explode_sequence(rows: DataFrame, stop: Column, name: str) -> DataFrame:
    """Repeat each row with ``name`` from 1 through ``stop`` (must be >= 1). Long sequences are split across tasks."""
    chunks = rows.withColumn(
        "_start", F.explode(F.sequence(F.lit(1), stop, F.lit(_RUN_LENGTH)))
    )
    chunk_values = F.sequence(
        "_start", F.least(F.col("_start") + (_RUN_LENGTH - 1), stop)
    )
    return (
        chunks.repartition(*chunks.columns)
        .withColumn(name, F.explode(chunk_values))
        .drop("_start")
    )


def sorted_ranges(rows: DataFrame, order: Order) -> DataFrame:
    """Range-partition and sort ``rows``, adding the partition ID (``_range``) and the index within it (``_index``).

    Range boundaries vary between evaluations, so the result is materialized before anything is
    derived from it. The source partition ID is the tiebreaker: it lets large numbers of identical
    rows span several partitions and is stable across task retries.
    """
    partitioned = rows.withColumn("_source", F.spark_partition_id()).repartitionByRange(
        *order, "_source"
    )
    return materialize(
        partitioned.sortWithinPartitions(*order).select(
            *rows.columns,
            F.spark_partition_id().alias("_range"),
            F.monotonically_increasing_id()
            .bitwiseAND((1 << _INDEX_BITS) - 1)
            .alias("_index"),
        )
    )


def _sum_preceding_ranges(partitioned: DataFrame, agg_expr: Column) -> Column:
    """Return a column with the sum of ``agg_expr`` over all range partitions preceding each row's own."""
    partition_totals = partitioned.groupBy("_range").agg(agg_expr.alias("value"))
    totals_by_id = dict(partition_totals.collect())
    offsets = [0]
    for partition_id in range(max(totals_by_id, default=0)):
        offsets.append(offsets[-1] + totals_by_id.get(partition_id, 0))
    value_type = partition_totals.schema["value"].dataType.simpleString()
    # Use one string literal instead of thousands of numeric literals to keep the plan cheap to build.
    return F.split(F.lit(",".join(map(str, offsets))), ",").cast(
        f"array<{value_type}>"
    )[F.col("_range")]
