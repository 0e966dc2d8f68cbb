"""Look up surrogate keys and assign row numbers across many days, shuffling the input rows only once.

Each day is split into slices (contiguous ID ranges), and rows are shuffled directly to the task that numbers their slice.
Only the distinct keys of each slice are shuffled for the dimension joins.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass
from itertools import groupby, pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.numbering import Order
from tillhouse.operators.versions import lookup_as_of
from tillhouse.session import LOAD_SETTINGS, default_settings

SLICE_ROWS = 500_000

_SAMPLES_PER_SLICE = 50
_BOUNDS_SCHEMA = "array<struct<_slice: int, dt: string, _low: bigint, _high: bigint>>"


@dataclass(frozen=True)
class Slices:
    """``rows`` tagged with a ``_slice`` ID, and each slice's ``bounds``. ``crowded`` is true if one ID fills a slice."""

    rows: DataFrame
    bounds: DataFrame
    tasks: int
    crowded: bool

    @classmethod
    def of(cls, rows: DataFrame, by: str) -> Slices:
        """Split each ``dt`` into ranges of the non-null integer column ``by``. Rows with a null ``dt`` are dropped.

        Boundaries are chosen by sampling, which affects how balanced the slices are but not the result.
        """
        spark = rows.sparkSession
        id_col = F.col(by)
        day_window = Window.partitionBy("dt").orderBy("id")
        is_sampled = F.rand(0) < _SAMPLES_PER_SLICE / SLICE_ROWS
        sampled_ids = rows.filter(F.col("dt").isNotNull()).select(
            "dt", F.when(is_sampled, id_col).alias("id")
        )
        id_counts = sampled_ids.groupBy("dt", "id").agg(
            F.count("id").alias("draws"), F.count("*").alias("row_cnt")
        )
        is_boundary = F.sum("draws").over(day_window) % _SAMPLES_PER_SLICE < F.col(
            "draws"
        )
        starts = (
            id_counts.withColumn(
                "starts", is_boundary | (F.row_number().over(day_window) == 1)
            )
            .filter("starts")
            .collect()
        )

        bounds = []
        starts.sort(key=lambda start: (start.dt, start.id is not None, start.id))
        for day, day_starts in groupby(starts, lambda start: start.dt):
            for low, high in pairwise(
                [None, *[start.id for start in day_starts][1:], None]
            ):
                bounds.append(
                    {"_slice": len(bounds), "dt": day, "_low": low, "_high": high}
                )
        bounds_df = spark.range(1, numPartitions=1).select(
            F.inline(F.from_json(F.lit(json.dumps(bounds)), _BOUNDS_SCHEMA))
        )
        in_bounds = F.coalesce(id_col >= F.col("_low"), F.lit(True)) & F.coalesce(
            id_col < F.col("_high"), F.lit(True)
        )
        num_tasks = max(
            spark.sparkContext.defaultParallelism,
            2 * sum(start.row_cnt for start in starts) // SLICE_ROWS,
        )
        return cls(
            rows=lookup_join(rows, bounds_df, "dt", where=in_bounds).drop(
                "_low", "_high"
            ),
            bounds=bounds_df,
            tasks=min(num_tasks, len(bounds) + 2),
            crowded=any(start.draws > _SAMPLES_PER_SLICE for start in starts),
        )

    def with_keys_as_of(
        self, dimensions: Mapping[tuple[str, str], DataFrame]
    ) -> DataFrame:
        """Repartition the rows by slice and apply ``lookup_as_of`` for each (business key, surrogate key) dimension."""
        rows = self._gathered(self.rows)
        for (key, surrogate_key), versions in dimensions.items():
            slice_keys = self.rows.groupBy(key).agg(
                F.explode(F.collect_set("_slice")).alias("_slice")
            )
            # Force a sort-merge join: based on compressed file sizes, Spark would broadcast millions of versions.
            dated_keys = slice_keys.join(
                self.bounds.select("_slice", "dt"), "_slice"
            ).hint("merge")
            matched = lookup_as_of(
                dated_keys, versions, key, surrogate_key, skewed=False
            ).select("_slice", key, surrogate_key)
            rows = rows.join(
                self._gathered(matched).hint("shuffle_hash"), ["_slice", key]
            )
        return rows

    def numbered(self, rows: DataFrame, order: Order, name: str) -> DataFrame:
        """Number slice-partitioned ``rows`` from 1 within each ``dt``. ``order`` must start with the slicing column."""
        ranked = rows.withColumn(
            "_index",
            F.row_number().over(Window.partitionBy("_slice", "dt").orderBy(*order)),
        )
        # Unlike a count, the max index needs the same columns as the result, so both reuse the same shuffle.
        sizes = ranked.groupBy("_slice", "dt").agg(F.max("_index").alias("size"))
        row_offset = F.sum("size").over(
            Window.partitionBy("dt").orderBy("_slice")
        ) - F.col("size")
        offsets = self._gathered(
            sizes.select("_slice", row_offset.alias("_shift"))
        ).hint("shuffle_hash")
        row_number = F.col("_index") + F.col("_shift")
        return (
            ranked.join(offsets, "_slice")
            .withColumn(name, row_number)
            .drop("_slice", "_index", "_shift")
        )

    def _gathered(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionById(self.tasks, F.col("_slice"))


def slice_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Like ``load_settings``, but also let already grouped keys join their dimension without another shuffle."""
    return default_settings(
        spark,
        {**LOAD_SETTINGS, "spark.sql.requireAllClusterKeysForCoPartition": "false"},
    )
