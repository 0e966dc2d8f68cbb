"""Merge-on-read upserts. Each is stored as a small change set, so write cost scales with the rows changed.

Change sets are published atomically, and applying them is idempotent. Readers therefore get the same
result whether compaction into the table's base files is pending, partial or complete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse import files
from tillhouse.schema import Table
from tillhouse.sources.generations import Generations
from tillhouse.sources.layout import conform_to_schema, file_format, file_options

_COMPACTED = "folded"


class ChangeSets:
    """The change sets of the ``table`` stored at ``location``."""

    def __init__(self, spark: SparkSession, table: Table, location: str):
        self._spark = spark
        self._table = table
        self._keys = list(table.upsert_by)
        self._sets = Generations(spark, f"{location}/_changes")

    def add(self, df: DataFrame, keep_condition: Column, as_of: str | None) -> None:
        """Publish a change set that upserts ``df`` by key. Rows failing ``keep_condition`` are tombstones."""
        sequence = 1 + max(self._sets.published(), default=0)
        changes_df = df.withColumns(
            {"_keep": keep_condition, "_sequence": F.lit(sequence).cast("bigint")}
        )
        writer = conform_to_schema(changes_df, self._table, "_keep", "_sequence").write
        self._sets.publish(
            writer.format(file_format(self._table))
            .options(**file_options(self._table))
            .save,
            as_of,
        )

    def as_of(self) -> str | None:
        return self._sets.as_of()

    def pending(self) -> list[int]:
        """Return the generation numbers of change sets that have not been compacted yet."""
        published = self._sets.published() if self._keys else {}
        last_compacted = self._sets.last_marked(_COMPACTED) if published else 0
        return [generation for generation in published if generation > last_compacted]

    def applied_to(self, base_df: DataFrame) -> DataFrame:
        if not (pending := self.pending()):
            return base_df
        changes_df = self._read(pending)
        latest_sequence = F.max("_sequence").over(Window.partitionBy(self._keys))
        upserts_df = changes_df.withColumn("_newest", latest_sequence).filter(
            "_keep AND _sequence = _newest"
        )
        unchanged_df = base_df.join(changes_df, self._keys, "left_anti")
        return unchanged_df.select(base_df.columns).union(
            upserts_df.select(base_df.columns)
        )

    def touched_in(self, base_df: DataFrame) -> DataFrame:
        """Return the ``dt`` of every row that the pending change sets insert, replace or delete."""
        changes_df = self._read(self.pending())
        return (
            base_df.join(changes_df, self._keys, "left_semi")
            .select("dt")
            .union(changes_df.filter("_keep").select("dt"))
        )

    def mark_folded(self, generations: list[int]) -> None:
        """Mark ``generations`` as compacted, retaining them for active readers, and expire older change sets."""
        last_compacted = self._sets.last_marked(_COMPACTED)
        self._sets.mark(_COMPACTED, generations[-1])
        files.remove_own(
            self._spark, f"{self._sets.folder}/{_COMPACTED}-{last_compacted}"
        )
        self._sets.expire(keep=len(generations))

    def superseded(self) -> list[str]:
        return self._sets.before(self._sets.last_marked(_COMPACTED) + 1)

    def _read(self, generations: list[int]) -> DataFrame:
        reader = self._spark.read.schema(
            f"{self._table.schema}, _keep boolean, _sequence bigint"
        )
        return reader.format(file_format(self._table)).load(
            [self._sets.path(generation) for generation in generations]
        )
