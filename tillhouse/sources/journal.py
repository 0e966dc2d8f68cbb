"""A write-ahead journal for atomically overwriting partitions of one or more tables.

Spark overwrites a partition with a delete followed by a rename, so a crash in between loses it. That is
harmless if the partition can be recomputed, but not if it was derived from its own previous contents.
Such data is first staged in the journal and committed with a single marker file. It is then authoritative:
readers load it from the journal, and the next writer completes the overwrite if this one fails.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse import files
from tillhouse.schema import Table
from tillhouse.session import run_in_parallel
from tillhouse.sources.layout import conform_to_schema


@dataclass(frozen=True)
class Replacement:
    """A full overwrite of the partitions in ``days`` with ``rows``.

    ``days`` must include every ``dt`` in ``rows``. ``file_counts`` caps the number of files per partition.
    """

    table: Table
    rows: DataFrame
    days: Sequence[str]
    file_counts: Mapping[str, int] | None = None


@dataclass(frozen=True)
class Journal:
    """The journal stored under ``folder``. Entries written for an earlier ``generation`` of a table are ignored."""

    spark: SparkSession
    folder: str
    generation: Callable[[Table], str]

    @contextmanager
    def committed(self, replacements: Sequence[Replacement]) -> Iterator[None]:
        """Stage and commit ``replacements`` for the block to apply. They remain pending if the block raises."""
        entry_dir = files.claim(self.spark, f"{self.folder}/{uuid.uuid4().hex}")
        commit_marker = files.claim(self.spark, f"{entry_dir}/committed")
        run_in_parallel(
            self.spark,
            (
                partial(self._stage, entry_dir, replacement)
                for replacement in replacements
            ),
        )
        files.touch(self.spark, commit_marker)
        yield
        # Delete the marker first so that a partially deleted entry is never treated as pending.
        files.remove_own(self.spark, commit_marker)
        files.remove_own(self.spark, entry_dir)

    def pending(self, table: Table) -> Replacement | None:
        """Return the table's committed but unapplied replacement, if any. Writers apply it before adding another."""
        if (staging_dir := self._pending_part(table)) is None:
            return None
        manifest = self._manifest(staging_dir)
        staged_df = self.spark.read.schema(table.schema).parquet(f"{staging_dir}/rows")
        return Replacement(table, staged_df, manifest["days"], manifest["file_counts"])

    def mark_applied(self, table: Table) -> None:
        files.touch(self.spark, f"{self._pending_part(table)}/applied")

    def _pending_part(self, table: Table) -> str | None:
        for entry_id in files.list_directory(self.spark, self.folder):
            entry_dir = f"{self.folder}/{entry_id}"
            staging_dir = f"{entry_dir}/{table.name}"
            if (
                {"committed", table.name}
                <= set(files.list_directory(self.spark, entry_dir))
                and "applied" not in files.list_directory(self.spark, staging_dir)
                and self._manifest(staging_dir)["generation"] == self.generation(table)
            ):
                return staging_dir
        return None

    def _manifest(self, staging_dir: str) -> dict:
        return json.loads(files.read_text(self.spark, f"{staging_dir}/manifest.json"))

    def _stage(self, entry_dir: str, replacement: Replacement) -> None:
        table = replacement.table
        conform_to_schema(replacement.rows, table).write.parquet(
            f"{entry_dir}/{table.name}/rows"
        )
        manifest = {
            "generation": self.generation(table),
            "days": list(replacement.days),
            "file_counts": replacement.file_counts,
        }
        files.write_text(
            self.spark, f"{entry_dir}/{table.name}/manifest.json", json.dumps(manifest)
        )
