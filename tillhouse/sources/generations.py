"""Publish versioned directories atomically, so readers never see missing or partially written data.

Each version is written to a new ``gen-N`` directory and becomes visible once the empty marker file
``published-N-DAY`` is created next to it. That step is atomic on any file system, including object stores.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tillhouse import files


@dataclass(frozen=True)
class Generations:
    """The generations stored under ``folder``. The current generation is ``gen-0`` until one is published."""

    spark: SparkSession
    folder: str

    def published(self) -> dict[int, str]:
        """Map each published generation to its as-of date (an empty string if unset), oldest first."""
        return dict(
            sorted(
                (int(match[1]), match[2])
                for match in self._matches(r"published-(\d+)-(.*)")
            )
        )

    def path(self, generation: int) -> str:
        return f"{self.folder}/gen-{generation}"

    def current(self) -> str:
        return self.path(max(self.published(), default=0))

    def as_of(self) -> str | None:
        """Return the as-of date of the current generation, if any."""
        return next(reversed(self.published().values()), None) or None

    def before(self, cutoff: int) -> list[str]:
        """Return the paths of all generations numbered below ``cutoff``, including failed writes."""
        generations = sorted(int(match[1]) for match in self._matches(r"gen-(\d+)"))
        return [
            self.path(generation) for generation in generations if generation < cutoff
        ]

    def publish(self, write_fn: Callable[[str], None], as_of: str | None = None) -> int:
        """Write and publish a new generation and return its number. Paths left by failed writes are not reused."""
        generation = 1 + max(
            (int(match[1]) for match in self._matches(r"\w+-(\d+).*")), default=0
        )
        write_fn(files.claim(self.spark, self.path(generation)))
        self.mark("published", f"{generation}-{as_of or ''}")
        return generation

    def mark(self, label: str, generation: int | str) -> None:
        files.touch(
            self.spark, files.claim(self.spark, f"{self.folder}/{label}-{generation}")
        )

    def last_marked(self, label: str) -> int:
        return max(
            (int(match[1]) for match in self._matches(rf"{label}-(\d+)")), default=0
        )

    def expire(self, keep: int) -> None:
        """Delete generations published by this run, retaining the latest ``keep`` for active readers."""
        for generation, day in list(self.published().items())[:-keep]:
            files.remove_own(self.spark, f"{self.folder}/published-{generation}-{day}")
            files.remove_own(self.spark, self.path(generation))

    def _matches(self, pattern: str) -> list[re.Match]:
        return [
            match
            for name in files.list_directory(self.spark, self.folder)
            if (match := re.fullmatch(pattern, name))
        ]
