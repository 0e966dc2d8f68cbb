"""Run date and date range utilities. Dates are ``yyyy-MM-dd`` strings, which sort chronologically."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def run_date(day: str | date | None = None) -> str:
    """Validate ``day`` and return it as a ``yyyy-MM-dd`` run date, defaulting to yesterday."""
    date_str = str(date.today() - timedelta(days=1) if day is None else day)
    try:
        is_valid = date.fromisoformat(date_str).isoformat() == date_str
    except ValueError:
        is_valid = False
    if not is_valid:
        raise ValueError(f"expected a date written yyyy-MM-dd, got {day!r}")
    return date_str


def add_days(day: str, num_days: int) -> str:
    return (date.fromisoformat(day) + timedelta(days=num_days)).isoformat()


@dataclass(frozen=True)
class Span:
    """An inclusive date range from ``first`` to ``last``. Both bounds are ``None`` for an empty table."""

    first: str | None
    last: str | None

    @classmethod
    def of(cls, df: DataFrame) -> Span:
        """Return the range from the earliest to the latest ``dt`` in ``df``."""
        return cls.around(collect_distinct_days(df))

    @classmethod
    def around(cls, days: Collection[str]) -> Span:
        return cls(min(days, default=None), max(days, default=None))

    @property
    def length(self) -> int:
        if self.first is None or self.last is None:
            return 0
        return max(
            (date.fromisoformat(self.last) - date.fromisoformat(self.first)).days + 1, 0
        )

    def __contains__(self, day: str) -> bool:
        return self.length > 0 and self.first <= day <= self.last

    @property
    def first_date(self) -> Column:
        return F.lit(self.first).cast("date")

    @property
    def last_date(self) -> Column:
        return F.lit(self.last).cast("date")

    def covers(self) -> Column:
        """Return a predicate matching rows whose ``dt`` is within the range."""
        return (
            F.lit(True)
            if self == ALL_DAYS
            else F.col("dt").between(F.lit(self.first), F.lit(self.last))
        )

    def dates(self, spark: SparkSession, col_name: str) -> DataFrame:
        """Return one row per day in the range, as a date column named ``col_name``."""
        offsets_df = spark.range(self.length, numPartitions=1)
        return offsets_df.select(
            F.date_add(self.first_date, F.col("id").cast("int")).alias(col_name)
        )

    def calendar(self, spark: SparkSession) -> DataFrame:
        """Return one row per day in the range, as the string column ``dt``."""
        return self.dates(spark, "dt").select(F.col("dt").cast("string"))


NO_DAYS = Span(None, None)
ALL_DAYS = Span(date.min.isoformat(), date.max.isoformat())


def resolve_date_range(
    start: str | None, end: str | None, default: Span = ALL_DAYS
) -> Span:
    """Validate and return the requested date range, taking any missing bound from ``default``."""
    date_range = Span(
        run_date(start) if start else default.first,
        run_date(end) if end else default.last,
    )
    if start and end and not date_range.length:
        raise ValueError(f"the range from {start} to {end} ends before it starts")
    return date_range


def filter_by_day(df: DataFrame, day: str | None) -> DataFrame:
    return df.filter(F.col("dt") == F.lit(day))


def collect_distinct_days(df: DataFrame) -> list[str]:
    """Return the distinct ``dt`` values in ascending order. Safe to collect, as there is at most one per day."""
    return sorted(row.dt for row in df.select("dt").distinct().collect())
