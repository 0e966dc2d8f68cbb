"""Storage-independent access to the four raw tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.days import Span, filter_by_day
from tillhouse.schema import ODS_CATEGORY, ODS_ORDER, ODS_PRODUCT, ODS_USER, Table


def read_parquet(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    """Read the file or directory ``{name}.parquet`` in ``data_dir`` with an explicit schema."""
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


@dataclass(frozen=True)
class RawTables:
    """A view of all loads in the raw layer. Tables are opened lazily.

    For tables partitioned by day, ``loaded_days`` lists the load dates without scanning the data.
    """

    read: Callable[[Table], DataFrame]
    loaded_days: Callable[[Table], list[str]] | None = None

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> RawTables:
        """Open a Parquet copy of the raw layer, with one dataset per table, e.g. ``ods_order.parquet``."""
        return cls(
            lambda table: read_parquet(spark, data_dir, table.name, table.schema)
        )

    def span(self, table: Table = ODS_ORDER) -> Span:
        """Return the range from the earliest to the latest load date of ``table`` (orders by default)."""
        return (
            Span.around(self.loaded_days(table))
            if self.loaded_days
            else Span.of(self.read(table))
        )

    def newest(self, table: Table) -> DataFrame:
        """Return the rows from the table's latest load."""
        return filter_by_day(self.read(table), self.span(table).last)

    def on(self, day: str | None) -> RawTables:
        """Return a view of the raw layer filtered to the load date ``day``."""
        return RawTables(lambda table: filter_by_day(self.read(table), day))

    def through(self, day: str) -> RawTables:
        """Return a view of the raw layer with all loads up to and including ``day``."""
        return RawTables(lambda table: self.read(table).filter(F.col("dt") <= day))

    @property
    def orders(self) -> DataFrame:
        return self.read(ODS_ORDER)

    @property
    def users(self) -> DataFrame:
        return self.read(ODS_USER)

    @property
    def products(self) -> DataFrame:
        return self.read(ODS_PRODUCT)

    @property
    def categories(self) -> DataFrame:
        return self.read(ODS_CATEGORY)
