"""Open the input directory of a standalone query."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillhouse import files
from tillhouse.sources.raw import RawTables
from tillhouse.sources.warehouse import Warehouse


def open_raw(spark: SparkSession, data_dir: str) -> RawTables:
    """Open the raw tables in ``data_dir``, which is either a warehouse root or a directory of Parquet copies."""
    if files.exists(spark, f"{data_dir}/ods"):
        return Warehouse.private(spark, data_dir).raw
    return RawTables.from_parquet(spark, data_dir)
