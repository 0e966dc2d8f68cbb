"""Standalone queries for table creation, ingestion and export over a directory of input tables.

Each job writes to its own scratch directory and returns the data read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schema import ODS_CATEGORY, ODS_ORDER, ODS_PRODUCT, ODS_USER, Table
from tillhouse.scratch import create_scratch_dir
from tillhouse.sources.archive import (
    RESTORED_DIALECT,
    read_archived_lines,
    restore_files,
)
from tillhouse.sources.export import export_csv, read_export
from tillhouse.sources.extracts import read_daily_extracts
from tillhouse.sources.inputs import open_raw
from tillhouse.sources.warehouse import Warehouse


def warehouse_create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a warehouse and load its raw layer, then reopen it using only its root path and list its tables."""
    warehouse = Warehouse.private(spark).create()
    warehouse.store_raw(open_raw(spark, data_dir))
    return Warehouse.private(spark, warehouse.root).create().inventory()


def ods_land_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all archived order extracts and return the raw order table."""
    return _land_archive(spark, data_dir, ODS_ORDER)


def ods_land_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all archived user extracts and return the raw user table."""
    return _land_archive(spark, data_dir, ODS_USER)


def ods_land_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all archived product extracts and return the raw product table."""
    return _land_archive(spark, data_dir, ODS_PRODUCT)


def ods_land_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all archived category extracts and return the raw category table."""
    return _land_archive(spark, data_dir, ODS_CATEGORY)


def export_product_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all product loads as CSV files with headers and read them back."""
    export_dir = create_scratch_dir(spark, "export")
    export_csv(open_raw(spark, data_dir).products, export_dir)
    return read_export(spark, export_dir, ODS_PRODUCT.schema)


def _land_archive(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    warehouse = Warehouse.private(spark)
    extracts_dir = create_scratch_dir(spark, "extracts")
    restore_files(read_archived_lines(spark, data_dir, table), extracts_dir)
    warehouse.replace_days(
        table,
        read_daily_extracts(spark, table, extracts_dir, RESTORED_DIALECT),
        clustered=True,
    )
    return warehouse.read(table)
