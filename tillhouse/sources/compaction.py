"""Compact the small files that streaming writes and repeated appends leave in a table's partitions."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import functions as F

from tillhouse import files
from tillhouse.days import ALL_DAYS, Span
from tillhouse.schema import Table
from tillhouse.sources.journal import Replacement
from tillhouse.sources.warehouse import Warehouse

TARGET_FILE_BYTES = 128 << 20


class PartitionFileStats(NamedTuple):
    file_cnt: int
    byte_cnt: int


def get_partition_file_stats(
    warehouse: Warehouse, table: Table, date_range: Span = ALL_DAYS
) -> dict[str, PartitionFileStats]:
    """Return the data file count and total size of each non-empty partition in ``date_range``."""
    spark = warehouse.spark
    location = warehouse.location(table)
    partition_paths = {
        day: f"{location}/dt={day}"
        for day in warehouse.days(table)
        if day in date_range
    }
    file_counts = {
        day: len(files.list_data_files(spark, path))
        for day, path in partition_paths.items()
    }
    return {
        day: PartitionFileStats(
            count, files.get_directory_size(spark, partition_paths[day])
        )
        for day, count in file_counts.items()
        if count
    }


def compact(
    warehouse: Warehouse,
    table: Table,
    date_range: Span = ALL_DAYS,
    target_bytes: int = TARGET_FILE_BYTES,
) -> list[str]:
    """Rewrite partitions in ``date_range`` that have more files than their size requires, and return their dates.

    The table's data and file format are unchanged. Pending upserts are merged first. The rewrite goes
    through the journal, so an interruption at any point cannot lose or duplicate rows.
    """
    if target_bytes < 1:
        raise ValueError(f"the target file size must be positive, got {target_bytes}")
    warehouse.settle(table)
    partition_stats = (
        get_partition_file_stats(warehouse, table, date_range)
        if table.partitioned
        else {}
    )
    target_counts = {
        day: max(1, -(-stats.byte_cnt // target_bytes))
        for day, stats in partition_stats.items()
    }
    file_counts = {
        day: count
        for day, count in target_counts.items()
        if count < partition_stats[day].file_cnt
    }
    days = sorted(file_counts)
    if days:
        df = warehouse.read(table).filter(F.col("dt").isin(days))
        warehouse.replace_together(Replacement(table, df, days, file_counts))
    return days
