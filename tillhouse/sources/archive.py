"""Read and restore CSV extracts archived as Parquet, with one row per CSV line."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.days import collect_distinct_days, filter_by_day
from tillhouse.schema import RAW_TABLES, Table
from tillhouse.scratch import create_scratch_dir
from tillhouse.session import run_in_parallel
from tillhouse.sources.extracts import Dialect, Extracts
from tillhouse.sources.raw import read_parquet

# Multiple tasks restore a large extract as separate part files, so restored files have no header.
RESTORED_DIALECT = Dialect(header=False, line_end="\n")

_SCHEMA = "file_name string, line_no bigint, line string, dt string"


def read_archived_lines(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read the archive for a raw table, e.g. ``biz_order_csv.parquet`` for orders."""
    return read_parquet(spark, data_dir, f"biz_{table.subject}_csv", _SCHEMA)


def list_archived_days(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the days with at least one archived extract, in ascending order."""
    return collect_distinct_days(
        reduce(
            DataFrame.union,
            (read_archived_lines(spark, data_dir, table) for table in RAW_TABLES),
        )
    )


def extract_records(lines_df: DataFrame) -> DataFrame:
    """Return each record's ``line`` and ``dt``, removing headers, empty lines and trailing carriage returns."""
    records_df = lines_df.filter(F.col("line_no") != 1).select(
        F.regexp_replace("line", r"\r\z", "").alias("line"), "dt"
    )
    return records_df.filter(F.col("line") != "")


def restore_files(lines_df: DataFrame, output_dir: str) -> None:
    """Append archived records to ``output_dir`` as CSV files in ``RESTORED_DIALECT``, partitioned by ``dt``."""
    line = F.col("line")
    # Quote whitespace-only lines, which the CSV reader would otherwise skip as empty.
    escaped_line = F.when(
        line.rlike(r"\A[\x00-\x20]+\z"), F.format_string('"%s"', line)
    ).otherwise(line)
    extract_records(lines_df).select(escaped_line, "dt").write.mode(
        "append"
    ).partitionBy("dt").text(output_dir)


def restore_extracts(
    spark: SparkSession, data_dir: str, day: str | None = None
) -> Extracts:
    """Restore all four archives to a scratch directory for loading, optionally filtered to one ``day``."""
    scratch_dir = create_scratch_dir(spark, "extracts")

    def restore_table(table: Table) -> None:
        lines_df = read_archived_lines(spark, data_dir, table)
        restore_files(
            filter_by_day(lines_df, day) if day else lines_df,
            f"{scratch_dir}/{table.subject}",
        )

    run_in_parallel(spark, (partial(restore_table, table) for table in RAW_TABLES))
    return Extracts(scratch_dir + "/{table}/dt={day}", RESTORED_DIALECT)
