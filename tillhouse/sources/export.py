"""CSV exports for tools outside the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.days import run_date
from tillhouse.sources.layout import gathered_by_day

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def export_csv(df: DataFrame, export_dir: str, day: str | None = None) -> None:
    """Write ``df`` as RFC 4180 CSV files with headers, partitioned by ``dt``.

    A missing ``dt`` column is set to ``day``, which defaults to yesterday. Nulls and empty strings
    are both written as empty fields. Only the exported partitions in ``export_dir`` are overwritten.
    """
    if "dt" not in df.columns:
        df = df.withColumn("dt", F.lit(run_date(day)))
    with gathered_by_day(df) as rebalanced_df:
        writer = rebalanced_df.write.options(
            **_CSV_OPTIONS, emptyValue="", partitionOverwriteMode="dynamic"
        )
        writer.partitionBy("dt").csv(export_dir, mode="overwrite")


def read_export(spark: SparkSession, export_dir: str, schema: str) -> DataFrame:
    """Read CSV files written by ``export_csv``."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine="true")
        .csv(export_dir)
    )
