"""Physical table layout: file formats, column types, file sizing and DDL."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.schema import NULL_TEXT, Table
from tillhouse.session import default_settings

# Raw files hold one record per line, so they are splittable and an unbalanced quote corrupts only its own line.
# Line breaks in values are escaped with the ESC control character, so backslashes need no escaping.
_ESCAPES = (("\x1b", "\x1be"), ("\n", "\x1bn"), ("\r", "\x1br"))

# Approximate row counts of a full-size file written via ``gathered_by_day``, and of the smallest file worth opening.
_FULL_FILE_ROWS = 500_000
_SMALL_FILE_ROWS = 10_000


def file_format(table: Table) -> str:
    return "csv" if table.is_raw else "orc"


def file_options(table: Table) -> dict[str, str]:
    """Return the table's read/write options. Raw CSV preserves whitespace and distinguishes null from empty."""
    if not table.is_raw:
        # The buffer size matches Snappy's window; larger buffers only make files more expensive to open.
        return {"compression": "snappy", "orc.compress.size": "65536"}
    return {
        "escape": '"',
        "nullValue": NULL_TEXT,
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }


def conform_to_schema(rows: DataFrame, table: Table, *extra_columns: str) -> DataFrame:
    """Select and cast the table's columns by name, in schema order, followed by any ``extra_columns``."""
    cast_exprs = (
        f"CAST({field.name} AS {field.type}) AS {field.name}"
        for field in table.all_fields
    )
    return rows.selectExpr(*cast_exprs, *extra_columns)


def encode_for_storage(rows: DataFrame, table: Table) -> DataFrame:
    """Conform ``rows`` to the table schema and, for raw tables, escape line breaks in string columns."""
    return _replace_in_string_columns(conform_to_schema(rows, table), table, _ESCAPES)


def decode_from_storage(stored_df: DataFrame, table: Table) -> DataFrame:
    """Reverse the escaping applied by ``encode_for_storage``."""
    return _replace_in_string_columns(
        stored_df,
        table,
        [(escaped, unescaped) for unescaped, escaped in reversed(_ESCAPES)],
    )


def _replace_in_string_columns(
    rows: DataFrame, table: Table, replacements: Iterable[tuple[str, str]]
) -> DataFrame:
    if not table.is_raw:
        return rows
    template = "{}"
    for old, new in replacements:
        template = f"replace({template}, '{old}', '{new}')"
    string_columns = [field.name for field in table.fields if field.type == "string"]
    return rows.withColumns(
        {name: F.expr(template.format(name)) for name in string_columns}
    )


def repartition_by_file_counts(
    rows: DataFrame, file_counts: Mapping[str, int]
) -> DataFrame:
    """Repartition materialized ``rows`` so that each date partition is written as at most ``file_counts[dt]`` files."""
    target_file_count = F.create_map(
        *map(F.lit, chain.from_iterable(file_counts.items()))
    )[F.col("dt")]
    file_index = F.pmod(F.xxhash64(F.monotonically_increasing_id()), target_file_count)
    # Add the index as a column so that only this small value is shuffled, not the row ID it is derived from.
    salted_df = rows.withColumn("_file", file_index)
    return salted_df.repartitionByRange(sum(file_counts.values()), "dt", "_file").drop(
        "_file"
    )


@contextmanager
def gathered_by_day(rows: DataFrame) -> Iterator[DataFrame]:
    """Rebalance ``rows`` by ``dt`` so writes in this block produce one file per small partition and split large ones."""
    # File creation dominates the cost of small writes, so small partitions are still written in parallel.
    with default_settings(
        rows.sparkSession,
        {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"},
    ):
        yield rows.hint("rebalance", "dt")


def is_clustered_by_day(stored_df: DataFrame) -> bool:
    """Check whether writing ``stored_df`` without a shuffle would size files nearly as well as ``gathered_by_day``.

    This triggers a scan of the ``dt`` column.
    """
    partition_counts_df = stored_df.groupBy("dt", F.spark_partition_id()).count()
    daily_stats = (
        partition_counts_df.groupBy("dt")
        .agg(F.count("*").alias("file_cnt"), F.sum("count").alias("row_cnt"))
        .collect()
    )
    file_cnt = sum(stats.file_cnt for stats in daily_stats)
    row_cnt = sum(stats.row_cnt for stats in daily_stats)
    return file_cnt <= min(
        3 * (len(daily_stats) + row_cnt // _FULL_FILE_ROWS), row_cnt // _SMALL_FILE_ROWS
    )


def build_create_table_sql(table: Table, name: str, location: str) -> str:
    columns = ", ".join(
        f"{field.name} {field.type} COMMENT {quote_sql_literal(field.comment)}"
        for field in table.all_fields
    )
    # Set dynamic overwrite on the table so that other partitions are preserved regardless of the session config.
    options = {**file_options(table), "partitionOverwriteMode": "dynamic"}
    return f"""
        CREATE TABLE IF NOT EXISTS {name} ({columns})
        USING {file_format(table)}
        OPTIONS ({", ".join(f"{quote_sql_literal(option)} {quote_sql_literal(value)}" for option, value in options.items())})
        {"PARTITIONED BY (dt)" if table.partitioned else ""}
        COMMENT {quote_sql_literal(table.comment)}
        LOCATION {quote_sql_literal(location)}
    """


def quote_sql_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
