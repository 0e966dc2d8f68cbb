"""Read the source system's CSV extracts and ingest them into the raw layer.

Fields are read by position. Malformed lines are kept: a field that is missing, empty, ``\\N`` or
invalid for its type becomes null, and extra fields are ignored. Strings are never trimmed.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import files
from tillhouse.functions.parsing import null_if_missing, parse_value
from tillhouse.schema import Field, Table
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LINE_SCHEMA = "line string"
DAILY_LINE_SCHEMA = "line string, dt string"

# Regex for one field and its trailing comma, and the column limit of Spark's CSV parser.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+[^,]*+,'
_MAX_PARSER_COLUMNS = 20_480


@dataclass(frozen=True)
class Dialect:
    """CSV format settings: whether files have a header, and the line separator (LF or CRLF by default)."""

    header: bool = True
    line_end: str | None = None

    @property
    def options(self) -> dict[str, str | bool]:
        """CSV reader options that skip headers and empty lines and read each remaining line as a single column."""
        base_options = {"header": self.header, "sep": "\uffff", "quote": ""}
        return base_options | ({"lineSep": self.line_end} if self.line_end else {})


def build_string_schema(fields: tuple[Field, ...]) -> str:
    """Build an all-string schema, so ``parse_lines`` can cast values more strictly than the CSV reader would."""
    return ", ".join(f"{field.name} string" for field in fields)


def split_fields(line: Column, table: Table) -> Column:
    """Parse ``line`` into a struct of strings, first dropping extra fields if it could exceed the parser's limit."""
    truncated_line = F.regexp_replace(
        line, rf"(?s)\A((?:{_FIELD_PATTERN}){{{len(table.fields)}}}).*", "$1"
    )
    safe_line = F.when(
        F.octet_length(line) >= _MAX_PARSER_COLUMNS, truncated_line
    ).otherwise(line)
    return F.from_csv(safe_line, build_string_schema(table.fields), {"escape": '"'})


def parse_lines(lines_df: DataFrame, table: Table) -> DataFrame:
    """Replace the ``line`` column with its parsed fields, cast to the column types of ``table``."""
    parsed_df = lines_df.withColumn("fields", split_fields(F.col("line"), table))
    typed_columns = (
        parse_value(null_if_missing(F.col("fields")[field.name]), field.type).alias(
            field.name
        )
        for field in table.fields
    )
    return parsed_df.select(*typed_columns, *lines_df.drop("line").columns)


def read_extract(
    spark: SparkSession, table: Table, path: str, dialect: Dialect = Dialect()
) -> DataFrame:
    """Read a single extract from ``path``, which may be a CSV file, a directory or a glob pattern."""
    return parse_lines(
        spark.read.schema(LINE_SCHEMA).options(**dialect.options).csv(path), table
    )


def read_daily_extracts(
    spark: SparkSession, table: Table, input_dir: str, dialect: Dialect = Dialect()
) -> DataFrame:
    """Read the extracts from all ``dt=yyyy-MM-dd`` partitions under ``input_dir`` in one pass."""
    return parse_lines(
        spark.read.schema(DAILY_LINE_SCHEMA).options(**dialect.options).csv(input_dir),
        table,
    )


@dataclass(frozen=True)
class Extracts:
    """The location and CSV dialect of the daily extracts.

    In ``pattern``, ``{table}`` is replaced with ``order``, ``user``, ``product`` or ``category`` and
    ``{day}`` with the run date, e.g. ``/drop/{day}/biz_{table}*.csv``.
    """

    pattern: str
    dialect: Dialect = Dialect()

    def land(self, warehouse: Warehouse, table: Table, day: str) -> None:
        """Overwrite the raw partition for ``day`` with its extract, or leave it unchanged if the extract is missing."""
        path = self.pattern.replace("{table}", table.subject).replace("{day}", day)
        if files.exists(warehouse.spark, path):
            warehouse.replace_day(
                table,
                read_extract(warehouse.spark, table, path, self.dialect),
                day,
                clustered=True,
            )
        else:
            log.warning("no %s extract for %s at %s", table.subject, day, path)
