"""Helpers for building small DataFrames, injecting failures and comparing results."""

from __future__ import annotations

import shutil
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.schema import CURATED_TABLES
from tillhouse.sources.warehouse import Warehouse


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``rows``, using Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    return _to_sorted_tuples((df.select(*columns) if columns else df).toArrow())


def snapshot_curated_tables(warehouse: Warehouse) -> dict[str, list[tuple]]:
    return {
        table.name: collect_sorted_rows(warehouse.read(table))
        for table in CURATED_TABLES
    }


def list_data_files(location: str, pattern: str = "**/part-*") -> set[Path]:
    """Return the data files under a local path. Spark never reuses a file name, so equal sets mean no rewrite."""
    return set(Path(location.removeprefix("file:")).glob(pattern))


@contextmanager
def stopping(
    monkeypatch: pytest.MonkeyPatch, owner: object, function: str, after_calls: int = 0
) -> Iterator[None]:
    """Patch ``function`` on ``owner`` to raise after ``after_calls`` calls, and assert that the enclosed job fails."""
    original = getattr(owner, function)
    call_counter = count()

    def call_or_fail(*args, **kwargs):
        if next(call_counter) >= after_calls:
            raise RuntimeError("made-up stop")
        return original(*args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up stop|stage '.*' failed"
    ):
        patch.setattr(owner, function, call_or_fail)
        yield
    assert next(call_counter) > after_calls


@contextmanager
def stopping_mid_swap(monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Fail the enclosed job mid-overwrite, after partitions are deleted but before their new files are in place."""
    interrupted_tables = []

    def delete_partitions_and_fail(warehouse, table, df, days, clustered):
        interrupted_tables.append(table)
        for day in days:
            shutil.rmtree(
                Path(warehouse.location(table).removeprefix("file:"), f"dt={day}"),
                ignore_errors=True,
            )
        raise RuntimeError("made-up stop")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up stop|stage '.*' failed"
    ):
        patch.setattr(Warehouse, "_overwrite", delete_partitions_and_fail)
        yield
    assert interrupted_tables


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match DuckDB's result for ``sql``, with a tolerance for floats."""
    with connect_duckdb(data_dir) as connection:
        actual = result_df.toArrow()
        expected = connection.sql(sql)
        assert actual.column_names == expected.columns
        assert connection.from_arrow(actual).types == expected.types
        actual_rows = _to_sorted_tuples(actual)
        expected_rows = _to_sorted_tuples(expected.to_arrow_table())
    if any(pa.types.is_floating(field.type) for field in actual.schema):
        assert actual_rows == [
            tuple(
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row
            )
            for row in expected_rows
        ]
    else:
        assert (
            Counter(actual_rows) - Counter(expected_rows),
            Counter(expected_rows) - Counter(actual_rows),
        ) == ({}, {})


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
