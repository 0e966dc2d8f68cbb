"""Merge late-arriving user or product loads into a dimension history that facts already reference."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.days import collect_distinct_days
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.versions import is_valid_on, lookup_as_of
from tillhouse.plans.dimensions import merge_history
from tillhouse.plans.stages import stage
from tillhouse.schema import (
    FACT_ORDER,
    LIVE_FACTS,
    PRODUCT_SUMMARY,
    USER_SUMMARY,
    Table,
    VersionedTable,
)
from tillhouse.scratch import materialize, scratch_scope
from tillhouse.session import run_in_parallel, load_settings
from tillhouse.sources.journal import Replacement
from tillhouse.sources.raw import RawTables
from tillhouse.sources.warehouse import Warehouse

_KEYED_TABLES = (FACT_ORDER, LIVE_FACTS, USER_SUMMARY, PRODUCT_SUMMARY)


def repair_history(
    warehouse: Warehouse, dimension: VersionedTable, raw: RawTables | None = None
) -> None:
    """Insert missing dimension versions and update each fact and summary row to the surrogate key valid on its date.

    Existing keys are preserved, so rows reference the correct user or product throughout. Only partitions with
    changed keys are rewritten. Stale keys are detected from stored data, so rerunning completes a failed repair.
    """
    step = partial(stage, f"repair of {dimension.name}")
    with step("dimensions"):
        merge_history(warehouse, dimension, raw or warehouse.raw)
    with step("keys"), scratch_scope(warehouse.spark), load_settings(warehouse.spark):
        tables = [
            table
            for table in _KEYED_TABLES
            if dimension.surrogate in table.columns and warehouse.is_used(table)
        ]
        replacements = run_in_parallel(
            warehouse.spark,
            (partial(_rekey_table, warehouse, table, dimension) for table in tables),
        )
        warehouse.replace_together(*replacements)


def _rekey_table(
    warehouse: Warehouse, table: Table, dimension: VersionedTable
) -> Replacement:
    existing_rows = warehouse.read(table)
    surrogate_key = dimension.surrogate
    corrections = materialize(
        _find_key_corrections(existing_rows, warehouse.read(dimension), dimension)
    )
    days = collect_distinct_days(corrections)
    joined = lookup_join(
        existing_rows.filter(F.col("dt").isin(days)),
        corrections,
        ["dt", surrogate_key],
        "left",
    )
    return Replacement(
        table,
        joined.withColumn(surrogate_key, F.coalesce("valid_key", surrogate_key)),
        days,
    )


def _find_key_corrections(
    df: DataFrame, versions: DataFrame, dimension: VersionedTable
) -> DataFrame:
    """Return the ``valid_key`` for each date and surrogate key in ``df`` whose version no longer covers that date."""
    business_key = dimension.key
    surrogate_key = dimension.surrogate
    periods = versions.select(surrogate_key, business_key, "start_date", "end_date")
    stale_keys = (
        df.select("dt", surrogate_key)
        .distinct()
        .join(periods, surrogate_key)
        .filter(~is_valid_on(F.col("dt")))
    )
    candidates = periods.withColumnRenamed(surrogate_key, "valid_key")
    return lookup_as_of(
        stale_keys.select("dt", surrogate_key, business_key),
        candidates,
        business_key,
        "valid_key",
        skewed=False,
    ).drop(business_key)
