"""Streaming alternatives to the nightly landing, dimension and fact loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.days import ALL_DAYS, Span, collect_distinct_days
from tillhouse.operators.latest import deduplicate_daily_loads
from tillhouse.operators.versions import get_changed_versions
from tillhouse.plans.facts import clean_orders, resolve_keys_as_of, with_keys_as_of
from tillhouse.plans.quarantine import split_replayable_rows, build_append_replacement
from tillhouse.quality.rules import get_rejected_rows, with_first_seen_dates
from tillhouse.schema import (
    DIM_PRODUCT,
    DIM_USER,
    LIVE_FACTS,
    ODS_ORDER,
    QUARANTINE,
    Table,
)
from tillhouse.sources.extracts import DAILY_LINE_SCHEMA, Dialect, parse_lines
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.sinks import append_to, for_each_batch

LIVE_QUARANTINE = QUARANTINE.extended(
    "dwd_order_quarantine_live", "Streamed order rows that are not facts, or not yet"
)

BATCH_BYTES = 32 << 30


def arriving_extracts(
    spark: SparkSession,
    table: Table,
    inbox: str,
    dialect: Dialect = Dialect(),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream typed rows from CSV files as they arrive in the ``dt=yyyy-MM-dd`` directories under ``inbox``.

    An order backlog is read in micro-batches of about ``batch_bytes``, oldest files first. Other tables are not
    rate-limited, because a user or product load must be merged in a single micro-batch.
    """
    options = dialect.options | (
        {"maxBytesPerTrigger": batch_bytes} if table == ODS_ORDER else {}
    )
    return parse_lines(
        spark.readStream.schema(DAILY_LINE_SCHEMA).options(**options).csv(inbox), table
    )


def land_orders(warehouse: Warehouse, orders: DataFrame) -> DataStreamWriter:
    """Append the ``arriving_extracts`` stream to the raw order table, ingesting each file exactly once."""
    return append_to(warehouse, ODS_ORDER, orders)


def append_facts(
    warehouse: Warehouse, orders: DataFrame, accept_late: bool = False
) -> DataStreamWriter:
    """Append cleaned orders as facts, looking up surrogate keys in the dimensions as of each micro-batch.

    Rejected rows go to ``LIVE_QUARANTINE``. A row rejected only because it arrived before its user or product load
    is replayed in the first micro-batch after that load. With ``accept_late``, a row whose user or product first
    appears on a later date is also replayed, as a fact for that date.
    """

    def route_batch(batch_df: DataFrame) -> dict[Table, DataFrame]:
        _replay_live_quarantine(
            warehouse, F.lit(ALL_DAYS.last) if accept_late else F.col("dt")
        )
        users = warehouse.read(DIM_USER)
        products = warehouse.read(DIM_PRODUCT)
        return {
            LIVE_FACTS: with_keys_as_of(clean_orders(batch_df), users, products),
            LIVE_QUARANTINE: get_rejected_rows(
                with_first_seen_dates(batch_df, users, products, "start_date")
            ),
        }

    return append_to(warehouse, LIVE_FACTS, orders, route_batch)


def maintain_user_dimension(warehouse: Warehouse, users: DataFrame) -> DataStreamWriter:
    """Upsert SCD Type 2 user versions. Loads must arrive complete and in order; a micro-batch may contain several."""

    def upsert_batch(batch_df: DataFrame) -> None:
        load_range = Span.of(batch_df)
        deduped_df = deduplicate_daily_loads(batch_df, DIM_USER.key)
        if load_range.length:
            versions = get_changed_versions(
                warehouse.read(DIM_USER),
                deduped_df,
                DIM_USER.key,
                DIM_USER.surrogate,
                load_range.first,
            )
            warehouse.upsert(
                DIM_USER,
                versions,
                as_of=max(load_range.last, warehouse.as_of(DIM_USER) or ""),
            )

    return for_each_batch(warehouse, DIM_USER, users, upsert_batch)


def _replay_live_quarantine(warehouse: Warehouse, cutoff_date: Column) -> None:
    replayable_df, quarantine_replacement = split_replayable_rows(
        warehouse, LIVE_QUARANTINE, cutoff_date
    )
    fact_replacement = build_append_replacement(
        warehouse,
        LIVE_FACTS,
        resolve_keys_as_of(warehouse, replayable_df),
        collect_distinct_days(replayable_df),
    )
    warehouse.replace_together(quarantine_replacement, fact_replacement)
