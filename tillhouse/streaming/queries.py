"""The streaming jobs as standalone queries over a directory of input tables.

Each query replays its input into a scratch warehouse, stopping and restarting the stream partway through, and
returns the stored result.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.measures import build_measures
from tillhouse.plans.dimensions import rebuild_dimension_histories
from tillhouse.schema import DIM_USER, LIVE_FACTS, ODS_ORDER
from tillhouse.scratch import create_scratch_dir
from tillhouse.sources.archive import (
    RESTORED_DIALECT,
    read_archived_lines,
    restore_files,
)
from tillhouse.sources.inputs import open_raw
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import activity, loads, order_state, unpaid
from tillhouse.streaming.replay import iter_replay_batches, replay
from tillhouse.streaming.sinks import run_until_caught_up


def stream_order_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the archived order extracts as they arrive, and return the raw table's control totals per day."""
    warehouse = Warehouse.private(spark)
    inbox = create_scratch_dir(spark, "inbox")
    for batch_df in iter_replay_batches(
        read_archived_lines(spark, data_dir, ODS_ORDER)
    ):
        restore_files(batch_df, inbox)
        run_until_caught_up(
            spark,
            loads.land_orders(
                warehouse,
                loads.arriving_extracts(spark, ODS_ORDER, inbox, RESTORED_DIALECT),
            ),
        )
    return (
        warehouse.read(ODS_ORDER)
        .groupBy("dt")
        .agg(
            F.count("*").alias("row_cnt"),
            F.count_if(F.col("order_id").isNull()).alias("null_id_cnt"),
            F.count_distinct("order_id").alias("order_cnt"),
            *build_measures("order_amount"),
        )
    )


def stream_fact_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed order facts, keyed to the user and product versions valid on their load date."""
    warehouse = Warehouse.private(spark)
    raw = open_raw(spark, data_dir)
    rebuild_dimension_histories(warehouse, raw)
    replay(raw.orders, partial(loads.append_facts, warehouse))
    return warehouse.read(LIVE_FACTS)


def stream_dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 user dimension, maintained as user loads arrive."""
    warehouse = Warehouse.private(spark)
    replay(
        open_raw(spark, data_dir).users,
        partial(loads.maintain_user_dimension, warehouse),
    )
    return warehouse.read(DIM_USER)


def stream_order_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's current state and received row count, upserted from a change stream."""
    return (
        _build_replayed_warehouse(spark, data_dir, order_state.maintain_orders)
        .read(order_state.LIVE_ORDERS)
        .drop("dt")
    )


def stream_daily_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live dashboard's daily KPIs, recomputed as orders are placed, paid and cancelled."""
    return order_state.live_kpis(
        _build_replayed_warehouse(
            spark, data_dir, partial(order_state.maintain_orders, with_kpis=True)
        )
    )


def stream_unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for orders neither paid nor cancelled within 24 hours, with any later resolution."""
    return unpaid.raised_alerts(
        _build_replayed_warehouse(spark, data_dir, unpaid.watch_payments)
    )


def stream_sliding_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per one-hour window sliding every 15 minutes, excluding duplicates and rows that arrive too late."""
    return (
        _build_replayed_warehouse(spark, data_dir, activity.track_sliding_sales)
        .read(activity.SLIDING_SALES)
        .drop("dt")
    )


def stream_order_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's open and closed shopping sessions, using a 30-minute inactivity gap."""
    return activity.read_merged_sessions(
        _build_replayed_warehouse(spark, data_dir, activity.track_sessions)
    )


def _build_replayed_warehouse(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[Warehouse, DataFrame], DataStreamWriter],
) -> Warehouse:
    """Replay all raw orders through ``job`` into a scratch warehouse, and return the warehouse."""
    warehouse = Warehouse.private(spark)
    replay(open_raw(spark, data_dir).orders, partial(job, warehouse))
    return warehouse
