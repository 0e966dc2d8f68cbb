"""Alerts for orders neither paid nor cancelled by their deadline, built from raw rows that may arrive out of order.

The alert watermark is the end of the latest load date seen. Orders not resolved in time are partitioned
by deadline date, so when the watermark advances, the newly due alerts are exactly the partitions it
passed. Alerts fire even if no further rows arrive for the order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.clock import format_day
from tillhouse.plans.orders import (
    has_order_id,
    has_valid_status,
    with_parsed_timestamps,
)
from tillhouse.schema import AWAITING_PAYMENT, ORDER_ID, Field, Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.sinks import for_each_batch

PAYMENT_ALERTS = Table(
    "ads_unpaid_order_alert",
    "Orders not settled in time, under the day of their deadline. The days that the clock has passed are alerts",
    (
        ORDER_ID,
        Field("deadline", "timestamp_ntz", "When payment falls due"),
        Field(
            "resolved_at",
            "timestamp_ntz",
            "When the order was paid or cancelled after all",
        ),
        Field("resolved_status", "tinyint", "The status it reached then"),
    ),
    upsert_by=(ORDER_ID.name,),
)
ALERT_WATERMARK = Table(
    "ads_unpaid_order_clock",
    "The day through which payment deadlines have been checked",
    (Field("checked_through", "string", "Newest load date seen"),),
    partitioned=False,
)


def watch_payments(
    warehouse: Warehouse, orders: DataFrame, hours: int = 24
) -> DataStreamWriter:
    """Maintain ``PAYMENT_ALERTS``. A late-arriving row that shows on-time payment retracts the order's alert."""

    def upsert_batch(batch_df: DataFrame) -> None:
        is_unresolved_or_late = F.col("resolved_at").isNull() | (
            F.col("resolved_at") > F.col("deadline")
        )
        # An order that never awaited payment was never stored, so there is no alert to retract.
        warehouse.upsert(
            PAYMENT_ALERTS,
            batch_df.filter("awaited_payment"),
            keep=is_unresolved_or_late,
        )
        max_load_date = batch_df.agg(F.max("newest_load").cast("string")).first()[0]
        if max_load_date and max_load_date > (warehouse.as_of(ALERT_WATERMARK) or ""):
            warehouse.publish(
                ALERT_WATERMARK,
                warehouse.spark.sql(
                    "SELECT :now AS checked_through", {"now": max_load_date}
                ),
                max_load_date,
            )

    return for_each_batch(
        warehouse, PAYMENT_ALERTS, _build_payment_states(orders, hours), upsert_batch
    )


def raised_alerts(warehouse: Warehouse) -> DataFrame:
    return (
        warehouse.read(PAYMENT_ALERTS)
        .filter(F.col("dt") <= F.lit(warehouse.as_of(ALERT_WATERMARK)))
        .drop("dt")
    )


def _build_payment_states(orders: DataFrame, hours: int) -> DataFrame:
    """Aggregate the payment state per order. Invalid rows share a null ID and only advance the alert watermark."""
    status = F.col("order_status")
    has_timestamps = F.col("create_time").isNotNull() & F.col("update_time").isNotNull()
    is_valid = has_order_id() & has_valid_status() & has_timestamps
    events = with_parsed_timestamps(orders).select(
        F.when(is_valid, F.col("order_id")).alias("order_id"),
        F.when(
            is_valid, F.col("create_time") + F.make_dt_interval(hours=F.lit(hours))
        ).alias("deadline"),
        F.when(
            is_valid & (status != AWAITING_PAYMENT),
            F.struct("update_time", "order_status"),
        ).alias("resolution"),
        (is_valid & (status == AWAITING_PAYMENT)).alias("awaited_payment"),
        F.col("dt").cast("date").alias("load_date"),
    )
    states = events.groupBy("order_id").agg(
        F.min("deadline").alias("deadline"),
        F.min("resolution").alias("resolution"),
        F.bool_or("awaited_payment").alias("awaited_payment"),
        F.max("load_date").alias("newest_load"),
    )
    return states.withColumns(
        {
            "resolved_at": F.col("resolution.update_time"),
            "resolved_status": F.col("resolution.order_status"),
            "dt": format_day("deadline"),
        }
    ).drop("resolution")
