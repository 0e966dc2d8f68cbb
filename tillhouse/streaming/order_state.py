"""The current state of each order and the KPIs derived from it, built from raw rows that may arrive out of order.

There is no watermark, so the state store retains every order. It also tracks the partitions each order has been
assigned to, so a micro-batch recomputes the KPIs for only those dates and avoids a full table scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.days import collect_distinct_days
from tillhouse.functions.measures import (
    ADDITIVE_MEASURES,
    build_kpi_columns,
    build_measures,
)
from tillhouse.operators.latest import build_precedence_key
from tillhouse.plans.orders import (
    RECENCY_COLUMNS,
    with_creation_date_partition,
    order_partition_date,
    has_order_id,
    filter_valid_orders,
    with_parsed_timestamps,
)
from tillhouse.plans.restatement import ORDER_STATE
from tillhouse.schema import DAILY_KPI, DT, Field, Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.sinks import for_each_batch

LIVE_ORDERS = ORDER_STATE.extended(
    "dwd_order_state_live",
    ORDER_STATE.comment,
    Field("delivery_cnt", "bigint", "Rows received for the order"),
)
LIVE_KPI = Table(
    "ads_daily_kpi_live",
    "Headline figures by the day orders were placed, small enough to publish whole",
    (DT, *(field for field in DAILY_KPI.fields if field.name != "new_user_cnt")),
    partitioned=False,
)


def maintain_orders(
    warehouse: Warehouse, orders: DataFrame, with_kpis: bool = False
) -> DataStreamWriter:
    """Upsert each micro-batch into ``LIVE_ORDERS``. If ``with_kpis``, recompute the affected dates in ``LIVE_KPI``."""

    def upsert_batch(batch_df: DataFrame) -> None:
        warehouse.upsert(LIVE_ORDERS, batch_df)
        if with_kpis:
            _recompute_live_kpis(
                warehouse,
                collect_distinct_days(
                    batch_df.select(F.explode("filed_under").alias("dt"))
                ),
            )

    return for_each_batch(
        warehouse, LIVE_ORDERS, _build_order_states(orders), upsert_batch
    )


def live_kpis(warehouse: Warehouse) -> DataFrame:
    """Return the dashboard KPIs, one row per ``order_day``."""
    return (
        warehouse.read(LIVE_KPI)
        .withColumn("dt", F.col("dt").cast("date"))
        .withColumnRenamed("dt", "order_day")
    )


def _build_order_states(orders: DataFrame) -> DataFrame:
    events = with_parsed_timestamps(orders.filter(has_order_id()))
    states = (
        events.select(
            "order_id",
            build_precedence_key(events, ["order_id"], RECENCY_COLUMNS).alias("state"),
            order_partition_date().alias("day"),
        )
        .groupBy("order_id")
        .agg(
            F.max("state").alias("state"),
            F.count("*").alias("delivery_cnt"),
            F.collect_set("day").alias("filed_under"),
        )
    )
    return with_creation_date_partition(
        states.select("order_id", "state.*", "delivery_cnt", "filed_under")
    )


def _recompute_live_kpis(warehouse: Warehouse, days: list[str]) -> None:
    valid_orders = filter_valid_orders(warehouse.read(LIVE_ORDERS)).filter(
        F.col("dt").isin(days) & F.col("create_time").isNotNull()
    )
    totals = valid_orders.groupBy("dt").agg(
        F.count_distinct("user_id").alias("dau"), *build_measures(*ADDITIVE_MEASURES)
    )
    unchanged_kpis = warehouse.read(LIVE_KPI).filter(~F.col("dt").isin(days))
    warehouse.publish(
        LIVE_KPI,
        unchanged_kpis.unionByName(
            totals.select("dt", "dau", *build_kpi_columns())
        ).hint("rebalance"),
    )
