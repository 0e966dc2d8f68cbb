"""Latest order state table, partitioned by creation date, and the metric restatements caused by updates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.days import ALL_DAYS, collect_distinct_days
from tillhouse.functions.measures import build_measures, coalesce_to_zero
from tillhouse.operators.latest import deduplicate_by_precedence
from tillhouse.plans.orders import (
    with_creation_date_partition,
    get_latest_states,
    filter_valid_orders,
)
from tillhouse.schema import (
    COMPLETED,
    CREATE_TIME,
    ORDER_AMOUNT,
    ORDER_ID,
    ORDER_STATUS,
    PRODUCT_ID,
    UPDATE_TIME,
    USER_ID,
    Field,
    Table,
)
from tillhouse.scratch import materialize
from tillhouse.sources.warehouse import Warehouse

ORDER_STATE = Table(
    "dwd_order_state",
    "The latest state of each order, under the day it was placed",
    (
        ORDER_ID,
        USER_ID,
        PRODUCT_ID,
        ORDER_AMOUNT,
        ORDER_STATUS,
        CREATE_TIME,
        UPDATE_TIME,
        Field("load_dt", "string", "Date of the load that brought this state"),
    ),
    upsert_by=(ORDER_ID.name,),
)

_METRIC_COLUMNS = ("order_cnt", "pay_amount", "complete_cnt", "cancel_cnt")


def rebuild_order_states(warehouse: Warehouse, orders: DataFrame) -> None:
    """Rebuild ``ORDER_STATE`` from the full history of raw ``orders``."""
    warehouse.replace_span(
        ORDER_STATE, with_creation_date_partition(get_latest_states(orders)), ALL_DAYS
    )


def merge_order_load(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Upsert raw order rows by ``order_id`` and return before and after metrics for each day that changed.

    Only the orders in the batch are written, in a single operation. Their old and new partitions are read
    to compute the metrics; all other partitions are scanned for order ids only.
    """
    existing = warehouse.read(ORDER_STATE)
    incoming = materialize(with_creation_date_partition(get_latest_states(batch)))
    previous_partitions = existing.join(incoming, "order_id", "left_semi").select("dt")
    affected_days = collect_distinct_days(
        previous_partitions.union(incoming.select("dt"))
    )

    states_before = existing.filter(F.col("dt").isin(affected_days))
    metrics_before = materialize(_aggregate_daily_metrics(states_before, "before"))
    candidates = states_before.join(incoming, "order_id", "left_semi").unionByName(
        incoming
    )
    warehouse.upsert(
        ORDER_STATE,
        deduplicate_by_precedence(
            candidates, ["order_id"], by=["update_time", "load_dt"]
        ),
    )
    metrics_after = materialize(
        _aggregate_daily_metrics(
            warehouse.read(ORDER_STATE).filter(F.col("dt").isin(affected_days)), "after"
        )
    )

    comparison = metrics_before.join(metrics_after, "order_day", "full").select(
        "order_day",
        *coalesce_to_zero(
            *(
                f"{metric}_{suffix}"
                for metric in _METRIC_COLUMNS
                for suffix in ("before", "after")
            )
        ),
    )
    return comparison.filter(
        " OR ".join(f"{metric}_before <> {metric}_after" for metric in _METRIC_COLUMNS)
    )


def _aggregate_daily_metrics(states: DataFrame, suffix: str) -> DataFrame:
    orders_by_day = filter_valid_orders(states).groupBy(
        F.col("dt").cast("date").alias("order_day")
    )
    return orders_by_day.agg(
        *build_measures("order_cnt", "pay_amount", "cancel_cnt"),
        F.count_if(F.col("order_status") == COMPLETED).alias("complete_cnt"),
    ).withColumnsRenamed({metric: f"{metric}_{suffix}" for metric in _METRIC_COLUMNS})
