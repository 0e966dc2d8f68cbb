"""Sliding-window sales and sessionization over raw order rows that arrive in load date order.

Both jobs drop rows loaded more than ``ALLOWED_LATENESS_DAYS`` after the order was placed. This filter depends
only on the row itself, so results are independent of micro-batch boundaries. The watermark delay is long
enough never to drop a row that passes the filter; the watermark is only used to evict state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.days import add_days, collect_distinct_days, filter_by_day
from tillhouse.functions.clock import format_day, from_event_time, to_event_time
from tillhouse.functions.measures import build_measures, sum_measures
from tillhouse.plans.facts import clean_orders
from tillhouse.schema import (
    CREATE_TIME,
    ORDER_AMOUNT,
    ORDER_ID,
    ORDER_TOTAL_FIELDS,
    USER_ID,
    Field,
    Table,
)
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.sinks import for_each_batch

ALLOWED_LATENESS_DAYS = 3
WINDOW, SLIDE = "1 hour", "15 minutes"
SESSION_GAP = "30 minutes"

PLACEMENTS = Table(
    "dwd_order_placement",
    "Each order as it was first reported",
    (ORDER_ID, CREATE_TIME, ORDER_AMOUNT),
    upsert_by=("order_id", "create_time", "dt"),
)
SLIDING_SALES = Table(
    "ads_sliding_sales",
    "Orders placed per sliding window, under the day it starts",
    (
        Field("window_start", "timestamp_ntz", "First instant of the window"),
        Field("window_end", "timestamp_ntz", "First instant after it"),
        *ORDER_TOTAL_FIELDS,
    ),
)

USER_PLACEMENTS = Table(
    "dwd_user_placement",
    "When each user placed orders",
    (USER_ID, ORDER_ID, CREATE_TIME),
    upsert_by=("user_id", "order_id", "create_time", "dt"),
)
SESSIONS = Table(
    "dws_order_session",
    "Shopping sessions. One that runs past midnight has a row per day, with its totals so far",
    (
        USER_ID,
        Field("session_start", "timestamp_ntz", "When the first order was placed"),
        Field("session_end", "timestamp_ntz", "When the last order was placed"),
        Field("order_cnt", "bigint", "Orders placed"),
        Field(
            "continues",
            "boolean",
            "Whether the next day holds a later row of this session",
        ),
    ),
    upsert_by=("user_id", "dt"),
)


def track_sliding_sales(warehouse: Warehouse, orders: DataFrame) -> DataStreamWriter:
    """Maintain ``SLIDING_SALES``. Each order is counted once, using the highest amount in its earliest load."""
    earliest_record = F.min(
        F.struct("dt", (-F.col("order_amount")).alias("negated_amount"))
    )
    placements = (
        _filter_on_time_orders(orders, "order_id", "order_amount", "dt")
        .groupBy("order_id", "event_time")
        .agg((-earliest_record["negated_amount"]).alias("order_amount"))
        .select(
            "order_id",
            from_event_time(F.col("event_time")).alias("create_time"),
            "order_amount",
        )
        .withColumn("dt", format_day("create_time"))
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        days = collect_distinct_days(batch_df)
        if days:
            warehouse.upsert(PLACEMENTS, batch_df)
            _restate_windows(warehouse, days)

    return for_each_batch(warehouse, SLIDING_SALES, placements, upsert_batch)


def track_sessions(warehouse: Warehouse, orders: DataFrame) -> DataStreamWriter:
    """Maintain ``SESSIONS``. Inactivity beyond ``SESSION_GAP`` ends a session; a late order may merge two sessions."""
    keys = ["user_id", "order_id", "create_time"]
    # Unlike a streaming distinct, an aggregation deduplicates map-side, before duplicates are shuffled to one task.
    placements = (
        _filter_on_time_orders(orders.filter(F.col("user_id").isNotNull()), *keys)
        .groupBy(*keys, "event_time")
        .count()
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        days = collect_distinct_days(batch_df)
        if days:
            warehouse.upsert(USER_PLACEMENTS, batch_df)
            _restate_sessions(
                warehouse, batch_df.select("user_id").distinct(), since=days[0]
            )

    return for_each_batch(
        warehouse,
        SESSIONS,
        placements.select(*keys, format_day("create_time").alias("dt")),
        upsert_batch,
    )


def read_merged_sessions(warehouse: Warehouse) -> DataFrame:
    """Return one row per session, including open sessions."""
    return warehouse.read(SESSIONS).filter("NOT continues").drop("continues", "dt")


def _filter_on_time_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and a watermarked ``event_time`` from the valid rows within the allowed lateness."""
    delay_days = F.datediff("dt", F.col("create_time").cast("date"))
    return (
        clean_orders(orders)
        .filter(delay_days.between(0, ALLOWED_LATENESS_DAYS))
        .select(*columns, to_event_time(F.col("create_time")).alias("event_time"))
        .withWatermark("event_time", f"{ALLOWED_LATENESS_DAYS + 1} days")
    )


def _restate_windows(warehouse: Warehouse, changed_days: list[str]) -> None:
    """Recompute the windows that overlap ``changed_days``. A day's last windows extend into the next day."""
    start_days = sorted({*changed_days, *(add_days(day, -1) for day in changed_days)})
    covered_days = sorted({*start_days, *(add_days(day, 1) for day in start_days)})
    slide_totals = (
        warehouse.read(PLACEMENTS)
        .filter(F.col("dt").isin(covered_days))
        .groupBy(F.window("create_time", SLIDE)["start"].alias("slide"))
        .agg(*build_measures("order_cnt", "order_amount"))
    )
    window_totals = (
        slide_totals.groupBy(F.window("slide", WINDOW, SLIDE))
        .agg(*sum_measures("order_cnt", "order_amount"))
        .withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
        .withColumn("dt", format_day("window_start"))
    )
    warehouse.replace_days(
        SLIDING_SALES, window_totals.filter(F.col("dt").isin(start_days))
    )


def _restate_sessions(warehouse: Warehouse, users: DataFrame, since: str) -> None:
    """Recompute sessions for ``users`` from ``since`` onward. The previous day's rows summarize all earlier orders.

    Orders are pre-aggregated into buckets of length ``SESSION_GAP``, which cannot contain a session boundary.
    This limits the window function's input to a few dozen rows per day, even for the most active user.
    """
    buckets = (
        warehouse.read(USER_PLACEMENTS)
        .filter(F.col("dt") >= since)
        .groupBy("user_id", "dt", F.window("create_time", SESSION_GAP))
        .agg(
            F.min("create_time").alias("session_start"),
            F.max("create_time").alias("session_end"),
            *build_measures("order_cnt"),
        )
    )
    previous_day_sessions = filter_by_day(warehouse.read(SESSIONS), add_days(since, -1))
    user_window = Window.partitionBy("user_id").orderBy("session_end")
    exceeds_gap = F.col("session_start") > F.lag("session_end").over(
        user_window
    ) + F.expr(f"INTERVAL {SESSION_GAP}")
    running_window = Window.partitionBy("user_id", "session_no").orderBy("session_end")
    session_segments = (
        buckets.drop("window")
        .unionByName(previous_day_sessions.drop("continues"))
        .join(users, "user_id", "left_semi")
        .withColumn("after_pause", exceeds_gap)
        .withColumn("session_no", F.count_if("after_pause").over(user_window))
        .withColumns(
            {
                "session_start": F.min("session_start").over(running_window),
                "order_cnt": F.sum("order_cnt").over(running_window),
                "next_dt": F.lead("dt").over(running_window),
            }
        )
    )
    daily_sessions = session_segments.filter("NOT next_dt <=> dt")
    warehouse.upsert(
        SESSIONS, daily_sessions.withColumn("continues", F.col("next_dt").isNotNull())
    )
