"""Order payment, shipping and completion reports. ``raw_orders`` holds order rows before deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.days import Span
from tillhouse.functions.clock import seconds_between
from tillhouse.functions.measures import (
    is_paid,
    build_measures,
    coalesce_to_zero,
    ratio,
    sum_measures,
)
from tillhouse.operators.latest import build_precedence_key
from tillhouse.operators.sequences import with_lag_and_lead
from tillhouse.plans.orders import (
    RECENCY_COLUMNS,
    has_order_id,
    has_valid_amount,
    has_valid_status,
    with_parsed_timestamps,
)
from tillhouse.schema import AWAITING_PAYMENT, CANCELLED, COMPLETED, PAID, SHIPPED

OPEN_STATUSES = [AWAITING_PAYMENT, PAID, SHIPPED]
MILESTONES = {
    "paid_at": PAID,
    "shipped_at": SHIPPED,
    "completed_at": COMPLETED,
    "cancelled_at": CANCELLED,
}


def compute_order_funnel(orders: DataFrame) -> DataFrame:
    """Compute funnel counts and conversion rates per order date from each order's latest status."""
    status = F.col("order_status")
    stage_counts = orders.groupBy("order_day").agg(
        F.count("*").alias("placed_cnt"),
        F.count_if(is_paid()).alias("paid_cnt"),
        F.count_if(status.between(SHIPPED, COMPLETED)).alias("shipped_cnt"),
        F.count_if(status == COMPLETED).alias("completed_cnt"),
        F.count_if(status == CANCELLED).alias("cancelled_cnt"),
    )
    return stage_counts.withColumns(
        {
            "pay_rate": ratio("paid_cnt", "placed_cnt"),
            "ship_rate": ratio("shipped_cnt", "paid_cnt"),
            "complete_rate": ratio("completed_cnt", "shipped_cnt"),
        }
    )


def build_order_lifecycle(raw_orders: DataFrame) -> DataFrame:
    """Return when each order was created and first reached each status, or null if that status was never loaded."""
    milestone_columns = (
        F.min(F.when(F.col("order_status") == status, F.col("update_time"))).alias(name)
        for name, status in MILESTONES.items()
    )
    lifecycle = (
        _clean_status_rows(raw_orders)
        .groupBy("order_id")
        .agg(F.min("create_time").alias("created_at"), *milestone_columns)
    )
    return lifecycle.withColumns(
        {
            "seconds_to_pay": seconds_between(F.col("created_at"), F.col("paid_at")),
            "seconds_to_complete": seconds_between(
                F.col("created_at"), F.col("completed_at")
            ),
        }
    )


def build_status_periods(raw_orders: DataFrame) -> DataFrame:
    """Build each order's SCD Type 2 status history. Returning to an earlier status starts a new period."""
    is_status_change = ~F.col("order_status").eqNullSafe(F.col("previous.order_status"))
    period_starts = _sequence_statuses(
        _sequence_statuses(_clean_status_rows(raw_orders)).filter(is_status_change)
    )
    return period_starts.select(
        "order_id",
        F.col("position").cast("int").alias("period_no"),
        "order_status",
        F.col("update_time").alias("valid_from"),
        F.col("following.update_time").alias("valid_to"),
        F.col("following").isNull().cast("tinyint").alias("is_current"),
    )


def compute_status_transitions(raw_orders: DataFrame) -> DataFrame:
    """Compute the frequency and duration of each order status transition."""
    status_events = _sequence_statuses(_clean_status_rows(raw_orders))
    transitions = status_events.select(
        "order_id",
        F.col("previous.order_status").alias("from_status"),
        F.col("order_status").alias("to_status"),
        seconds_between(F.col("previous.update_time"), F.col("update_time")).alias(
            "seconds"
        ),
    ).filter("from_status <> to_status")
    return transitions.groupBy("from_status", "to_status").agg(
        F.count("*").alias("transition_cnt"),
        F.count_distinct("order_id").alias("order_cnt"),
        F.avg("seconds").alias("avg_seconds"),
        F.max("seconds").alias("max_seconds"),
        (F.col("to_status") < F.col("from_status")).alias("is_backward"),
    )


def compute_backlog(raw_orders: DataFrame, date_range: Span) -> DataFrame:
    """Compute open orders per status for each date in ``date_range``, using only data loaded by that date.

    Orders are pre-aggregated by interval start and end date to avoid exploding each order into one
    row per open day. Only the aggregates, whose count is bounded by the date range, are exploded.
    """
    interval_totals = (
        _build_known_state_intervals(raw_orders, date_range)
        .filter(has_valid_amount() & F.col("order_status").isin(OPEN_STATUSES))
        .groupBy("order_status", "since", "until")
        .agg(
            *build_measures("order_cnt", "order_amount"),
            F.min("create_time").alias("oldest"),
        )
    )
    # Split intervals with the same start into disjoint segments between consecutive end dates. A running
    # total in descending end date order gives the orders that are open throughout each segment.
    end_desc_window = Window.partitionBy("order_status", "since").orderBy(
        F.desc("until")
    )
    segments = interval_totals.select(
        "order_status",
        F.coalesce(F.lead("until").over(end_desc_window), "since").alias("since"),
        "until",
        *(
            F.sum(name).over(end_desc_window).alias(name)
            for name in ("order_cnt", "order_amount")
        ),
        F.min("oldest").over(end_desc_window).alias("oldest"),
    )
    open_orders = (
        segments.withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.datediff("until", "since") - 1))
        )
        .groupBy(F.date_add("since", "offset").alias("snapshot_day"), "order_status")
        .agg(
            *sum_measures("order_cnt", "order_amount"),
            F.min("oldest").alias("oldest_create_time"),
        )
    )
    statuses = F.explode(F.lit(OPEN_STATUSES).cast("array<tinyint>"))
    date_status_spine = date_range.dates(
        raw_orders.sparkSession, "snapshot_day"
    ).withColumn("order_status", statuses)
    return date_status_spine.join(
        open_orders, date_status_spine.columns, "left"
    ).select(
        *date_status_spine.columns,
        *coalesce_to_zero("order_cnt", "order_amount"),
        "oldest_create_time",
    )


def _build_known_state_intervals(raw_orders: DataFrame, date_range: Span) -> DataFrame:
    """Return each order's latest state as of each load (``since``), valid until its next (``until``, exclusive)."""
    parsed_orders = with_parsed_timestamps(raw_orders.filter(has_order_id()))
    precedence_key = build_precedence_key(parsed_orders, ["order_id"], RECENCY_COLUMNS)
    latest_per_load = (
        parsed_orders.select(
            "order_id",
            F.col("dt").cast("date").alias("since"),
            precedence_key.alias("state"),
        )
        .groupBy("order_id", "since")
        .agg(F.max("state").alias("state"))
    )
    order_window = Window.partitionBy("order_id").orderBy("since")
    return latest_per_load.select(
        F.max("state")
        .over(order_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("state"),
        "since",
        F.coalesce(
            F.lead("since").over(order_window), F.date_add(date_range.last_date, 1)
        ).alias("until"),
    ).select("state.*", "since", "until")


def _clean_status_rows(raw_orders: DataFrame) -> DataFrame:
    return with_parsed_timestamps(
        raw_orders.filter(has_order_id() & has_valid_status())
    )


def _sequence_statuses(status_events: DataFrame) -> DataFrame:
    """Sequence each order's statuses by time. Duplicates are adjacent and harmless, so need no deduplication."""
    sort_columns = ["update_time", "order_status"]
    return with_lag_and_lead(
        status_events.select("order_id", *sort_columns).dropna(),
        ["order_id"],
        sort_columns,
    )
