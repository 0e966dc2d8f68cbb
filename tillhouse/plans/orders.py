"""Validate and deduplicate raw order rows.

The source resends an order on each day it changes, and rows may be late or duplicated. The
nightly load counts those *rows* by load date. Reports count *orders*: each once, in its
latest state, by creation date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.days import Span
from tillhouse.functions.clock import format_day, first_day
from tillhouse.functions.measures import is_paid
from tillhouse.functions.parsing import parse_time
from tillhouse.operators.latest import deduplicate_by_precedence
from tillhouse.operators.numbering import add_row_numbers
from tillhouse.schema import AWAITING_PAYMENT, CANCELLED

# An order's latest state is determined by update time, with load date as the tiebreaker.
RECENCY_COLUMNS = ("update_time", "dt")


def has_order_id() -> Column:
    return F.col("order_id").isNotNull()


def has_valid_amount() -> Column:
    return F.col("order_amount") > 0


def has_valid_status() -> Column:
    return F.col("order_status").between(AWAITING_PAYMENT, CANCELLED)


def filter_valid_orders(orders: DataFrame) -> DataFrame:
    """Keep rows with an order id, a positive amount and a valid status."""
    return orders.filter(has_order_id() & has_valid_amount() & has_valid_status())


def with_parsed_timestamps(orders: DataFrame) -> DataFrame:
    """Parse ``create_time`` and ``update_time``. Malformed values become null and no rows are dropped."""
    return orders.withColumns(
        {name: parse_time(F.col(name)) for name in ("create_time", "update_time")}
    )


def get_latest_states(orders: DataFrame) -> DataFrame:
    """Return the latest row per order, even if invalid. A late-arriving older state never replaces a newer one."""
    return deduplicate_by_precedence(
        with_parsed_timestamps(orders.filter(has_order_id())),
        ["order_id"],
        by=RECENCY_COLUMNS,
    )


def order_partition_date() -> Column:
    """Return the order's creation date, falling back to its load date if unknown."""
    return F.coalesce(format_day("create_time"), "dt")


def with_creation_date_partition(states: DataFrame) -> DataFrame:
    """Keep the load date as ``load_dt`` and set ``dt`` to ``order_partition_date``."""
    other_columns = (name for name in states.columns if name != "dt")
    return states.select(
        *other_columns, F.col("dt").alias("load_dt"), order_partition_date().alias("dt")
    )


def deduplicate_orders(orders: DataFrame) -> DataFrame:
    """Return the latest order states by creation date. Rows without an id cannot be deduplicated and are all kept."""
    return with_creation_date_partition(
        get_latest_states(orders).unionByName(
            with_parsed_timestamps(orders.filter(~has_order_id()))
        )
    )


def counted_orders(orders: DataFrame) -> DataFrame:
    """Return the orders included in reports: those with a valid latest state and a non-null ``order_day``."""
    valid_orders = filter_valid_orders(get_latest_states(orders)).withColumn(
        "order_day", F.col("create_time").cast("date")
    )
    return valid_orders.filter(F.col("order_day").isNotNull()).drop("dt")


def filter_paid_orders(orders: DataFrame) -> DataFrame:
    return counted_orders(orders).filter(is_paid())


def assign_order_keys(orders: DataFrame, load_range: Span) -> DataFrame:
    """Assign a gapless ``order_sk`` per order id. Ids first seen in the latest load are numbered after all others."""
    first_seen = (
        orders.filter(has_order_id())
        .groupBy("order_id")
        .agg(first_day("dt").alias("first_dt"))
    )
    is_new = F.col("first_dt") == F.lit(load_range.last)
    return add_row_numbers(first_seen, [is_new, "order_id"], "order_sk")
