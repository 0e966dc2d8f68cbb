"""Business measures, defined once to keep them consistent across all layers and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schema import (
    AMOUNT_TYPE,
    CANCELLED,
    COMPLETED,
    PAID,
    RATE_TYPE,
    TOTAL_TYPE,
)

ADDITIVE_MEASURES = ("order_cnt", "order_amount", "pay_cnt", "pay_amount", "cancel_cnt")


def is_paid() -> Column:
    """Return a predicate matching paid orders, including shipped and completed ones."""
    return F.col("order_status").between(PAID, COMPLETED)


def build_measures(*names: str) -> list[Column]:
    """Build the named aggregates over order rows. Order and buyer counts include unpaid and cancelled orders."""
    definitions = {
        "order_cnt": lambda: F.count("*"),
        "order_amount": lambda: F.sum("order_amount").cast(TOTAL_TYPE),
        "pay_cnt": lambda: F.count_if(is_paid()),
        "pay_amount": lambda: F.sum(
            F.when(is_paid(), F.col("order_amount")).otherwise(0)
        ).cast(TOTAL_TYPE),
        "cancel_cnt": lambda: F.count_if(F.col("order_status") == CANCELLED),
        "buyer_cnt": lambda: F.count_distinct("user_id"),
    }
    return [definitions[name]().alias(name) for name in names]


def sum_measures(*names: str) -> list[Column]:
    """Build sums that roll up pre-aggregated counts and amounts to a coarser grain."""
    return [F.sum(name).cast(_get_measure_type(name)).alias(name) for name in names]


def coalesce_to_zero(*names: str) -> list[Column]:
    """Replace null counts and amounts, as produced by an outer join or an empty sum, with 0."""
    return [
        F.coalesce(name, F.lit(0)).cast(_get_measure_type(name)).alias(name)
        for name in names
    ]


def ratio(
    numerator: Column | str, denominator: Column | str, data_type: str = RATE_TYPE
) -> Column:
    """Divide using decimal arithmetic, rounding half up to ``data_type``. Return null if the denominator is 0."""
    dividend, divisor = (
        F.col(term) if isinstance(term, str) else term
        for term in (numerator, denominator)
    )
    return F.try_divide(dividend.cast(TOTAL_TYPE), divisor.cast(TOTAL_TYPE)).cast(
        data_type
    )


def build_kpi_columns() -> list[Column]:
    """Build the trailing total and rate columns of every KPI table from ``ADDITIVE_MEASURES``."""
    return [
        *(F.col(name) for name in ADDITIVE_MEASURES if name != "cancel_cnt"),
        ratio("pay_cnt", "order_cnt").alias("pay_rate"),
        ratio("order_amount", "order_cnt", AMOUNT_TYPE).alias("avg_order_amount"),
        ratio("cancel_cnt", "order_cnt").alias("cancel_rate"),
    ]


def _get_measure_type(measure: str) -> str:
    return TOTAL_TYPE if "amount" in measure else "bigint"
