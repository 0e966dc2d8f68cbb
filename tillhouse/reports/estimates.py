"""Approximate metrics from mergeable sketches, where exact results would need a rescan or a large shuffle.

``raw_orders`` holds order rows as loaded, before deduplication.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.days import Span
from tillhouse.functions.clock import format_month
from tillhouse.functions.measures import build_measures
from tillhouse.plans.orders import filter_valid_orders
from tillhouse.reports.trends import ACTIVITY_PERIODS, explode_trailing_window
from tillhouse.schema import Field, Table

# HyperLogLog with 2^14 registers: a standard error of 0.8% in at most 16 KB.
_HLL_LG_CONFIG_K = 14

USER_SKETCHES = Table(
    "dws_active_user_sketch",
    "One HyperLogLog sketch of the ordering users per load date",
    (Field("users", "binary", "Sketch for hll_union_agg and hll_sketch_estimate"),),
)


def build_user_sketches(raw_orders: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of user IDs per load date for ``USER_SKETCHES``."""
    return (
        filter_valid_orders(raw_orders)
        .groupBy("dt")
        .agg(F.hll_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("users"))
    )


def estimate_active_users(sketches: DataFrame, date_range: Span) -> DataFrame:
    """Estimate DAU, WAU and MAU for each date in ``date_range`` using only ``build_user_sketches`` output."""
    estimates = (
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(F.col("age") < window_days, F.col("users")), True)
        ).alias(name)
        for name, window_days in ACTIVITY_PERIODS.items()
    )
    daily_sketches = sketches.select(F.col("dt").cast("date").alias("day"), "users")
    windowed_sketches = explode_trailing_window(
        daily_sketches, "day", max(ACTIVITY_PERIODS.values()), date_range
    )
    return windowed_sketches.groupBy(F.col("day").cast("string").alias("dt")).agg(
        *estimates
    )


def estimate_product_buyers(raw_orders: DataFrame) -> DataFrame:
    """Count rows and estimate distinct buyers per product and load month, with an overall total labelled ``all``."""
    monthly_sketches = (
        filter_valid_orders(raw_orders)
        .dropna(subset=["user_id", "product_id"])
        .groupBy("product_id", format_month("dt").alias("load_month"))
        .agg(
            F.count("*").alias("row_cnt"),
            F.hll_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("buyers"),
        )
    )
    return (
        monthly_sketches.withColumn(
            "load_month", F.explode(F.array("load_month", F.lit("all")))
        )
        .groupBy("product_id", "load_month")
        .agg(
            F.sum("row_cnt").alias("row_cnt"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyer_cnt"),
        )
    )


def estimate_amount_quantiles(
    orders: DataFrame,
    percentiles: tuple[int, ...] = (50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate daily order amount percentiles with a relative rank error of at most ``rank_error``."""
    quantiles = F.percentile_approx(
        "order_amount", [pct / 100 for pct in percentiles], math.ceil(1 / rank_error)
    )
    daily_quantiles = orders.groupBy("order_day").agg(
        *build_measures("order_cnt"), quantiles.alias("amounts")
    )
    percentile_columns = (
        F.col("amounts")[index].alias(f"p{pct}")
        for index, pct in enumerate(percentiles)
    )
    return daily_quantiles.select("order_day", "order_cnt", *percentile_columns)


def estimate_frequent_products(
    raw_orders: DataFrame, min_share: float = 0.01, tolerance: float = 0.002
) -> DataFrame:
    """Find all products with at least ``min_share`` of a load month's rows, and none below ``min_share - tolerance``.

    A frequent-items sketch tracks a fixed number of products regardless of catalogue size. With m
    counters, the count error is at most 3.5/m of the rows; m is sized to keep this within half the tolerance.
    """
    num_counters = math.ceil(7 / tolerance)
    num_candidates = math.ceil(1 / (min_share - tolerance))
    top_k = F.expr(f"approx_top_k(product_id, {num_candidates}, {num_counters})")
    monthly_top_k = (
        raw_orders.filter(F.col("product_id").isNotNull())
        .groupBy(format_month("dt").alias("load_month"))
        .agg(top_k.alias("top"), F.count("*").alias("total_cnt"))
    )
    return monthly_top_k.select(
        "load_month", F.inline("top").alias("product_id", "row_cnt"), "total_cnt"
    ).filter(F.col("row_cnt") >= F.col("total_cnt") * (min_share - tolerance / 2))
