"""Seven-day forecast of daily order counts per category.

The forecast is the product of three factors, each estimated from the full history with exponential time decay:

* the shop's baseline volume for that weekday, a weighted median that is robust to promotions and outages
* the recent level relative to the baseline, extrapolated by half of its growth
* the category's share of the shop's orders
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import coalesce_to_zero
from tillhouse.reports.sales import with_current_attributes
from tillhouse.scratch import materialize

WEEK = 7

# Half-lives in days.
_RECENT, _MEDIUM, _LONG = 3, 10, 28
# Weekly growth far beyond this rate is treated as a one-off event rather than a trend, and is damped.
_TYPICAL_GROWTH = 0.05
# Recent order count at which a category's recent and medium-term shares get equal weight.
_CREDIBLE_ORDERS = 1500


def forecast_category_orders(
    orders: DataFrame, products: DataFrame, cutoff: Column
) -> DataFrame:
    """Return forecast and actual order counts for the seven days from ``cutoff``, per category with earlier orders."""
    counts = materialize(
        with_current_attributes(
            orders.groupBy("product_id", "order_day").count(),
            products,
            "product_id",
            "category_id",
        )
        .dropna(subset="category_id")
        .groupBy("category_id", F.datediff(cutoff, "order_day").alias("age"))
        .agg(F.sum("count").alias("actual_cnt"))
    )
    history = counts.filter("age > 0")
    recent_cnt, medium_cnt = (
        F.sum(F.col("actual_cnt") * _decay_weight(half_life))
        for half_life in (_RECENT, _MEDIUM)
    )
    recent_total, medium_total = history.agg(recent_cnt, medium_cnt).first()

    recent_weight = recent_cnt / (recent_cnt + _CREDIBLE_ORDERS)
    share = recent_weight * recent_cnt / (recent_total or 1.0) + (
        1 - recent_weight
    ) * medium_cnt / (medium_total or 1.0)
    shares = history.groupBy("category_id").agg(share.alias("share"))
    forecast = shares.select(
        "*",
        F.posexplode(F.lit(_forecast_total_orders(history))).alias("ahead", "shop_cnt"),
    )
    return (
        forecast.withColumn("age", -F.col("ahead"))
        .join(counts, ["category_id", "age"], "left")
        .select(
            "category_id",
            F.date_add(cutoff, "ahead").alias("order_day"),
            *coalesce_to_zero("actual_cnt"),
            (F.col("share") * F.col("shop_cnt")).alias("forecast_cnt"),
        )
    )


def _forecast_total_orders(history: DataFrame) -> list[float]:
    """Forecast total orders for each of the next seven days. Days without orders are treated as missing, not zero."""
    daily = (
        history.groupBy("age")
        .agg(F.sum("actual_cnt").alias("order_cnt"))
        .withColumn("weekday", F.col("age") % WEEK)
    )
    baselines = daily.groupBy("weekday").agg(
        _weighted_median(F.col("order_cnt"), _LONG).alias("typical")
    )
    ratio_to_baseline = F.col("order_cnt") / F.col("typical")
    levels = (
        _weighted_median(ratio_to_baseline, half_life)
        for half_life in (_RECENT, _MEDIUM)
    )
    level, medium_level, fallback = (
        daily.join(baselines, "weekday").agg(*levels, F.median("typical")).first()
    )
    if level is None:
        return [0.0] * WEEK
    growth = _TYPICAL_GROWTH * math.tanh((level / medium_level - 1) / _TYPICAL_GROWTH)
    baseline_by_weekday = dict(baselines.collect())
    return [
        baseline_by_weekday.get(-offset % WEEK, fallback) * level * (1 + growth / 2)
        for offset in range(WEEK)
    ]


def _decay_weight(half_life: int) -> Column:
    return F.pow(0.5, F.col("age") / half_life)


def _weighted_median(value: Column, half_life: int) -> Column:
    return F.percentile(value, 0.5, F.ceil(1e9 * _decay_weight(half_life)) + 1)
