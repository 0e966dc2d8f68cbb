"""Order cancellation prediction from features available when the order is placed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.models.logistic import fit_probability
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.latest import get_latest_records
from tillhouse.schema import CANCELLED, COMPLETED
from tillhouse.scratch import materialize

_FEATURES = {
    "log_amount": "ln(order_amount)",
    "log_quantity": "coalesce(ln(try_divide(double(order_amount), double(price))), 0)",
    "is_night": "int(hour(create_time) < 6)",
    "is_anonymous": "int(gender IS NULL OR gender NOT IN (1, 2))",
    # Smooth each user's history with a prior of one cancellation in ten orders.
    "user_log_odds": "ln((coalesce(lost, 0) + 1) / (coalesce(finished - lost, 0) + 9))",
}


def predict_cancellations(
    orders: DataFrame, users: DataFrame, products: DataFrame, cutoff: Column
) -> DataFrame:
    """Score the counted ``orders`` on or after ``cutoff``, training on earlier completed or cancelled ones."""
    status = F.col("order_status")
    cancelled = F.when(status.isin(COMPLETED, CANCELLED), status == CANCELLED)
    is_training = (F.col("order_day") < cutoff) & F.col("cancelled").isNotNull()
    orders = materialize(
        orders.withColumn("cancelled", cancelled).drop("order_status", "update_time")
    )

    genders = get_latest_records(users, "user_id").select("user_id", "gender")
    prices = get_latest_records(products, "product_id").select("product_id", "price")
    enriched = lookup_join(
        orders,
        _build_user_history(orders, is_training),
        ["user_id", "order_day"],
        "left",
    )
    enriched = lookup_join(
        lookup_join(enriched, genders, "user_id", "left"), prices, "product_id", "left"
    )
    feature_exprs = (f"{sql} AS {name}" for name, sql in _FEATURES.items())
    features = materialize(
        enriched.selectExpr("order_id", "order_day", "cancelled", *feature_exprs)
    )

    probability = fit_probability(
        features.filter(is_training), list(_FEATURES), "cancelled"
    )
    new_orders = features.filter(F.col("order_day") >= cutoff)
    return new_orders.select("order_id", "cancelled", probability.alias("cancel_prob"))


def _build_user_history(orders: DataFrame, is_training: Column) -> DataFrame:
    """Count prior training orders and cancellations per user and day, excluding that day to avoid target leakage."""
    daily_counts = orders.groupBy("user_id", "order_day").agg(
        F.count_if(is_training).alias("finished"),
        F.count_if(is_training & F.col("cancelled")).alias("lost"),
    )
    prior_days = (
        Window.partitionBy("user_id")
        .orderBy("order_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return daily_counts.withColumns(
        {name: F.sum(name).over(prior_days) for name in ("finished", "lost")}
    )
