"""Predict which buyers will order again soon and which are likely to churn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.models.logistic import fit_probability
from tillhouse.scratch import materialize

# Aggregates over a user's order days. The age column is null on and after the prediction date.
_FEATURES = {
    "log_recency": "ln(min(age))",
    "log_buying_days": "ln(count(age))",
    "log_tenure": "ln(365 * tanh(max(age) / 365))",
    "weekly_pace": "ln(1 + sum(pow(0.5, age / 7)))",
    "monthly_pace": "ln(1 + sum(pow(0.5, age / 28)))",
}


def predict_repurchases(
    orders: DataFrame, cutoff: Column, horizon: int = 14
) -> DataFrame:
    """Predict the probability of an order in the ``horizon`` days from ``cutoff`` for each user who bought before it.

    The model is trained on features as of ``horizon`` days earlier, so that all labels are fully
    observed by the cutoff.
    """
    order_days = materialize(orders.select("user_id", "order_day").dropna().distinct())
    training_df = materialize(
        _build_user_features(order_days, F.date_sub(cutoff, horizon), horizon)
    )
    probability = fit_probability(training_df, list(_FEATURES), "ordered_again")
    scoring_df = _build_user_features(order_days, cutoff, horizon)
    return scoring_df.select(
        "user_id", "recency_days", "ordered_again", probability.alias("repurchase_prob")
    )


def _build_user_features(
    order_days: DataFrame, cutoff: Column, horizon: int
) -> DataFrame:
    """Build point-in-time features and the ``ordered_again`` label for users who ordered before ``cutoff``."""
    day_offset = F.datediff("order_day", cutoff)
    return (
        order_days.withColumn("age", F.when(day_offset < 0, -day_offset))
        .groupBy("user_id")
        .agg(
            F.min("age").alias("recency_days"),
            F.bool_or(day_offset.between(0, horizon - 1)).alias("ordered_again"),
            *(F.expr(sql).alias(name) for name, sql in _FEATURES.items()),
        )
        .filter(F.col("recency_days").isNotNull())
    )
