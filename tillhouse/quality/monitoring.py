"""Order feed monitoring: late-arriving updates, duplicate submissions and daily metric anomalies."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.days import Span
from tillhouse.functions.clock import seconds_between
from tillhouse.functions.measures import build_measures, ratio
from tillhouse.operators.sequences import with_lag_and_lead
from tillhouse.plans.orders import counted_orders, has_order_id, with_parsed_timestamps
from tillhouse.schema import TOTAL_TYPE


def compute_delivery_lag(orders: DataFrame) -> DataFrame:
    """Compute the arrival lag of each day's order changes, which determines how far back loads must restate.

    ``complete_share`` is the cumulative share of the day's changes received within ``lag_days``.
    Redelivered changes are counted only on first arrival.
    """
    changes = (
        with_parsed_timestamps(orders.filter(has_order_id()))
        .groupBy("order_id", "update_time")
        .agg(F.min(F.col("dt").cast("date")).alias("arrival"))
    )
    update_day = F.col("update_time").cast("date")
    lag_counts = (
        changes.groupBy(
            update_day.alias("update_day"),
            F.datediff("arrival", update_day).alias("lag_days"),
        )
        .agg(F.count("update_time").alias("change_cnt"))
        .filter(F.col("change_cnt") > 0)
    )
    day_window = Window.partitionBy("update_day")
    sum_changes_over = F.sum("change_cnt").over
    return lag_counts.withColumn(
        "complete_share",
        ratio(
            sum_changes_over(day_window.orderBy("lag_days")),
            sum_changes_over(day_window),
        ),
    )


def find_duplicate_submissions(
    orders: DataFrame, within_seconds: int = 60
) -> DataFrame:
    """Find orders placed shortly after another with the same user, product and amount (likely double clicks)."""
    match_columns = ["user_id", "product_id", "order_amount"]
    candidates = (
        counted_orders(orders)
        .select(*match_columns, "create_time", "order_id")
        .dropna()
    )
    sequenced = with_lag_and_lead(
        candidates, match_columns, ["create_time", "order_id"]
    )
    return sequenced.select(
        "order_id",
        F.col("previous.order_id").alias("previous_order_id"),
        *match_columns,
        seconds_between(F.col("previous.create_time"), F.col("create_time")).alias(
            "gap_seconds"
        ),
    ).filter(F.col("gap_seconds") <= within_seconds)


def detect_anomalies(
    facts: DataFrame,
    span: Span,
    baseline_days: int = 14,
    lower_factor: float = 0.5,
    upper_factor: float = 1.5,
) -> DataFrame:
    """Compare each day's order count, gross value and active users with the median of the prior ``baseline_days``.

    The median is robust to the outliers this check is meant to detect, such as sale days and outages.
    """
    daily_metrics = facts.groupBy("dt").agg(
        *build_measures("order_cnt", "order_amount", "buyer_cnt")
    )
    metrics = {
        "order_cnt": "order_cnt",
        "order_amount": "order_amount",
        "dau": "buyer_cnt",
    }
    metric_columns = [
        F.coalesce(measure, F.lit(0)).cast(TOTAL_TYPE).alias(metric)
        for metric, measure in metrics.items()
    ]
    series = (
        span.calendar(facts.sparkSession)
        .join(daily_metrics, "dt", "left")
        .select("dt", *metric_columns)
    )

    baseline_window = (
        Window.partitionBy("metric").orderBy("dt").rowsBetween(-baseline_days, -1)
    )
    baseline_values = F.col("recent")
    value = F.col("metric_value")
    # Use decimals so floating-point error cannot trigger an alert for a value exactly on a threshold.
    middle_sum = (
        baseline_values[(baseline_days - 1) // 2] + baseline_values[baseline_days // 2]
    )
    median = F.when(F.size(baseline_values) == baseline_days, middle_sum / 2)
    lower_bound, upper_bound = (
        median * F.lit(Decimal(str(factor))) for factor in (lower_factor, upper_factor)
    )
    return (
        series.unpivot("dt", None, "metric", "metric_value")
        .withColumn("recent", F.sort_array(F.collect_list(value).over(baseline_window)))
        .select(
            *("dt", "metric", "metric_value"),
            median.cast("double").alias("baseline"),
            F.when(value > upper_bound, "high")
            .when(value < lower_bound, "low")
            .otherwise("none")
            .alias("alert"),
        )
    )
