"""Customer lifecycle and purchase behaviour reports.

Orders are pre-aggregated to one row per user and day. This bounds each user's window partition by
the number of calendar days, even under heavy skew, such as a reseller with a third of all orders.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import (
    ADDITIVE_MEASURES,
    build_measures,
    ratio,
    sum_measures,
)
from tillhouse.functions.parsing import parse_time
from tillhouse.operators.numbering import compute_exact_quantiles
from tillhouse.schema import TOTAL_TYPE
from tillhouse.scratch import materialize
from tillhouse.session import run_in_parallel


def aggregate_purchase_days(orders: DataFrame) -> DataFrame:
    """Aggregate ``ADDITIVE_MEASURES`` by user and ``order_day``, adding the first order date as ``first_day``."""
    user_days = orders.groupBy("user_id", "order_day").agg(
        *build_measures(*ADDITIVE_MEASURES)
    )
    return user_days.withColumn(
        "first_day", F.min("order_day").over(Window.partitionBy("user_id"))
    )


def drop_null_user_ids(df: DataFrame) -> DataFrame:
    return df.filter(F.col("user_id").isNotNull())


def compute_lifetime_summary(orders: DataFrame) -> DataFrame:
    """Compute each buyer's lifetime totals, active day count, and first and last order times."""
    return (
        drop_null_user_ids(orders)
        .groupBy("user_id")
        .agg(
            *build_measures(*ADDITIVE_MEASURES),
            F.count_distinct("order_day").alias("active_day_cnt"),
            F.min("create_time").cast("string").alias("first_order_time"),
            F.max("create_time").cast("string").alias("last_order_time"),
        )
    )


def compute_new_vs_returning_sales(orders: DataFrame) -> DataFrame:
    """Split daily sales by new and returning buyers. A buyer is new only on their first order date."""
    user_type = F.when(F.col("order_day") == F.col("first_day"), "new").otherwise(
        "returning"
    )
    return (
        aggregate_purchase_days(drop_null_user_ids(orders))
        .groupBy("order_day", user_type.alias("user_type"))
        .agg(
            *sum_measures("order_cnt", "order_amount", "pay_amount"),
            F.count("*").alias("buyer_cnt"),
        )
    )


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute weekly retention and cumulative paid amount for cohorts defined by first order week."""
    cohort_week = F.trunc("first_day", "week")
    week_no = (F.datediff("order_day", cohort_week) / 7).cast("int")
    weekly_activity = (
        aggregate_purchase_days(drop_null_user_ids(orders))
        .groupBy(cohort_week.alias("cohort_week"), week_no.alias("week_no"))
        .agg(
            F.count_distinct("user_id").alias("active_user_cnt"),
            *sum_measures("pay_amount"),
        )
    )
    cohort_window = Window.partitionBy("cohort_week").orderBy("week_no")
    cohort_size = F.first("active_user_cnt").over(cohort_window)
    return weekly_activity.select(
        "cohort_week",
        "week_no",
        cohort_size.alias("cohort_size"),
        "active_user_cnt",
        ratio("active_user_cnt", cohort_size).alias("retention_rate"),
        F.sum("pay_amount")
        .over(cohort_window)
        .cast(TOTAL_TYPE)
        .alias("cumulative_pay_amount"),
    )


def spending_profiles(paid_orders: DataFrame, as_of_date: str | None) -> DataFrame:
    """Return each paying user's recency relative to ``as_of_date``, paid order count and total spend."""
    recency = F.datediff(F.lit(as_of_date).cast("date"), F.max("order_day"))
    return (
        drop_null_user_ids(paid_orders)
        .groupBy("user_id")
        .agg(recency.alias("recency_days"), *build_measures("pay_cnt", "pay_amount"))
    )


def compute_rfm_scores(profiles: DataFrame, max_score: int = 5) -> DataFrame:
    """Score ``spending_profiles`` from 1 to ``max_score`` by the fraction of users who rank strictly lower.

    Scoring needs only a few exact quantile thresholds, which avoids a global sort of users.
    """
    profiles = materialize(profiles)
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("pay_cnt"),
        "m_score": F.col("pay_amount"),
    }

    def build_score(metric: Column) -> Column:
        return sum(
            (
                (metric > cutoff).cast("int")
                for cutoff in compute_exact_quantiles(profiles, metric, max_score)
            ),
            F.lit(1),
        )

    scores = run_in_parallel(
        profiles.sparkSession,
        (partial(build_score, metric) for metric in metrics.values()),
    )
    return profiles.withColumns(dict(zip(metrics, scores)))


def compute_repurchase_intervals(paid_orders: DataFrame) -> DataFrame:
    """Compute the repeat rate and days to the next purchase after users' nth purchase day."""
    user_window = Window.partitionBy("user_id").orderBy("order_day")
    purchases = (
        drop_null_user_ids(paid_orders)
        .select("user_id", "order_day")
        .distinct()
        .select(
            F.row_number().over(user_window).alias("purchase_no"),
            F.datediff(F.lead("order_day").over(user_window), "order_day").alias("gap"),
        )
    )
    # The exact median stores one count per distinct gap, so memory does not scale with the user count.
    return purchases.groupBy("purchase_no").agg(
        F.count("*").alias("user_cnt"),
        F.count("gap").alias("repeat_user_cnt"),
        ratio(F.count("gap"), F.count("*")).alias("repeat_rate"),
        F.avg("gap").alias("avg_gap_days"),
        F.median("gap").alias("median_gap_days"),
    )


def find_order_streaks(orders: DataFrame, min_days: int = 3) -> DataFrame:
    """Find each user's streaks of at least ``min_days`` consecutive order days."""
    user_days = (
        drop_null_user_ids(orders)
        .groupBy("user_id", "order_day")
        .agg(*build_measures("order_cnt", "order_amount"))
    )
    # Gaps and islands: date minus row number is constant within a streak, so it serves as the group key.
    streak_key = F.date_sub(
        "order_day",
        F.row_number().over(Window.partitionBy("user_id").orderBy("order_day")),
    )
    return (
        user_days.withColumn("run", streak_key)
        .groupBy("user_id", "run")
        .agg(
            F.min("order_day").alias("start_day"),
            F.max("order_day").alias("end_day"),
            F.count("*").cast("int").alias("day_cnt"),
            *sum_measures("order_cnt", "order_amount"),
        )
        .filter(F.col("day_cnt") >= min_days)
        .drop("run")
    )


def compute_registration_conversion(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Count users per registration date who order the same day, within a week, or at any time after signing up."""
    register_day = F.min(parse_time(F.col("register_time"))).cast("date")
    signups = users.groupBy("user_id").agg(register_day.alias("register_day")).dropna()
    days_since_signup = F.datediff("order_day", "register_day")
    conversion_delays = (
        signups.join(
            orders.select("user_id", "order_day").distinct(), "user_id", "left"
        )
        .groupBy("user_id", "register_day")
        .agg(F.min(F.when(days_since_signup >= 0, days_since_signup)).alias("wait"))
    )
    return conversion_delays.groupBy("register_day").agg(
        F.count("*").alias("user_cnt"),
        F.count_if(F.col("wait") == 0).alias("same_day_cnt"),
        F.count_if(F.col("wait") < 7).alias("within_7d_cnt"),
        F.count("wait").alias("ever_cnt"),
        ratio(F.count("wait"), F.count("*")).alias("conversion_rate"),
    )
