"""KPI trends over rolling windows and calendar periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.days import Span
from tillhouse.functions.measures import (
    ADDITIVE_MEASURES,
    build_kpi_columns,
    coalesce_to_zero,
    ratio,
    sum_measures,
)
from tillhouse.reports.customers import aggregate_purchase_days
from tillhouse.schema import TOTAL_TYPE

# Trailing window length, in days, for each active user metric.
ACTIVITY_PERIODS = {"dau": 1, "wau": 7, "mau": 30}

_MAX_DAYS_IN_MONTH = 31


def explode_trailing_window(
    daily_df: DataFrame, date_column: str, window_days: int, date_range: Span
) -> DataFrame:
    """Join each date in ``date_range`` to the ``daily_df`` rows in the ``window_days`` days ending on that date.

    ``date_column`` is replaced by the window end date, and ``age`` is the number of days from the row's
    original date to that date. A date with an empty window yields a single row padded with nulls.
    """
    exploded_df = daily_df.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
    )
    return date_range.dates(daily_df.sparkSession, date_column).join(
        exploded_df.withColumn(date_column, F.date_add(date_column, "age")),
        date_column,
        "left",
    )


def compute_gmv_trends(orders: DataFrame, date_range: Span) -> DataFrame:
    """Compute daily GMV, day-over-day and week-over-week growth, 7-day moving average and month-to-date total."""

    def sum_amount_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("amount")).otherwise(0)).cast(TOTAL_TYPE)

    def compute_growth_rate(lag_days: int) -> Column:
        return (
            F.try_divide(
                sum_amount_if(age == 0).cast("double"),
                sum_amount_if(age == lag_days).cast("double"),
            )
            - 1
        )

    age = F.col("age")
    daily_gmv = orders.groupBy("order_day").agg(F.sum("order_amount").alias("amount"))
    return (
        explode_trailing_window(daily_gmv, "order_day", _MAX_DAYS_IN_MONTH, date_range)
        .groupBy("order_day")
        .agg(
            sum_amount_if(age == 0).alias("order_amount"),
            compute_growth_rate(1).alias("day_growth"),
            compute_growth_rate(7).alias("week_growth"),
            ratio(sum_amount_if(age < 7), F.lit(7), TOTAL_TYPE).alias("avg_7d"),
            sum_amount_if(age < F.dayofmonth("order_day")).alias("month_to_date"),
        )
    )


def compute_kpis_by_period(
    orders: DataFrame, grains: tuple[str, ...] = ("week", "month")
) -> DataFrame:
    """Recompute KPIs per calendar period, since distinct user counts and rates are not additive across days."""
    periods = (
        F.struct(
            F.lit(grain).alias("grain"),
            F.trunc("order_day", grain).alias("period_start"),
        )
        for grain in grains
    )
    is_new_user = F.col("user_id").isNotNull() & (
        F.col("order_day") == F.col("first_day")
    )
    return (
        aggregate_purchase_days(orders)
        .select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            F.count_distinct("user_id").alias("active_user_cnt"),
            F.count_if(is_new_user).alias("new_user_cnt"),
            *sum_measures(*ADDITIVE_MEASURES),
        )
        .select(
            "grain",
            "period_start",
            "active_user_cnt",
            "new_user_cnt",
            *build_kpi_columns(),
        )
    )


def compute_rolling_active_users(orders: DataFrame, date_range: Span) -> DataFrame:
    """Compute exact daily, weekly and monthly active buyer counts for each date in ``date_range``.

    On each date, a user is counted only through their most recent order day, so each order day is valid
    until that user's next one. This allows pre-aggregating by order day and gap before exploding into
    trailing windows, which avoids replicating each user's rows 30 times.
    """
    max_window_days = max(ACTIVITY_PERIODS.values())
    next_order_day = F.lead("order_day").over(
        Window.partitionBy("user_id").orderBy("order_day")
    )
    gap_counts = (
        orders.select("user_id", "order_day")
        .dropna()
        .distinct()
        .select(
            "order_day",
            F.least(
                F.datediff(next_order_day, "order_day"), F.lit(max_window_days)
            ).alias("gap"),
        )
        .groupBy("order_day", "gap")
        .count()
    )
    activity_measures = (
        F.sum(
            F.when(F.col("age") < F.least("gap", F.lit(window_days)), F.col("count"))
        ).alias(name)
        for name, window_days in ACTIVITY_PERIODS.items()
    )
    active_counts = (
        explode_trailing_window(gap_counts, "order_day", max_window_days, date_range)
        .groupBy("order_day")
        .agg(*activity_measures)
    )
    return active_counts.select(
        "order_day", *coalesce_to_zero(*ACTIVITY_PERIODS)
    ).withColumn("stickiness", ratio("dau", "mau"))
