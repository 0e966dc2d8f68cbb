"""Current and historical user locations, derived from raw user profile loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.days import run_date
from tillhouse.functions.clock import format_month
from tillhouse.operators.latest import deduplicate_daily_loads, build_precedence_key
from tillhouse.reports.customers import drop_null_user_ids


def compare_as_of_to_current(users: DataFrame, as_of_date: str) -> DataFrame:
    """Return the point-in-time profile of each user known on ``as_of_date``, alongside their current location."""
    precedence_key = build_precedence_key(users, ["user_id"], by=["dt"])
    user_versions = (
        drop_null_user_ids(users)
        .groupBy("user_id")
        .agg(
            F.max(F.when(F.col("dt") <= run_date(as_of_date), precedence_key)).alias(
                "past"
            ),
            F.max(precedence_key).alias("present"),
        )
    )
    return user_versions.filter(F.col("past").isNotNull()).select(
        *("user_id", "past.user_name", "past.gender", "past.city", "past.province"),
        F.col("present.city").alias("current_city"),
        F.col("present.province").alias("current_province"),
        F.expr(
            "NOT (past.city <=> present.city AND past.province <=> present.province)"
        ).alias("has_moved"),
    )


def compute_migration_flows(users: DataFrame) -> DataFrame:
    """Count user moves between provinces per month, ignoring records with a null or empty province."""
    locations = deduplicate_daily_loads(users, "user_id").filter(
        F.col("province") != ""
    )
    moves = locations.select(
        "user_id",
        format_month("dt").alias("move_month"),
        F.lag("province")
        .over(Window.partitionBy("user_id").orderBy("dt"))
        .alias("from_province"),
        F.col("province").alias("to_province"),
    ).filter("from_province <> to_province")
    return moves.groupBy("move_month", "from_province", "to_province").agg(
        F.count("*").alias("move_cnt"), F.count_distinct("user_id").alias("user_cnt")
    )
