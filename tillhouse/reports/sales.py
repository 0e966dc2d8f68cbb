"""Sales reports by region, category and brand."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.days import Span
from tillhouse.functions.clock import format_month
from tillhouse.functions.measures import build_measures, ratio, sum_measures
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.latest import deduplicate_daily_loads, get_latest_records
from tillhouse.operators.versions import (
    backdate_initial_versions,
    lookup_as_of,
    build_version_periods,
)
from tillhouse.plans.dimensions import with_category_labels

_TOTAL_COLUMNS = ("order_cnt", "order_amount", "pay_amount")


def with_current_attributes(
    df: DataFrame, dimension_loads: DataFrame, join_key: str, *columns: str
) -> DataFrame:
    """Add ``columns`` from the latest dimension record for each ``join_key``. Unmatched rows are dropped."""
    return lookup_join(
        df,
        get_latest_records(dimension_loads, join_key).select(join_key, *columns),
        join_key,
    )


def aggregate_by_region(
    orders: DataFrame, users: DataFrame, user_load_range: Span
) -> DataFrame:
    """Roll up sales by city, province and grand total, using the buyer's location as of the order date."""
    user_versions = backdate_initial_versions(
        build_version_periods(deduplicate_daily_loads(users, "user_id"), "user_id"),
        user_load_range.first,
    )
    orders_with_dt = orders.withColumn("dt", F.col("order_day").cast("string"))
    orders_with_region = lookup_as_of(
        orders_with_dt, user_versions, "user_id", "province", "city"
    )
    user_totals = orders_with_region.groupBy("province", "city", "user_id").agg(
        *build_measures(*_TOTAL_COLUMNS)
    )
    grain = (
        F.when(F.grouping("city") == 0, "city")
        .when(F.grouping("province") == 0, "province")
        .otherwise("total")
    )
    return (
        user_totals.rollup("province", "city")
        .agg(
            grain.alias("grain"),
            *sum_measures(*_TOTAL_COLUMNS),
            *build_measures("buyer_cnt"),
        )
        .select("grain", "province", "city", *_TOTAL_COLUMNS, "buyer_cnt")
    )


def aggregate_by_category(
    orders: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Aggregate monthly sales by current product category, with labels from a single load of ``categories``."""
    totals = (
        with_current_attributes(orders, products, "product_id", "category_id")
        .groupBy(format_month("order_day").alias("order_month"), "category_id")
        .agg(*build_measures(*_TOTAL_COLUMNS, "buyer_cnt"))
    )
    dimension_columns = ("order_month", "category_id", "category_name", "parent_name")
    return with_category_labels(totals, categories).select(
        *dimension_columns, *_TOTAL_COLUMNS, "buyer_cnt"
    )


def aggregate_by_province_and_department(enriched_orders: DataFrame) -> DataFrame:
    """Aggregate monthly sales from the output of ``plans.facts.star_join``. A department is a parent category.

    User and product attributes are point-in-time, so later dimension changes do not restate past months.
    """
    month = format_month("dt").alias("order_month")
    department = F.col("parent_name").alias("department")
    return enriched_orders.groupBy(month, "province", department).agg(
        *build_measures(*_TOTAL_COLUMNS, "buyer_cnt")
    )


def build_sales_cube(
    orders: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Build a sales cube over current province, gender and brand.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: province (4), gender (2) and brand (1).
    Each user has one province and gender, so buyer counts are additive across both. Only brand needs
    separate distinct counts per value and overall, so rows expand 2x instead of 8x for a plain cube.
    """
    orders_with_brand = with_current_attributes(orders, products, "product_id", "brand")
    user_totals = orders_with_brand.groupingSets(
        [["user_id", "brand"], ["user_id"]], "user_id", "brand"
    ).agg(F.grouping("brand").alias("all_brands"), *build_measures(*_TOTAL_COLUMNS))
    base_totals = (
        with_current_attributes(user_totals, users, "user_id", "province", "gender")
        .groupBy("province", "gender", "brand", "all_brands")
        .agg(*sum_measures(*_TOTAL_COLUMNS), F.count("*").alias("buyer_cnt"))
    )
    grouping_sets = [
        [*dims, "brand", "all_brands"]
        for dims in (["province", "gender"], ["province"], ["gender"], [])
    ]
    grouping_id = (
        4 * F.grouping("province") + 2 * F.grouping("gender") + F.col("all_brands")
    )
    return (
        base_totals.groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            grouping_id.alias("rolled_up"), *sum_measures(*_TOTAL_COLUMNS, "buyer_cnt")
        )
        .select(
            "rolled_up", "province", "gender", "brand", *_TOTAL_COLUMNS, "buyer_cnt"
        )
    )


def compute_brand_shares(paid_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each brand's monthly share and rank of paid sales within its category. Ties share a rank.

    Orders are pre-aggregated, so each window partition has only one row per brand, even for a skewed category.
    """
    monthly_sales = paid_orders.groupBy(
        format_month("order_day").alias("order_month"), "product_id"
    ).agg(*build_measures("pay_amount"))
    brand_sales = (
        with_current_attributes(
            monthly_sales, products, "product_id", "category_id", "brand"
        )
        .groupBy("order_month", "category_id", "brand")
        .agg(*sum_measures("pay_amount"))
    )
    category_window = Window.partitionBy("order_month", "category_id")
    return brand_sales.withColumns(
        {
            "share": ratio("pay_amount", F.sum("pay_amount").over(category_window)),
            "brand_rank": F.rank().over(category_window.orderBy(F.desc("pay_amount"))),
        }
    )
