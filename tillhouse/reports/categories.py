"""Reports on the full category hierarchy, of which the dimension exposes only two levels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import build_measures, coalesce_to_zero, sum_measures
from tillhouse.operators.hierarchy import ancestors, resolve_chains
from tillhouse.reports.sales import with_current_attributes


def resolve_hierarchy(categories: DataFrame) -> DataFrame:
    """Return each category's root, depth and path per load, or the reason they cannot be resolved."""
    return resolve_chains(
        _deduplicate_categories(categories), scope=["dt"]
    ).withColumnRenamed("node", "category_id")


def compute_subtree_sales(
    paid_orders: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Compute direct and subtree paid sales for each category in a single load of ``categories``."""
    product_sales = paid_orders.groupBy("product_id").agg(
        *build_measures("pay_cnt", "pay_amount")
    )
    direct_sales = (
        with_current_attributes(product_sales, products, "product_id", "category_id")
        .groupBy(F.col("category_id").alias("node"))
        .agg(*sum_measures("pay_cnt", "pay_amount"))
    )
    return (
        ancestors(_deduplicate_categories(categories))
        .join(direct_sales, "node", "left")
        .groupBy(F.col("ancestor").alias("category_id"))
        .agg(
            F.count("*").alias("category_cnt"),
            F.sum(
                F.when(F.col("node") == F.col("ancestor"), F.col("pay_amount"))
            ).alias("own_pay_amount"),
            F.sum("pay_cnt").alias("subtree_pay_cnt"),
            F.sum("pay_amount").alias("subtree_pay_amount"),
        )
        .select(
            "category_id",
            *coalesce_to_zero(
                "category_cnt",
                "own_pay_amount",
                "subtree_pay_cnt",
                "subtree_pay_amount",
            ),
        )
    )


def _deduplicate_categories(categories: DataFrame) -> DataFrame:
    """Return one row per category and load, keeping the highest ``parent_id`` if duplicates conflict."""
    valid_rows = categories.filter(F.col("category_id").isNotNull())
    return valid_rows.groupBy("dt", F.col("category_id").alias("node")).agg(
        F.max("parent_id").alias("parent")
    )
