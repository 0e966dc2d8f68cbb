"""Product-level sales reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.days import Span
from tillhouse.functions.measures import build_measures, coalesce_to_zero
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.numbering import running_total
from tillhouse.scratch import materialize


def rank_daily_best_sellers(paid_orders: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` products by paid amount, with their overall rank on the previous day.

    This avoids a full ranking per day. Spark keeps only each task's top N rows before the shuffle, and
    the previous rank is computed by counting the products that sort at or ahead of each top product.
    """
    daily_sales = materialize(
        _drop_null_product_ids(paid_orders)
        .groupBy("order_day", "product_id")
        .agg(*build_measures("pay_cnt", "pay_amount"))
    )
    sort_key = F.struct((-F.col("pay_amount")).alias("lead"), "product_id")
    ranked = daily_sales.withColumn(
        "sales_rank",
        F.row_number().over(Window.partitionBy("order_day").orderBy(sort_key)),
    )
    top_products = materialize(ranked.filter(F.col("sales_rank") <= top_n))

    previous_keys = daily_sales.select(
        F.date_add("order_day", 1).alias("order_day"),
        "product_id",
        sort_key.alias("standing"),
    )
    top_product_keys = materialize(
        previous_keys.join(top_products, ["order_day", "product_id"], "left_semi")
    )
    comparison_keys = previous_keys.select(
        "order_day", F.col("standing").alias("rival")
    )
    previous_ranks = (
        lookup_join(
            comparison_keys,
            top_product_keys,
            "order_day",
            where=F.col("rival") <= F.col("standing"),
        )
        .groupBy("order_day", "product_id")
        .agg(F.count("*").alias("previous_rank"))
    )
    return top_products.join(
        previous_ranks, ["order_day", "product_id"], "left"
    ).select(
        "order_day",
        "sales_rank",
        "product_id",
        "pay_cnt",
        "pay_amount",
        "previous_rank",
    )


def classify_abc(
    paid_orders: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Classify products by cumulative share of paid sales: A until ``a_percent``, B until ``b_percent``, then C."""
    sales = materialize(
        _drop_null_product_ids(paid_orders)
        .groupBy("product_id")
        .agg(*build_measures("pay_amount"))
    )
    total_sales = F.lit(sales.agg(F.sum("pay_amount")).first()[0])
    scaled_preceding_sales = (F.col("running_total") - F.col("pay_amount")) * 100
    return running_total(
        sales, [F.desc("pay_amount"), "product_id"], "pay_amount"
    ).select(
        "product_id",
        "pay_amount",
        F.col("position").alias("sales_rank"),
        (F.col("running_total").cast("double") / total_sales).alias("cumulative_share"),
        F.when(scaled_preceding_sales < total_sales * a_percent, "A")
        .when(scaled_preceding_sales < total_sales * b_percent, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def find_unsold_products(
    paid_orders: DataFrame,
    products: DataFrame,
    load_range: Span,
    as_of_date: str | None,
    idle_days: int = 30,
) -> DataFrame:
    """Find products in the latest load that were listed but unsold for at least ``idle_days`` up to ``as_of_date``."""
    cutoff_date = F.lit(as_of_date).cast("date")
    load_date = F.col("dt").cast("date")
    listed_products = (
        _drop_null_product_ids(products)
        .groupBy("product_id")
        .agg(F.min(load_date).alias("first_dt"), F.max(load_date).alias("last_dt"))
        .filter(
            (F.col("last_dt") == load_range.last_date)
            & (F.datediff(cutoff_date, "first_dt") >= idle_days)
        )
    )
    orders_to_date = paid_orders.filter(F.col("order_day") <= cutoff_date)
    last_sales = orders_to_date.groupBy("product_id").agg(
        F.max("order_day").alias("last_sale_day")
    )
    return (
        listed_products.join(last_sales, "product_id", "left")
        .select("product_id", F.col("first_dt").cast("string"), "last_sale_day")
        .withColumn("idle_days", F.datediff(cutoff_date, "last_sale_day"))
        .filter(F.col("idle_days").isNull() | (F.col("idle_days") >= idle_days))
    )


def find_price_changes(products: DataFrame) -> DataFrame:
    """Find the loads in which a product's price differs from its previous non-null price."""
    prices = (
        products.dropna(subset=["product_id", "price"])
        .groupBy("product_id", F.col("dt").alias("change_dt"))
        .agg(F.max("price").alias("new_price"))
    )
    old_price = F.lag("new_price").over(
        Window.partitionBy("product_id").orderBy("change_dt")
    )
    price_history = prices.select(
        "product_id", "change_dt", old_price.alias("old_price"), "new_price"
    )
    return price_history.filter("old_price <> new_price")


def compute_price_change_impact(
    orders: DataFrame, products: DataFrame, window_days: int = 7
) -> DataFrame:
    """Compare a product's orders in the ``window_days`` days before and starting on each price change date."""
    price_changes = find_price_changes(products)
    daily_sales = orders.groupBy("product_id", "order_day").agg(
        *build_measures("order_cnt", "order_amount")
    )
    window_dates = price_changes.withColumn(
        "offset", F.explode(F.sequence(F.lit(-window_days), F.lit(window_days - 1)))
    ).withColumn("order_day", F.date_add("change_dt", "offset"))
    period_conditions = {"before": F.col("offset") < 0, "after": F.col("offset") >= 0}
    totals = {
        f"{measure}_{period}": F.sum(F.when(in_period, F.col(measure)))
        for period, in_period in period_conditions.items()
        for measure in ("order_cnt", "order_amount")
    }
    return (
        window_dates.join(daily_sales, ["product_id", "order_day"], "left")
        .groupBy(*price_changes.columns)
        .agg(*(total.alias(name) for name, total in totals.items()))
        .select(*price_changes.columns, *coalesce_to_zero(*totals))
    )


def _drop_null_product_ids(df: DataFrame) -> DataFrame:
    return df.filter(F.col("product_id").isNotNull())
