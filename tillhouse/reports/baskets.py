"""Market basket analysis. A basket is the set of products in one user's paid orders on one day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.components import connected_components
from tillhouse.operators.cooccurrence import find_frequent_pairs
from tillhouse.operators.joins import lookup_join
from tillhouse.scratch import materialize


def product_pairs(paid_orders: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Return product pairs in at least ``min_baskets`` baskets. A ``lift`` above 1 means a positive association."""
    basket_items = _get_basket_items(paid_orders)
    basket_cnt = basket_items.select("basket").distinct().count()
    lift = (
        F.col("pair_cnt").cast("double")
        * basket_cnt
        / (F.col("a_cnt").cast("double") * F.col("b_cnt"))
    )
    return _count_frequent_pairs(basket_items, min_baskets).withColumn("lift", lift)


def find_affinity_groups(
    paid_orders: DataFrame, min_baskets: int = 3, min_percent: int = 2
) -> DataFrame:
    """Group products into the connected components of the co-purchase graph.

    Two products share an edge if they co-occur in at least ``min_baskets`` baskets and in at least
    ``min_percent`` percent of each product's baskets. The percentage threshold prevents a best seller
    from connecting the whole catalogue into one component.
    """
    meets_min_confidence = (
        F.col("pair_cnt") * 100 >= F.greatest("a_cnt", "b_cnt") * min_percent
    )
    pairs = _count_frequent_pairs(_get_basket_items(paid_orders), min_baskets)
    edges = materialize(
        pairs.filter(meets_min_confidence).select("product_a", "product_b")
    )
    components = connected_components(edges, "product_a", "product_b").toDF(
        "product_id", "group_id"
    )
    group_sizes = components.groupBy("group_id").agg(F.count("*").alias("group_size"))
    endpoints = edges.select(
        F.explode(F.array("product_a", "product_b")).alias("product_id")
    )
    degrees = endpoints.groupBy("product_id").agg(F.count("*").alias("link_cnt"))
    return lookup_join(components, group_sizes, "group_id").join(degrees, "product_id")


def _get_basket_items(paid_orders: DataFrame) -> DataFrame:
    valid_orders = paid_orders.dropna(subset=["user_id", "product_id"])
    basket_key = F.struct("user_id", "order_day")
    return materialize(
        valid_orders.select(
            basket_key.alias("basket"), F.col("product_id").alias("item")
        ).distinct()
    )


def _count_frequent_pairs(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return frequent pairs with basket counts for the pair and for each product."""
    pairs = find_frequent_pairs(basket_items, min_baskets).toDF(
        "product_a", "product_b", "pair_cnt"
    )
    item_counts = basket_items.groupBy("item").count()
    pairs_with_a_cnt = lookup_join(
        pairs, item_counts.toDF("product_a", "a_cnt"), "product_a"
    )
    return lookup_join(
        pairs_with_a_cnt, item_counts.toDF("product_b", "b_cnt"), "product_b"
    )
