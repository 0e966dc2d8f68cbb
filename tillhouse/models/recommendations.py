"""Recommend products that a user has not purchased yet but is likely to.

The model assumes that each user has one favourite category, which accounts for a fixed share of their
purchases (``loyalty``), while the rest follow overall popularity. Purchase history gives the posterior
probability that each category is the favourite. A product's score is proportional to the probability
that it is the user's next purchase.

To avoid a cross join of users and products, candidates come from the top of the overall and per-category
popularity rankings, with just enough extra candidates to allow for products the user has already purchased.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.latest import get_latest_records
from tillhouse.operators.numbering import (
    explode_sequence,
    add_row_numbers,
    add_row_number_by_group,
)
from tillhouse.scratch import materialize


def recommend(
    paid_orders: DataFrame, products: DataFrame, top_n: int = 10, loyalty: float = 1 / 3
) -> DataFrame:
    """Return each buyer's ``top_n`` products among those that only other users purchased in ``paid_orders``."""
    purchases = materialize(
        paid_orders.select("user_id", "product_id").dropna().distinct()
    )
    catalogue = _rank_by_popularity(purchases, products)
    affinities = materialize(_compute_category_affinity(purchases, catalogue, loyalty))

    max_rank = F.col("owned_cnt") + top_n
    user_counts = purchases.groupBy("user_id").agg(F.count("*").alias("owned_cnt"))
    top_overall = lookup_join(
        explode_sequence(user_counts, max_rank, "overall_rank"),
        catalogue,
        "overall_rank",
    )
    top_in_category = lookup_join(
        explode_sequence(affinities, max_rank, "category_rank"),
        catalogue,
        ["category_id", "category_rank"],
    )
    candidates = top_overall.select(
        "user_id", "product_id", F.col("buyer_cnt").alias("score")
    ).unionByName(
        top_in_category.select(
            "user_id",
            "product_id",
            (F.col("buyer_cnt") * F.col("boost")).alias("score"),
        )
    )
    score_window = Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")
    return (
        candidates.groupBy("user_id", "product_id")
        .agg(F.max("score").alias("score"))
        .join(purchases, ["user_id", "product_id"], "left_anti")
        .select(
            "user_id", F.row_number().over(score_window).alias("rec_rank"), "product_id"
        )
        .filter(F.col("rec_rank") <= top_n)
    )


def _rank_by_popularity(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Rank purchased products by buyer count, both overall and within their category."""
    buyer_counts = purchases.groupBy("product_id").agg(F.count("*").alias("buyer_cnt"))
    categories = get_latest_records(products, "product_id").select(
        "product_id", "category_id"
    )
    popularity_order = [F.desc("buyer_cnt"), "product_id"]
    ranked = add_row_numbers(
        buyer_counts.join(categories, "product_id", "left"),
        popularity_order,
        "overall_rank",
    )
    return add_row_number_by_group(
        ranked, ["category_id"], popularity_order, "category_rank"
    )


def _compute_category_affinity(
    purchases: DataFrame, catalogue: DataFrame, loyalty: float
) -> DataFrame:
    """Compute the score multiplier (``boost``) for each category that a user has purchased from."""
    purchase_cnt, category_cnt = catalogue.agg(
        F.sum("buyer_cnt"), F.count_distinct("category_id")
    ).first()
    # Relative increase in a category's purchase rate when it is the user's favourite.
    uplift = F.lit(loyalty / (1 - loyalty) * (purchase_cnt or 0)) / F.sum("buyer_cnt")
    user_category_counts = (
        lookup_join(
            purchases, catalogue.select("product_id", "category_id"), "product_id"
        )
        .groupBy("user_id", "category_id")
        .agg(F.count("*").alias("owned_cnt"))
    )
    user_window = Window.partitionBy("user_id")
    max_evidence = F.max("evidence").over(user_window)
    unpurchased_weight = (category_cnt - F.count("*").over(user_window)) * F.exp(
        -max_evidence
    )
    posterior = F.col("weight") / (
        F.sum("weight").over(user_window) + unpurchased_weight
    )
    return (
        lookup_join(
            user_category_counts,
            catalogue.groupBy("category_id").agg(uplift.alias("pull")),
            "category_id",
        )
        .withColumn("evidence", F.col("owned_cnt") * F.log1p("pull"))
        .withColumn("weight", F.exp(F.col("evidence") - max_evidence))
        .withColumn("boost", 1 + posterior * F.col("pull"))
        .select("user_id", "category_id", "owned_cnt", "boost")
    )
