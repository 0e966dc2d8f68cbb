"""Product category prediction from name, brand and price.

Each term of a product casts a weighted vote for every category it appears in. The weight is the square
of that category's share of the term's occurrences, so one discriminative word or brand outweighs many
common terms such as "small". The model is a table of votes that is joined rather than shipped to every
task, so it scales with the vocabulary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.latest import deduplicate_by_precedence, get_latest_records
from tillhouse.scratch import materialize

_TALLIES_PER_TASK = 250_000


def predict_categories(
    products: DataFrame, categories: DataFrame, hold_out_every: int = 5
) -> DataFrame:
    """Return a predicted category for every product, alongside its known category if that is in ``categories``.

    Products with a known category form the training set, except those whose id is a multiple of ``hold_out_every``,
    which are held out for evaluation. Products with no votes fall back to the most frequent category.
    """
    known_categories = categories.select(
        "category_id", F.col("category_id").alias("known_category_id")
    ).distinct()
    is_labelled = F.col("known_category_id").isNotNull()
    catalogue = materialize(
        lookup_join(
            get_latest_records(products, "product_id"),
            known_categories,
            "category_id",
            "left",
        ).select(
            "product_id",
            (is_labelled & (F.col("product_id") % hold_out_every == 0)).alias(
                "held_out"
            ),
            "known_category_id",
            _extract_terms().alias("terms"),
        )
    )
    train_df = catalogue.filter(is_labelled & ~F.col("held_out")).withColumnRenamed(
        "known_category_id", "category_id"
    )
    category_counts = train_df.groupBy("category_id").count()
    top_category = category_counts.orderBy(F.desc("count"), "category_id").first()

    # Each small product row fans out to one score per category, so size partitions by score count rather than bytes.
    parallelism = products.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, catalogue.count() * category_counts.count() // _TALLIES_PER_TASK
    )
    terms = catalogue.repartition(num_partitions, "product_id").select(
        "product_id", F.explode("terms").alias("term")
    )
    # The second repartition only causes a shuffle if the votes table is too large to broadcast.
    joined = lookup_join(
        terms, materialize(_aggregate_term_votes(train_df)), "term"
    ).repartition(num_partitions, "product_id")
    votes = joined.select("product_id", F.inline("votes"))
    category_scores = votes.groupBy("product_id", "category_id").agg(
        F.sum("vote").alias("votes")
    )
    best_categories = deduplicate_by_precedence(
        category_scores, ["product_id"], by=["votes"]
    )
    predicted = F.coalesce(
        "category_id", F.lit(top_category.category_id if top_category else None)
    )
    return catalogue.join(best_categories, "product_id", "left").select(
        "product_id",
        "held_out",
        "known_category_id",
        predicted.alias("predicted_category_id"),
    )


def _extract_terms() -> Column:
    """Return a product's name tokens (in any script), brand and price band. Each Han character is one token."""
    word_pattern = r"\p{IsHan}|[\p{L}\p{M}&&[^\p{IsHan}]]+"
    words = F.regexp_extract_all(
        F.lower(F.upper("product_name")), F.lit(word_pattern), 0
    )
    brand = F.concat(F.lit("brand:"), F.lower(F.trim("brand")))
    price_band = F.concat(F.lit("price:"), F.floor(F.log2("price")).cast("string"))
    return F.array_compact(
        F.array_union(F.coalesce(words, F.array()), F.array(brand, price_band))
    )


def _aggregate_term_votes(train_df: DataFrame) -> DataFrame:
    """Return one row per term with its category votes, scaled to integers so that sums are order-independent."""
    counts = (
        train_df.select("category_id", F.explode("terms").alias("term"))
        .groupBy("term", "category_id")
        .count()
    )
    # Add one to the denominator so that a term seen only once does not get full weight.
    share = F.col("count") / (F.sum("count").over(Window.partitionBy("term")) + 1)
    weighted = counts.withColumn("vote", F.ceil(share**2 * 1_000_000_000))
    return weighted.groupBy("term").agg(
        F.collect_list(F.struct("category_id", "vote")).alias("votes")
    )
