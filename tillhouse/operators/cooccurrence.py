"""Compute exact co-occurrence counts for frequent item pairs in baskets of any size.

In a small basket, an item pairs with fewer than ``TILE_ITEMS`` others, so the work is linear in the
input. Large baskets use a prefix filter (Chaudhuri et al., "A Primitive Operator for Similarity
Joins in Data Cleaning", ICDE 2006): if two items share n baskets, they still co-occur in the smallest
of them after each is excluded from its n - 1 largest. A one-off bulk purchase therefore produces no
pairs. The remaining items of a large basket are split into tiles that are joined across tasks.
Excluded baskets are only probed for candidate pairs found elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.scratch import materialize

TILE_ITEMS = 64

_PAIR_COLUMNS = ("item_a", "item_b")


def find_frequent_pairs(
    basket_items: DataFrame, min_count: int, tile_size: int = TILE_ITEMS
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` that co-occur in at least ``min_count`` baskets, with their ``pair_cnt``.

    ``basket_items`` must hold distinct ``(basket, item)`` rows. It is read several times, so materialize it first.
    """
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    large_baskets = materialize(basket_sizes.filter(F.col("size") > tile_size))
    large_basket_items = materialize(lookup_join(basket_items, large_baskets, "basket"))
    size_window = Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    ranked = large_basket_items.select(
        "basket", "item", F.row_number().over(size_window).alias("rank")
    )
    excluded = materialize(ranked.filter(F.col("rank") < min_count).drop("rank"))

    small_basket_pairs = _generate_small_basket_pairs(
        lookup_join(basket_items, large_baskets, "basket", "left_anti")
    )
    tiled_pairs = _generate_tiled_pairs(
        large_basket_items.join(excluded, ["basket", "item"], "left_anti"), tile_size
    )
    candidates = materialize(
        _sum_pair_counts(small_basket_pairs.unionByName(tiled_pairs))
    )
    counts = _sum_pair_counts(
        candidates.unionByName(
            _recover_excluded_pairs(candidates, excluded, large_basket_items)
        )
    )
    return counts.filter(F.col("pair_cnt") >= min_count)


def _sum_pair_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*_PAIR_COLUMNS).agg(F.sum("pair_cnt").alias("pair_cnt"))


def _explode_pairs(item_arrays: DataFrame) -> DataFrame:
    """Pair each element of a row's ``items`` array with every greater element of its ``others`` array."""
    return (
        item_arrays.select(F.explode("items").alias("item_a"), "others")
        .select(
            "item_a", F.explode("others").alias("item_b"), F.lit(1).alias("pair_cnt")
        )
        .filter(F.col("item_a") < F.col("item_b"))
    )


def _generate_small_basket_pairs(basket_items: DataFrame) -> DataFrame:
    baskets = basket_items.groupBy("basket").agg(F.collect_list("item").alias("items"))
    return _explode_pairs(
        baskets.filter(F.size("items") > 1).withColumn("others", F.col("items"))
    )


def _generate_tiled_pairs(basket_items: DataFrame, tile_size: int) -> DataFrame:
    tile_counts = basket_items.groupBy("basket").agg(
        F.ceil(F.count("*") / tile_size).alias("tile_cnt")
    )
    tiles = materialize(
        lookup_join(basket_items, tile_counts, "basket")
        .groupBy(
            "basket",
            "tile_cnt",
            F.pmod(F.xxhash64("item"), F.col("tile_cnt")).alias("tile"),
        )
        .agg(F.collect_list("item").alias("items"))
    )
    # Tiles are small but expensive to pair, so set the partition count rather than rely on size estimates.
    num_partitions = int(
        basket_items.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    tile_ids = F.explode(F.sequence(F.lit(0), F.col("tile_cnt") - 1))
    replicated = tiles.repartition(num_partitions, "basket", "tile").select(
        "basket", "items", tile_ids.alias("tile")
    )
    return _explode_pairs(
        replicated.join(
            tiles.select("basket", "tile", F.col("items").alias("others")),
            ["basket", "tile"],
        )
    )


def _recover_excluded_pairs(
    pairs: DataFrame, excluded: DataFrame, basket_items: DataFrame
) -> DataFrame:
    """Return one row per candidate pair and shared basket from which the prefix filter excluded either item."""

    def find_shared_baskets(excluded_col: str, other_col: str) -> DataFrame:
        baskets = lookup_join(
            pairs.select(*_PAIR_COLUMNS),
            excluded.withColumnRenamed("item", excluded_col),
            excluded_col,
        )
        return lookup_join(
            baskets,
            basket_items.select("basket", F.col("item").alias(other_col)),
            ["basket", other_col],
            "left_semi",
        )

    shared = (
        find_shared_baskets("item_a", "item_b")
        .unionByName(find_shared_baskets("item_b", "item_a"))
        .distinct()
    )
    return shared.select(*_PAIR_COLUMNS, F.lit(1).alias("pair_cnt"))
