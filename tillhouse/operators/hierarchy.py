"""Traverse parent-child hierarchies of any depth, allowing for orphans and cycles.

Each iteration doubles the distance covered (pointer jumping), so a hierarchy of depth d takes about log2(d) joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.scratch import materialize

ROOT_PARENT = 0


def resolve_chains(nodes: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Resolve the ancestor chain of each ``node``, given one row per scope and node with its ``parent``.

    ``chain_status`` is ``rooted``, ``orphan`` (a parent is null or missing) or ``cycle``. Rooted
    nodes also get their ``root_id``, their 1-based ``depth`` and their ``id_path`` from the root down.
    """
    keys = [*scope, "node"]
    parent = F.col("parent")
    initial_chain = F.struct(
        F.when(parent.isNull(), "orphan")
        .when(parent == ROOT_PARENT, "rooted")
        .alias("status"),
        parent.alias("above"),
        F.col("node").alias("root_id"),
        F.lit(1).alias("depth"),
        F.col("node").cast("string").alias("id_path"),
    )
    extended_chain = F.struct(
        F.when(F.col("upper").isNull(), "orphan")
        .otherwise(F.col("upper.status"))
        .alias("status"),
        "upper.above",
        "upper.root_id",
        (F.col("upper.depth") + F.col("chain.depth")).alias("depth"),
        F.concat_ws("/", "upper.id_path", "chain.id_path").alias("id_path"),
    )
    is_pending = F.col("chain.status").isNull()

    chains = materialize(nodes.select(*keys, initial_chain.alias("chain")))
    prev_pending_cnt = None
    pending_cnt = chains.filter(is_pending).count()
    # Each iteration resolves at least one chain, unless all pending chains lead into cycles.
    while pending_cnt not in (0, prev_pending_cnt):
        ancestor_chains = chains.select(
            *scope, F.col("node").alias("above"), F.col("chain").alias("upper")
        )
        joined = lookup_join(
            chains.filter(is_pending).select("*", "chain.above"),
            ancestor_chains,
            [*scope, "above"],
            "left",
        )
        chains = materialize(
            chains.filter(~is_pending).unionByName(
                joined.select(*keys, extended_chain.alias("chain"))
            )
        )
        prev_pending_cnt = pending_cnt
        pending_cnt = chains.filter(is_pending).count()

    is_rooted = F.col("chain.status") == "rooted"
    return chains.select(
        *keys,
        F.coalesce("chain.status", F.lit("cycle")).alias("chain_status"),
        *(
            F.when(is_rooted, F.col("chain")[name]).alias(name)
            for name in ("root_id", "depth", "id_path")
        ),
    )


def ancestors(nodes: DataFrame) -> DataFrame:
    """Return the closure table: each ``node`` paired once with itself and with every ``ancestor`` in ``nodes``."""
    self_pairs = nodes.select(
        "node", F.col("node").alias("ancestor"), F.lit(0).alias("distance")
    )
    edges = nodes.filter(
        (F.col("parent") != ROOT_PARENT) & (F.col("parent") != F.col("node"))
    ).select("node", F.col("parent").alias("ancestor"), F.lit(1).alias("distance"))
    pairs = materialize(
        self_pairs.unionByName(
            lookup_join(edges, self_pairs.select("ancestor"), "ancestor", "left_semi")
        )
    )

    max_distance = 1
    while not (frontier := pairs.filter(F.col("distance") == max_distance)).isEmpty():
        next_hops = pairs.select(
            F.col("node").alias("via"),
            "ancestor",
            (F.col("distance") + max_distance).alias("distance"),
        )
        extended = lookup_join(
            frontier.select("node", F.col("ancestor").alias("via")), next_hops, "via"
        ).drop("via")
        shortest = (
            pairs.unionByName(extended)
            .groupBy("node", "ancestor")
            .agg(F.min("distance").alias("distance"))
        )
        pairs = materialize(shortest)
        max_distance *= 2
    return pairs.drop("distance")
