"""Exact deduplication: group by a 128-bit hash, then compare bytes within each group.

Only hashes are shuffled to find candidate groups. A text with a unique hash is not shuffled if the Bloom
filter rules it out, and is otherwise shuffled once. Before the remaining texts are compared, map-side
aggregation reduces each task's copies of a text to one row, so large groups do not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import hash128, encode_utf8
from tillhouse.llm.sieve import split_by_bloom_filter
from tillhouse.operators.joins import lookup_join
from tillhouse.scratch import materialize


def mark_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: Literal["smallest", "largest"] = "smallest",
    content_hash: Callable[[Column], Column] = hash128,
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every row, replacing existing columns with those names.

    Rows with byte-identical text form a group; null text is treated as empty. Exactly one row per group
    is marked as kept: the one with the smallest or largest id, depending on ``keep``. Null ids rank
    last. Fully identical rows are treated as ordinary duplicates, so only one of them can be kept.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep is 'smallest' or 'largest', got {keep!r}")
    hashed = docs.select(
        F.struct("*").alias("row"), content_hash(encode_utf8(text_col)).alias("digest")
    )
    duplicate_hashes = materialize(
        hashed.groupBy("digest").count().filter("count > 1").select("digest")
    )
    non_candidates, candidates = split_by_bloom_filter(
        hashed, F.col("digest"), duplicate_hashes
    )

    doc_id = F.col("row")[id_col]
    # The serial number breaks ties between identical rows. Materializing it keeps it stable across task retries.
    null_rank, agg_fn = (
        (doc_id.isNull(), F.min) if keep == "smallest" else (doc_id.isNotNull(), F.max)
    )
    sort_key = F.struct(
        null_rank.alias("rank"),
        doc_id.alias("id"),
        F.monotonically_increasing_id().alias("serial"),
    )
    flagged = materialize(
        candidates.join(
            duplicate_hashes.withColumn("repeats", F.lit(True)), "digest", "left"
        ).withColumn("claim", sort_key)
    )

    unique_docs = non_candidates.union(
        flagged.filter("repeats IS NULL").select("row", "digest")
    ).select(
        "row",
        doc_id.alias("keep_id"),
        F.lit(1).cast("bigint").alias("group_size"),
        F.lit(True).alias("kept"),
    )
    hash_matches = flagged.filter("repeats").withColumn(
        "content", encode_utf8(F.col("row")[text_col])
    )
    groups = hash_matches.groupBy("digest", "content").agg(
        agg_fn("claim").alias("winner"), F.count("*").alias("group_size")
    )
    marked_docs = lookup_join(hash_matches, groups, ["digest", "content"]).select(
        "row",
        "winner.id",
        "group_size",
        F.col("claim.serial") == F.col("winner.serial"),
    )

    dedup_cols = unique_docs.columns[1:]
    passthrough_cols = (
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in dedup_cols
    )
    return unique_docs.union(marked_docs).select(*passthrough_cols, *dedup_cols)
