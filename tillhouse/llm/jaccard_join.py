"""Exact Jaccard similarity self-join of documents on their word n-grams (shingles).

1. Count shingles across all documents. A document whose prefix (rarest shingles first) contains only
   singleton shingles cannot match any other, which prunes most documents.
2. Deduplicate the remaining shingle sets, so exact duplicates are processed as a single set.
3. Rank their shingles by frequency. Sets of equal size that differ only in singleton shingles are *equivalent*:
   they have the same similarity to every other set. Using one representative also collapses templated documents.
4. Assign each prefix shingle a blocking key: the first set that indexes it. The many shingles shared by
   near-duplicates thus map to a few blocks, and a set is shuffled to each block only once.
5. Split large blocks into tiles of bounded size. Each tile joins its sets on their prefix shingles,
   then filters and verifies the candidate pairs; see ``prefix_filter``.

Shingles are compared by 64-bit hashes. For similar sets that are not equivalent, the work is quadratic in the
number of sets, as is the number of links, and is distributed across all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tillhouse.llm.columns import hash128, encode_utf8
from tillhouse.llm.prefix_filter import (
    TokenSets,
    in_index_prefix,
    in_probe_prefix,
    reaches_threshold,
    find_similar_sets,
)
from tillhouse.llm.shingles import compute_set_digest, hash_shingles
from tillhouse.llm.sieve import semi_join, anti_join
from tillhouse.llm.workers import batch_by_size, with_computed_columns
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.numbering import add_row_numbers
from tillhouse.scratch import materialize

# Shingles are counted in buckets of about this size, and shuffled as one row per bucket and block of text.
_BUCKET_SHINGLES = 1 << 18
_BLOCK_BYTES = 4 << 20
# A tile joins two chunks of sets. Each chunk holds about this many tokens, including a fixed overhead per set.
_CHUNK_TOKENS = 1 << 18
_SET_OVERHEAD = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are linked when their ``width``-word shingle sets have a Jaccard similarity of at least ``percent``."""

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or self.percent not in range(1, 101):
            raise ValueError(
                f"expected a positive width and a whole percentage from 1 to 100, got {self}"
            )


def link_documents(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_tokens: int = _CHUNK_TOKENS,
) -> DataFrame:
    """Return the integer id, ``n_shingles``, ``component_id``, ``n_links`` and ``set_id`` for each row of ``docs``.

    ``component_id`` is the smallest id in the connected component, and ``n_links`` counts the other rows linked
    directly. ``set_id`` is the smallest id with an identical shingle set, as used by ``find_similar_pairs``.

    A text that is null or has no words has no shingles and no links. Rows with a null id also have no links.
    Repeated rows count as duplicates of each other, and different texts with the same id merge their components.
    Other columns are ignored.
    """
    profiles, sets = _find_candidate_sets(docs, similarity, id_col, text_col)
    edges = materialize(
        _build_spanning_edges(
            _rank_shingles(sets, similarity.percent), similarity.percent, chunk_tokens
        )
    )
    components = connected_components(edges, "set_id", "root").withColumnRenamed(
        "node", "set_id"
    )
    set_results = (
        sets.join(edges.select("node", "links"), "node", "left")
        .join(components, "set_id", "left")
        .select(
            "digest",
            "set_id",
            "component",
            (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
        )
    )
    return lookup_join(
        profiles, set_results, "digest", "left", F.col("id").isNotNull()
    ).select(
        F.col("id").alias(id_col),
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "set_id", "id").alias("component_id"),
        F.zeroifnull("n_links").alias("n_links"),
        F.coalesce("set_id", "id").alias("set_id"),
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_tokens: int = _CHUNK_TOKENS,
) -> DataFrame:
    """Return each similar pair of distinct sets once: ``set_id`` < ``other_set_id``, ``overlap`` and ``jaccard``.

    A set is identified by its smallest document id. Nulls and duplicates are handled as in ``link_documents``.
    """
    _, sets = _find_candidate_sets(docs, similarity, id_col, text_col)

    def find_pairs_in_tile(tile: pa.Table) -> pa.Table:
        tile, matches = _join_tile(tile, similarity.percent)
        pairs = [
            np.stack((np.full_like(neighbors, i), neighbors, overlaps))
            for i, neighbors, overlaps in matches
        ]
        left, right, overlap = np.hstack(pairs) if pairs else np.empty((3, 0), np.int64)
        ids = tile["set_id"].to_numpy()
        sizes = tile["size"].to_numpy()
        return pa.table(
            {
                "set_id": np.minimum(ids[left], ids[right]),
                "other_set_id": np.maximum(ids[left], ids[right]),
                "overlap": overlap,
                "jaccard": overlap / (sizes[left] + sizes[right] - overlap),
            }
        )

    tiles = _group_into_tiles(
        _rank_shingles(sets, similarity.percent), similarity.percent, chunk_tokens
    )
    return tiles.applyInArrow(
        find_pairs_in_tile,
        "set_id bigint, other_set_id bigint, overlap bigint, jaccard double",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate ``docs``, keeping one row with the smallest id per connected component and all unlinked rows."""
    linked = materialize(
        link_documents(docs, similarity, id_col, text_col).filter("n_links > 0")
    )
    representatives = semi_join(
        docs, F.col(id_col), linked.filter(F.col(id_col) == F.col("component_id"))
    )
    return anti_join(docs, F.col(id_col), linked).union(
        representatives.dropDuplicates([id_col])
    )


def _find_candidate_sets(
    docs: DataFrame, similarity: SimilarityConfig, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return each row's set size and digest, and the distinct sets with enough shared shingles to possibly match."""
    texts = docs.select(
        F.col(id_col).cast("bigint").alias("id"), encode_utf8(text_col).alias("text")
    )

    def with_shingle_columns(df: DataFrame, schema: str, value_fn) -> DataFrame:
        def compute(text_batches: Iterator[list[bytes]]) -> Iterator[list[tuple]]:
            for batch in text_batches:
                shingle_sets = (hash_shingles(text, similarity.width) for text in batch)
                yield [
                    (compute_set_digest(shingles), value_fn(shingles))
                    for shingles in shingle_sets
                ]

        return with_computed_columns(
            df, F.col("text"), f"digest binary, {schema}", compute
        ).drop("text")

    profiles = materialize(with_shingle_columns(texts, "size bigint", len))
    num_buckets = (profiles.agg(F.sum("size")).first()[0] or 0) // _BUCKET_SHINGLES + 1
    singletons = _find_singleton_shingles(
        texts.filter("id IS NOT NULL"), similarity.width, num_buckets
    )
    # If an id has several texts, compare their total shared shingle count against the smallest set size.
    shared_count = F.sum("size") - F.count("private")
    candidate_ids = materialize(
        profiles.filter("id IS NOT NULL AND size > 0")
        .unionByName(
            singletons.withColumn("private", F.lit(True)), allowMissingColumns=True
        )
        .groupBy("id")
        .agg(
            in_probe_prefix(shared_count, F.min("size"), similarity.percent).alias(
                "may_link"
            )
        )
        .filter("may_link")
        .select("id")
    )
    sets = (
        with_shingle_columns(
            semi_join(texts, F.col("id"), candidate_ids),
            "shingles array<bigint>",
            np.asarray,
        )
        .filter(F.size("shingles") > 0)
        .groupBy("digest")
        .agg(
            F.min("id").alias("set_id"),
            F.count("*").alias("copies"),
            F.first("shingles").alias("shingles"),
        )
        .withColumns(
            {
                "size": F.size("shingles").cast("bigint"),
                "node": F.monotonically_increasing_id(),
            }
        )
    )
    return profiles, materialize(sets)


def _find_singleton_shingles(
    texts: DataFrame, width: int, num_buckets: int
) -> DataFrame:
    """Return the document id for each shingle that occurs in exactly one row.

    Within a bucket, a shingle is identified by 32 more bits of its hash. A collision can only make a singleton
    look shared, which keeps the document as a candidate and never drops a link.
    """

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit each shingle once per block of text: with its document id if unique there, otherwise as repeated."""
        rows = (
            (doc_id.as_py(), text.as_py())
            for batch in batches
            for doc_id, text in zip(*batch.columns)
        )
        for block in batch_by_size(rows, _BLOCK_BYTES, lambda row: len(row[1])):
            shingle_sets = [hash_shingles(text, width) for _, text in block]
            doc_ids = np.repeat(
                [doc_id for doc_id, _ in block],
                [len(shingles) for shingles in shingle_sets],
            )
            keys = np.concatenate(shingle_sets) % (num_buckets << 32)
            order = np.argsort(keys)
            keys, doc_ids = keys[order], doc_ids[order]
            is_first = np.diff(keys, prepend=-1) != 0
            is_last = np.diff(keys, append=-1) != 0
            is_singleton, is_repeated, bucket = (
                is_first & is_last,
                is_first & ~is_last,
                keys >> 32,
            )
            used_buckets, fingerprints = bucket[
                np.diff(bucket, prepend=-1) != 0
            ], keys.astype(np.int32)
            list_arrays = (
                pa.ListArray.from_arrays(
                    np.searchsorted(bucket[mask], np.append(used_buckets, num_buckets)),
                    values[mask],
                )
                for values, mask in (
                    (fingerprints, is_singleton),
                    (doc_ids, is_singleton),
                    (fingerprints, is_repeated),
                )
            )
            yield pa.record_batch(
                [used_buckets, *list_arrays], ["bucket", "alone", "holders", "repeated"]
            )

    def find_singletons_in_bucket(partials: pa.Table) -> pa.Table:
        singletons, doc_ids, repeated = (
            _flatten(partials[name]) for name in ("alone", "holders", "repeated")
        )
        _, inverse, counts = np.unique(
            np.concatenate((singletons, repeated)),
            return_inverse=True,
            return_counts=True,
        )
        return pa.table({"id": doc_ids[counts[inverse[: len(singletons)]] == 1]})

    partials_df = texts.mapInArrow(
        pre_aggregate,
        "bucket bigint, alone array<int>, holders array<bigint>, repeated array<int>",
    )
    return partials_df.groupBy("bucket").applyInArrow(
        find_singletons_in_bucket, "id bigint"
    )


def _rank_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Return the sets that can still match, with their shared shingles as ascending ``tokens``, rarest first."""
    exploded = sets.select("node", F.explode("shingles").alias("shingle"))
    frequencies = materialize(exploded.groupBy("shingle").count().filter("count > 1"))
    ranks = add_row_numbers(frequencies, ["count", "shingle"], "token").select(
        "shingle", "token"
    )
    token_lists = (
        lookup_join(exploded, ranks, "shingle")
        .groupBy("node")
        .agg(F.sort_array(F.collect_list("token")).alias("tokens"))
    )
    return materialize(
        sets.select("node", "set_id", "copies", "size")
        .join(token_lists, "node")
        .filter(
            in_probe_prefix(F.size("tokens").cast("bigint"), F.col("size"), percent)
        )
    )


def _build_spanning_edges(
    ranked: DataFrame, percent: int, chunk_tokens: int
) -> DataFrame:
    """Return edges from ``set_id`` to ``root`` that span every connected component.

    One edge per linked set also carries its ``node`` and, in ``links``, the total row count of the sets it links to.
    """

    def aggregate_tile_links(tile: pa.Table) -> pa.Table:
        """Return one row per linked set rather than per pair, with its link count and smallest reachable id."""
        tile, matches = _join_tile(tile, percent)
        copies = tile["copies"].to_numpy()
        roots = tile["set_id"].to_numpy().copy()
        links = np.zeros(len(tile), np.int64)
        for i, neighbors, _ in matches:
            links[i] += copies[neighbors].sum()
            links[neighbors] += copies[i]
            merged_roots = np.unique(np.append(roots[neighbors], roots[i]))
            roots[np.isin(roots, merged_roots)] = merged_roots[0]
        summary = pa.table(
            {
                "node": tile["node"],
                "set_id": tile["set_id"],
                "root": roots,
                "links": links,
            }
        )
        return summary.filter(links > 0)

    keyed_sets = ranked.withColumn(
        "kind", hash128(F.struct("size", "tokens").cast("string"))
    )
    min_aggs = (F.min(name).alias(name) for name in ("node", "set_id", "size"))
    tokens_agg = F.first("tokens").alias("tokens")
    equiv_classes = materialize(
        keyed_sets.groupBy("kind").agg(
            *min_aggs, tokens_agg, F.sum("copies").alias("copies")
        )
    )
    tiles = _group_into_tiles(equiv_classes, percent, chunk_tokens)
    class_edges = materialize(
        tiles.applyInArrow(
            aggregate_tile_links,
            "node bigint, set_id bigint, root bigint, links bigint",
        )
    )

    members_match = reaches_threshold(
        F.size("tokens").cast("bigint"), F.col("size"), F.col("size"), percent
    )
    class_links = equiv_classes.join(
        class_edges.groupBy("node").agg(F.sum("links").alias("outside")), "node", "left"
    ).select(
        "kind",
        F.col("set_id").alias("root"),
        "outside",
        F.when(members_match, F.col("copies")).alias("inside"),
    )
    links = F.zeroifnull("outside") + F.zeroifnull(F.col("inside") - F.col("copies"))
    set_edges = (
        lookup_join(keyed_sets, class_links, "kind")
        .select("node", "set_id", "root", links.alias("links"))
        .filter("links > 0")
    )
    return set_edges.unionByName(
        class_edges.select("set_id", "root"), allowMissingColumns=True
    )


def _group_into_tiles(
    ranked: DataFrame, percent: int, chunk_tokens: int
) -> GroupedData:
    """Group sets so that any two with a common prefix token share a tile under its blocking key (``place``)."""
    positions = ranked.select(
        "node",
        "size",
        F.size("tokens").cast("bigint").alias("length"),
        F.posexplode("tokens"),
    )
    remaining = F.col("length") - F.col("pos")
    prefixes = positions.filter(
        in_probe_prefix(remaining, F.col("size"), percent)
    ).withColumnRenamed("col", "token")
    indexing_node = F.when(
        in_index_prefix(remaining, F.col("size"), percent), F.col("node")
    )
    blocking_keys = prefixes.groupBy("token").agg(
        F.min(indexing_node).alias("place"), F.count("*").alias("holders")
    )
    assignments = materialize(
        lookup_join(
            prefixes, blocking_keys.filter("holders > 1 AND place IS NOT NULL"), "token"
        )
        .groupBy("node", "place", "length")
        .agg(F.collect_list("token").alias("own_tokens"))
    )

    chunk_counts = assignments.groupBy("place").agg(
        F.ceil(F.sum(F.col("length") + _SET_OVERHEAD) / chunk_tokens).alias("chunks")
    )
    chunked = lookup_join(assignments, chunk_counts, "place").withColumn(
        "chunk", F.pmod(F.xxhash64("node"), F.col("chunks"))
    )
    replicated = chunked.join(ranked, "node").withColumn(
        "facing", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    )
    tile_keys = {
        "low": F.least("chunk", "facing"),
        "high": F.greatest("chunk", "facing"),
    }
    return replicated.withColumns(tile_keys).groupBy("place", *tile_keys)


def _join_tile(
    tile: pa.Table, percent: int
) -> tuple[pa.Table, Iterator[tuple[int, np.ndarray, np.ndarray]]]:
    """Return the tile sorted by set size, and the matches among its sets."""
    tile = tile.sort_by([("size", "ascending"), ("node", "ascending")])
    bounds = np.append(0, np.cumsum(pc.list_value_length(tile["tokens"]).to_numpy()))
    sets = TokenSets(tile["size"].to_numpy(), bounds, _flatten(tile["tokens"]))
    sides = None if tile["low"][0] == tile["high"][0] else tile["chunk"].to_numpy()
    return tile, find_similar_sets(sets, _flatten(tile["own_tokens"]), sides, percent)


def _flatten(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()
