import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, create_df, collect_sorted_rows
from tillhouse.llm import jaccard_join, queries
from tillhouse.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    link_documents,
    find_similar_pairs,
)
from tillhouse.llm.prefix_filter import TokenSets, find_similar_sets
from tillhouse.statements import load_statement


def reference_shingles(text, width):
    words = (text or "").encode().lower().split()
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width, 0) + 1)
        }
        if words
        else set()
    )


def are_similar(left, right, threshold_pct):
    return bool(left) and 100 * len(left & right) >= threshold_pct * len(left | right)


@pytest.fixture(scope="module")
def texts():
    """Generate a shuffled corpus for near-duplicate detection.

    Includes clusters of edited copies, a transitive chain with dissimilar endpoints, unrelated texts that share
    a passage, and templated texts.
    """
    rng = random.Random(0)
    corpus = [*EDGE_CASE_TEXTS, "ONE", "two\nwords", "é", "É"]
    for cluster_id, n_copies in enumerate([120, 30, 5, 2, 2]):
        for _ in range(n_copies):
            words = make_prose(40 + 30 * cluster_id, seed=cluster_id).split()
            for _ in range(rng.randrange(3)):
                position = rng.randrange(len(words))
                words[position : position + rng.randrange(3)] = rng.choices(
                    ["x", "y", "z"], k=rng.randrange(2)
                )
            corpus.append(" ".join(words))
    chain_words = make_prose(300, seed=10).split()
    corpus += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 6)]
    corpus += [
        f"{make_prose(60, seed=11)} {make_prose(n_words, seed=100 + n_words)}"
        for n_words in range(1, 40)
    ]
    for seed, (words, include_template) in enumerate(
        product((14, 20, 26, 40), (True, False)), 20
    ):
        template = make_prose(words, seed)
        corpus += [template] * include_template + [
            f"{template} a{variant} b{variant}" for variant in (1, 2, 3, 3)
        ]
    return rng.sample(corpus, len(corpus))


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=25),
    st.integers(1, 100),
)
def test_finds_each_similar_pair_exactly_once_across_token_partitions(
    sets, threshold_pct
):
    sets = sorted(sets, key=len)
    sizes = np.array([len(tokens) for tokens in sets])
    packed = TokenSets(
        sizes,
        np.append(0, sizes.cumsum()),
        np.array([token for tokens in sets for token in sorted(tokens)]),
    )
    actual = [
        (match_id, probe_id, overlap)
        for partition_tokens in (np.arange(0, 12, 2), np.arange(1, 12, 2))
        for probe_id, match_ids, overlaps in find_similar_sets(
            packed, partition_tokens, None, threshold_pct
        )
        for match_id, overlap in zip(match_ids, overlaps)
    ]
    pairs = combinations(range(len(sets)), 2)
    assert sorted(actual) == [
        (a, b, len(sets[a] & sets[b]))
        for a, b in pairs
        if are_similar(sets[a], sets[b], threshold_pct)
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    ("similarity", "chunk_tokens"),
    [(SimilarityConfig(4, 85), 1 << 18), (SimilarityConfig(5, 80), 6000)],
)
def test_edges_and_connected_components_match_brute_force(
    spark, monkeypatch, texts, similarity, chunk_tokens
):
    monkeypatch.setattr(jaccard_join, "_BUCKET_SHINGLES", 500)
    monkeypatch.setattr(jaccard_join, "_BLOCK_BYTES", 5000)
    sets = [reference_shingles(text, similarity.width) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if are_similar(sets[a], sets[b], similarity.percent)
    ]
    components, degrees = list(range(len(sets))), Counter(
        node for edge in edges for node in edge
    )
    for a, b in edges:
        low, high = sorted((components[a], components[b]))
        components = [
            low if component == high else component for component in components
        ]
    set_ids = [
        sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(sets)
    ]

    docs = documents(spark, texts)
    assert collect_sorted_rows(
        link_documents(docs, similarity, chunk_tokens=chunk_tokens)
    ) == [
        (
            doc_id,
            len(sets[doc_id]),
            components[doc_id],
            degrees[doc_id],
            set_ids[doc_id],
        )
        for doc_id in range(len(sets))
    ]
    assert collect_sorted_rows(
        find_similar_pairs(docs, similarity, chunk_tokens=chunk_tokens).drop("jaccard")
    ) == [
        (a, b, len(sets[a] & sets[b]))
        for a, b in edges
        if (a, b) == (set_ids[a], set_ids[b])
    ]


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [str(i) for i in range(23)]
    long_text = make_prose(100_000)
    short_texts = map(" ".join, (words, words[:20], words[4:]))
    texts = [
        *short_texts,
        long_text,
        f"{long_text} x",
        f"{long_text} {make_prose(30_000, 1)}",
    ]
    linked = link_documents(documents(spark, texts), SimilarityConfig(4, 85))
    assert [
        component
        for _, component in collect_sorted_rows(linked, "doc_id", "component_id")
    ] == [0, 0, 2, 3, 3, 5]


def test_keeps_one_row_per_component_with_null_and_duplicate_ids(spark):
    a, b = make_prose(100), make_prose(100, seed=1)
    rows = [
        (None, a),
        (3, a),
        (3, a),
        (4, f"{a} x"),
        (5, None),
        (6, None),
        (7, b),
        (7, make_prose(500, seed=2)),
        (8, f"{b} x"),
    ]
    docs = with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", rows), "component_id", "n_links"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id") == [
        (None,),
        (3,),
        (5,),
        (6,),
        (7,),
    ]


def test_links_skewed_template_cluster_without_pairwise_comparison(spark):
    text_expr = f"if(id % 3 = 0, '{make_prose(80)} ' || id, 'only ' || id) AS text"
    linked = link_documents(
        spark.range(90_000, numPartitions=8).selectExpr("id AS doc_id", text_expr)
    )
    assert collect_sorted_rows(
        linked.filter("n_links > 0").groupBy("component_id", "n_links").count()
    ) == [(0, 29_999, 30_000)]


def test_query_matches_reference_sql(spark, corpus_dir):
    result = queries.near_duplicate_components(spark, corpus_dir)
    assert_matches_sql(result, load_statement("near_duplicate_components"), corpus_dir)


@pytest.mark.parametrize("texts", [[], [None, " "]], ids=["no rows", "no words"])
def test_handles_input_without_shingles(spark, texts):
    assert collect_sorted_rows(link_documents(documents(spark, texts))) == [
        (n, 0, n, 0, n) for n in range(len(texts))
    ]
