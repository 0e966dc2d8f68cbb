"""Tests each operator on multi-partition data against a brute-force Python reference implementation."""

import random
from collections import Counter
from itertools import accumulate, combinations, groupby, pairwise

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import create_df, collect_sorted_rows
from tillhouse.operators.components import connected_components
from tillhouse.operators.cooccurrence import find_frequent_pairs
from tillhouse.operators.hierarchy import ancestors, resolve_chains
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.latest import deduplicate_by_precedence
from tillhouse.operators.numbering import (
    explode_sequence,
    add_row_numbers,
    add_row_number_by_group,
    compute_exact_quantiles,
    running_total,
)
from tillhouse.operators.sequences import with_lag_and_lead

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

fast_settings = settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def nulls_first(row):
    return [(value is not None, value) for value in row]


@fast_settings
@given(
    st.lists(
        st.tuples(st.sampled_from([None, "a", "b"]), st.none() | st.integers(-3, 3)),
        min_size=20,
    )
)
@example([])
def test_row_numbers_are_consecutive_and_ordered(spark, rows):
    df = create_df(spark, "name string, value int", rows)
    sorted_rows = sorted(rows, key=nulls_first)
    assert collect_sorted_rows(
        add_row_numbers(df, ["name", "value"], "n", after=2**40)
    ) == [(*row, row_number) for row_number, row in enumerate(sorted_rows, 2**40 + 1)]
    assert collect_sorted_rows(
        add_row_number_by_group(df, ["name"], ["value"], "n")
    ) == [
        (*row, row_number)
        for _, group in groupby(sorted_rows, lambda row: row[0])
        for row_number, row in enumerate(group, 1)
    ]


def test_identical_rows_are_numbered_across_multiple_tasks(spark):
    duplicates_df = spark.range(40_000, numPartitions=8).select(
        F.lit("day").alias("dt"), F.lit(1).alias("value")
    )
    numbered_df = add_row_number_by_group(duplicates_df, ["dt"], ["value"], "n")
    assert collect_sorted_rows(numbered_df, "n") == [
        (row_number,) for row_number in range(1, 40_001)
    ]
    assert len(add_row_numbers(duplicates_df, ["value"], "n").inputFiles()) >= 4


@pytest.mark.parametrize("group", ["id % 500", "if(id % 10 > 0, 0, id)"])
def test_row_numbers_match_window_function_for_small_and_skewed_groups(spark, group):
    df = spark.range(2000).selectExpr(f"{group} AS key", "hash(id) AS value")
    expected_df = df.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY value)"
    )
    assert collect_sorted_rows(
        add_row_number_by_group(df, ["key"], ["value"], "n")
    ) == collect_sorted_rows(expected_df)


@fast_settings
@given(st.lists(st.integers(-5, 30), min_size=1))
def test_running_totals_and_quantiles(spark, values):
    df = create_df(spark, "value int", [(value,) for value in values])
    sorted_values = sorted(values)
    totals = collect_sorted_rows(
        running_total(df, ["value"], "value"), "position", "running_total"
    )
    assert totals == list(enumerate(accumulate(sorted_values), 1))
    expected_quantiles = [
        min(v for v in values if 5 * sum(w <= v for w in values) >= k * len(values))
        for k in range(1, 5)
    ]
    assert compute_exact_quantiles(df, F.col("value"), 5) == expected_quantiles


def test_explode_sequence_generates_one_through_limit(spark):
    limits_df = create_df(spark, "last bigint", [(1,), (100,), (101,), (950,)])
    assert collect_sorted_rows(explode_sequence(limits_df, F.col("last"), "n")) == [
        (limit, number)
        for limit in (1, 100, 101, 950)
        for number in range(1, limit + 1)
    ]


def test_deduplication_ranks_nulls_lowest_and_compares_strings_by_code_point(spark):
    rows = [(1, "～", 5), (1, "😀", 5), (1, None, 5), (2, "z", None), (2, "a", -1)]
    assert collect_sorted_rows(
        deduplicate_by_precedence(
            create_df(spark, "id int, text string, at int", rows), ["id"], by=["at"]
        )
    ) == [
        (1, "😀", 5),
        (2, "a", -1),
    ]


def test_lookup_join_splits_skewed_key_between_aggregations_on_join_key(spark):
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 7, id % 1000) AS key", "hash(id) AS payload"
    )
    lookup_df = (
        spark.range(2000)
        .groupBy((F.col("id") % 1000).alias("key"))
        .agg(F.min("id").alias("first"))
    )
    result_df = (
        lookup_join(skewed_df, lookup_df, "key")
        .groupBy("key")
        .agg(F.count("first").alias("n"), F.max("payload"))
    )
    assert sum(row.n for row in result_df.collect()) == 90_000
    assert "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()


def test_lag_and_lead_match_reference_for_skewed_and_regular_keys(spark):
    rng = random.Random(1)
    events = [
        (rng.choice([0, rng.randrange(40)]), rng.randrange(60), rng.randrange(3))
        for _ in range(400)
    ]
    events_df = create_df(spark, "key int, at int, status int", events)
    order_by = ["at", "status"]

    expected = []
    for key, group in groupby(sorted(events), lambda event: event[0]):
        start_times = [
            None,
            *(next(run)[1] for _, run in groupby(group, lambda event: event[2])),
            None,
        ]
        expected += [
            (key, position, *start_times[position - 1 : position + 2])
            for position in range(1, len(start_times) - 1)
        ]
    changes_df = (
        with_lag_and_lead(events_df, ["key"], order_by)
        .filter("NOT status <=> previous.status")
        .select(events_df.columns)
    )
    periods_df = with_lag_and_lead(changes_df, ["key"], order_by)
    assert (
        collect_sorted_rows(
            periods_df.selectExpr(
                "key", "position", "previous.at AS a", "at", "following.at AS b"
            )
        )
        == expected
    )


def test_lag_and_lead_span_range_partitions_for_skewed_key_with_ties(spark):
    skewed_df = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 7, id + 10) AS key", "id % 2 AS at"
    )
    result_df = with_lag_and_lead(skewed_df, ["key"], ["at"]).filter("key = 7")
    times = [None, *[0] * 5_000, *[1] * 5_000, None]
    assert collect_sorted_rows(
        result_df.selectExpr("position", "previous.at AS a", "at", "following.at AS b")
    ) == [
        (position, *times[position - 1 : position + 2]) for position in range(1, 10_001)
    ]


def test_resolves_deep_hierarchies_with_orphans_and_cycles(spark):
    cycles = {30: 31, 31: 32, 32: 30, 33: 30, 34: 34}
    orphans = {40: None, 41: 40, 42: 99}
    parents = {node: node - 1 for node in range(1, 21)} | cycles | orphans
    nodes_df = create_df(spark, "node bigint, parent bigint", parents.items())

    def get_ancestor_path(node):
        visited = [node]
        while parents[visited[-1]] in parents.keys() - visited:
            visited.append(parents[visited[-1]])
        return visited

    def build_expected_row(node):
        terminal_parent = parents[get_ancestor_path(node)[-1]]
        if terminal_parent == 0:
            return (
                node,
                "rooted",
                get_ancestor_path(node)[-1],
                len(get_ancestor_path(node)),
                "/".join(map(str, reversed(get_ancestor_path(node)))),
            )
        return (
            node,
            "cycle" if terminal_parent in parents else "orphan",
            None,
            None,
            None,
        )

    assert collect_sorted_rows(resolve_chains(nodes_df)) == [
        build_expected_row(node) for node in parents
    ]
    assert collect_sorted_rows(ancestors(nodes_df)) == sorted(
        (node, ancestor) for node in parents for ancestor in get_ancestor_path(node)
    )


def test_connected_components_of_long_chains_and_large_star_graphs(spark):
    chain_nodes = random.Random(2).sample(range(100, 164), 64)
    star_edges = [(500, leaf) for leaf in range(300, 400)]
    edges_df = create_df(
        spark,
        "a bigint, b bigint",
        [*pairwise(chain_nodes), *star_edges, (1, 2), (2, 1), (9, 9), (None, 4)],
    )
    expected = (
        dict.fromkeys(chain_nodes, 100)
        | dict.fromkeys([500, *range(300, 400)], 300)
        | {1: 1, 2: 1}
    )
    assert collect_sorted_rows(connected_components(edges_df, "a", "b")) == sorted(
        expected.items()
    )


@pytest.mark.parametrize(
    ("min_shared", "tile_items"), [(1, 4), (2, 4), (3, 4), (2, 64)]
)
def test_pair_counts_are_exact_for_baskets_of_any_size(spark, min_shared, tile_items):
    rng = random.Random(min_shared)
    baskets = [
        sorted(rng.sample(range(30), size))
        for size in [1, 2, 3, 4] * 10 + [5, 9, 9, 20, 30]
    ]
    basket_items = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    df = create_df(spark, "basket int, item bigint", basket_items)
    counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    assert collect_sorted_rows(
        find_frequent_pairs(df, min_shared, tile_items)
    ) == sorted((*pair, count) for pair, count in counts.items() if count >= min_shared)


def test_large_basket_does_not_cause_pair_explosion(spark):
    large_basket_df = spark.range(200_000).selectExpr("0 AS basket", "id AS item")
    small_baskets_df = create_df(
        spark, "basket int, item bigint", [(1, 5), (1, 6), (2, 6), (2, -1)]
    )
    assert collect_sorted_rows(
        find_frequent_pairs(large_basket_df.union(small_baskets_df), 2)
    ) == [(5, 6, 2)]
