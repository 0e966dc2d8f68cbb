import pytest
from pyspark.sql import functions as F

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, create_df, collect_sorted_rows
from tillhouse.llm import queries, sieve
from tillhouse.llm.columns import hash128
from tillhouse.llm.exact_dedup import mark_duplicates
from tillhouse.statements import load_statement

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_query_matches_reference_sql(spark, corpus_dir):
    assert_matches_sql(
        queries.exact_duplicates(spark, corpus_dir),
        load_statement("exact_duplicates"),
        corpus_dir,
    )


@pytest.mark.parametrize(
    "content_hash",
    [hash128, lambda content: F.length(content) % 2],
    ids=["real", "colliding"],
)
@pytest.mark.parametrize(("keep", "best"), [("smallest", min), ("largest", max)])
def test_groups_by_byte_equality_despite_hash_collisions(
    spark, content_hash, keep, best
):
    long_text = make_prose(200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "é",
        "é",
        "One",
        "one ",
        "one",
        long_text,
        long_text + "!",
        long_text,
    ]
    groups = [
        [doc_id for doc_id, other in enumerate(texts) if (other or "") == (text or "")]
        for text in texts
    ]
    marked = mark_duplicates(
        documents(spark, texts), keep=keep, content_hash=content_hash
    )
    assert collect_sorted_rows(marked, *RESULT_COLUMNS) == [
        (n, best(group), len(group), n == best(group)) for n, group in enumerate(groups)
    ]


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_keeps_one_row_per_group_and_ranks_null_ids_last(spark, keep):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b")]
    marked = mark_duplicates(
        with_conflicting_columns(
            create_df(spark, "doc_id bigint, text string", rows), "kept", "claim"
        ),
        keep=keep,
    )
    assert collect_sorted_rows(marked, *RESULT_COLUMNS) == [
        (None, None, 2, False),
        (None, None, 2, True),
        (None, 1, 3, False),
        (1, 1, 3, False),
        (1, 1, 3, True),
    ]
    assert set(collect_sorted_rows(marked, "claim", "row", "`a.b`")) == {("extra",) * 3}


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "filter_words", [1, 1 << 20], ids=["full filter", "sparse filter"]
)
def test_keeps_unique_texts_despite_prefilter_false_positives(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(sieve, "_FILTER_WORDS", filter_words)
    docs = spark.range(3000, numPartitions=8).selectExpr(
        "id AS doc_id", "string(id % 2000) AS text"
    )
    assert collect_sorted_rows(mark_duplicates(docs), *RESULT_COLUMNS) == [
        (n, n % 2000, 2 if n % 2000 < 1000 else 1, n < 2000) for n in range(3000)
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_handles_skewed_duplicate_group(spark):
    docs = spark.range(30_000, numPartitions=8).selectExpr(
        "id AS doc_id", "if(id % 3 = 1, 'copy', string(id)) AS text"
    )
    assert collect_sorted_rows(
        mark_duplicates(docs).groupBy("group_size", "kept").count()
    ) == [
        (1, True, 20_000),
        (10_000, False, 9_999),
        (10_000, True, 1),
    ]


def test_handles_empty_input(spark):
    assert collect_sorted_rows(mark_duplicates(documents(spark, []))) == []
