import pytest
from pyspark.sql import functions as F

from tests.support import create_df, collect_sorted_rows
from tillhouse.llm import sieve
from tillhouse.llm.sampling import sample_per_class
from tillhouse.llm.workers import WordCache, split_words


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "filter_words", [1, 1 << 20], ids=["full filter", "sparse filter"]
)
def test_prefiltered_joins_match_standard_joins(spark, monkeypatch, filter_words):
    monkeypatch.setattr(sieve, "_FILTER_WORDS", filter_words)
    left_df = create_df(
        spark, "n int", [(None,), (3,), *((key,) for key in range(2000))]
    )
    lookup_df = spark.range(0, 1000, 3).selectExpr("id AS n", "-id AS value")
    assert collect_sorted_rows(
        sieve.semi_join(left_df, F.col("n"), lookup_df)
    ) == collect_sorted_rows(left_df.join(lookup_df, "n", "left_semi"))
    assert collect_sorted_rows(
        sieve.anti_join(left_df, F.col("n"), lookup_df)
    ) == collect_sorted_rows(left_df.join(lookup_df, "n", "left_anti"))
    assert collect_sorted_rows(
        sieve.left_join(left_df, F.col("n"), lookup_df)
    ) == collect_sorted_rows(left_df.join(lookup_df, "n", "left"))


def test_stratified_sample_keeps_all_rare_class_rows_and_ignores_partitioning(spark):
    labeled_df = spark.range(10_000).selectExpr(
        "id", "CASE WHEN id < 50 THEN 'rare' WHEN id > 99 THEN 'common' END AS label"
    )
    sample, repartitioned_sample = (
        collect_sorted_rows(sample_per_class(df, F.col("label"), F.col("id"), 200))
        for df in (labeled_df, labeled_df.repartition(3))
    )
    labels = [label for _, label in sample]
    assert sample == repartitioned_sample and None not in labels
    assert labels.count("rare") == 50 and 150 < labels.count("common") < 250


@pytest.mark.parametrize(("max_bytes", "second_call"), [(1000, ["c"]), (0, ["a", "c"])])
def test_word_cache_computes_misses_in_sorted_order_and_evicts_when_full(
    max_bytes, second_call
):
    calls = []

    def encode_uppercase(words):
        calls.append(words)
        return [word.upper().encode() for word in words]

    cache = WordCache(encode_uppercase, max_bytes)
    assert cache.join(split_words(["b a\tb", ""])) == [b"BAB", b""]
    assert cache.join(split_words(["c a"])) == [b"CA"]
    assert calls == [["", "a", "b"], second_call]
