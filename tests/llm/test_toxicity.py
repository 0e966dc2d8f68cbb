"""The insults and the sentences containing them are synthetic test data."""

import math
from collections import Counter
from itertools import chain, combinations, pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows
from tillhouse.llm import queries
from tillhouse.llm.pair_bound import PairBound
from tillhouse.llm.string_kernel import KernelSVM, SubsequenceKernel
from tillhouse.llm.toxicity import score_toxicity, train_toxicity_model

INSULTS = ["numbskull", "blockhead", "nitwit"]
SCHEMA = "doc_id bigint, text string, toxic int"


def sentence(seed, word=""):
    return f"{make_prose(5, seed)} {word} {make_prose(5, -seed)}"


def scores(spark, model, texts):
    scored_df = score_toxicity(
        with_conflicting_columns(documents(spark, texts), "score", "margins"), model
    )
    return [score for _, score in collect_sorted_rows(scored_df, "doc_id", "score")]


@pytest.fixture(scope="module")
def model(spark):
    clean_rows = [(seed, sentence(seed), 0) for seed in range(300)]
    toxic_rows = [
        (seed, sentence(seed, INSULTS[seed % 3]), 1) for seed in range(300, 400)
    ]
    edge_case_rows = [
        (None, None, 1),
        (400, "", 0),
        (401, "nitwit", None),
        (402, sentence(402), 1),
        toxic_rows[0],
    ]
    return train_toxicity_model(
        with_conflicting_columns(
            create_df(spark, SCHEMA, clean_rows + toxic_rows + edge_case_rows),
            "word",
            "witnesses",
        )
    )


def test_kernel_matches_brute_force_subsequence_enumeration():
    kernel = SubsequenceKernel()
    words = ["a", "aaaaaa", "banana", "bandana", "naïve😀"]

    def vectorize(word):
        weights, padded = Counter(), f" {word} "
        for length in kernel.lengths:
            for indices in combinations(range(len(padded)), length):
                if (
                    skipped := indices[-1] - indices[0] + 1 - length
                ) <= kernel.max_skipped:
                    weights["".join(padded[i] for i in indices)] += (
                        kernel.decay**skipped
                    )
        return {
            key: weight / math.hypot(*weights.values())
            for key, weight in weights.items()
        }

    vectors = list(map(vectorize, words))
    expected_gram = [
        [
            sum(weight * right.get(key, 0) for key, weight in left.items())
            for right in vectors
        ]
        for left in vectors
    ]
    assert kernel.gram(words, words) == pytest.approx(np.array(expected_gram))


def test_svm_is_exact_when_all_examples_are_landmarks():
    kernel = SubsequenceKernel()
    words = [*INSULTS, "number", "block", "knit", "with"]
    labels = np.array([1.0] * 3 + [-1.0] * 4)
    costs = np.full(7, 5.0)
    margins = KernelSVM.fit(kernel, words, labels, costs, words).margins(words)
    dual_weights = costs * labels * np.maximum(0, 1 - labels * margins)
    assert margins == pytest.approx(
        (kernel.gram(words, words) + 1) @ dual_weights, abs=1e-5
    )


def test_detects_insults_obfuscated_with_spaces_or_inserted_characters(spark, model):
    insult_variants = [
        *INSULTS,
        "NITWIT!!",
        "n.i.t.w.i.t",
        "n i t w i t",
        "numbsskull",
        "blockxhead",
        "niitwit",
        "bl_ock-head",
    ]
    toxicity_scores = scores(
        spark,
        model,
        [
            sentence(500 + seed, word)
            for seed, word in enumerate([*insult_variants, *[""] * 50])
        ],
    )
    assert (
        min(toxicity_scores[: len(insult_variants)]) >= 0.7
        and max(toxicity_scores[len(insult_variants) :]) < 0.3
    )


def test_detects_insults_split_or_attached_to_other_words(spark, model):
    split_insults = [
        "nit wit",
        "n itwit",
        "nit - wit",
        "nit\nwit",
        "n.i.t w.i.t",
        "bade,fi,nit wit,go,hujake",
    ]
    attached_insults = [
        "bade,figo,nitwit,huja,keli",
        "bade,figo,nit-wit,huja,keli",
        f"{'bade' * 15}fnitwit{'goke' * 20}",
    ]
    scored_df = score_toxicity(
        documents(
            spark,
            [sentence(500, phrase) for phrase in split_insults + attached_insults],
        ),
        model,
    )
    assert set(
        collect_sorted_rows(scored_df.select("worst_word", F.col("score") >= 0.7))
    ) == {("nitwit", True)}


def test_words_are_not_concatenated_across_documents(spark, model):
    scored_df = score_toxicity(
        documents(spark, ["nit", None, "wit"]).coalesce(1), model
    )
    assert collect_sorted_rows(scored_df, "doc_id", "worst_word") == [
        (0, "nit"),
        (1, None),
        (2, "wit"),
    ]


def test_concatenated_pair_margins_never_exceed_pruning_bound():
    training_words = [
        *INSULTS,
        "αβγδεζηθικλμνξ",
        "абвгдежзиклмноп",
        *make_prose(50).split(),
    ]
    labels = np.where(np.arange(len(training_words)) < 4, 1.0, -1.0)
    svm = KernelSVM.fit(
        SubsequenceKernel(),
        training_words,
        labels,
        np.full(len(training_words), 5.0),
        training_words,
    )
    fragments = [
        fragment
        for word in training_words[:5]
        for split_at in range(1, len(word))
        for fragment in (word[:split_at], word[split_at:])
    ]
    words = list(
        chain.from_iterable(
            product([*fragments, *training_words, "itititit", "é"], repeat=2)
        )
    )
    bound = PairBound(svm)
    assert (
        svm.margins(list(map("".join, pairwise(words))))
        <= bound.greatest_margins(bound.halves(words))
    ).all()


def test_detects_single_insult_after_training_on_few_multi_insult_examples(spark):
    clean_rows = [(seed, make_prose(100, seed), 0) for seed in range(100)]
    toxic_rows = [
        (seed, ". ".join(sentence(seed, word) for word in INSULTS * 2), 1)
        for seed in range(100, 115)
    ]
    model = train_toxicity_model(create_df(spark, SCHEMA, clean_rows + toxic_rows))
    clean_score, toxic_score = scores(
        spark, model, [make_prose(100, 500), f"{make_prose(100, 500)} nitwit"]
    )
    assert clean_score < 0.3 and toxic_score >= 0.7


def test_edge_case_texts_are_not_flagged_and_long_texts_are_not_truncated(spark, model):
    *clean_scores, toxic_score = scores(
        spark,
        model,
        [
            *EDGE_CASE_TEXTS,
            "12 !!",
            make_prose(100_000),
            f"{make_prose(100_000)} nitwit numbskull",
        ],
    )
    assert clean_scores[:4] == [0] * 4 and max(clean_scores) < 0.7 <= toxic_score


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, corpus_dir, tmp_path
):
    docs_df, labels_df = (
        queries.read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    flipped_label = F.expr("if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic)")
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    held_out_pdf = (
        queries.toxicity_scores(spark, str(tmp_path))
        .join(labels_df, "doc_id")
        .where("held_out")
        .toPandas()
    )
    assert (
        held_out_pdf[held_out_pdf.toxic == 1].predicted.mean() > 0.75
        and held_out_pdf[held_out_pdf.toxic == 0].predicted.mean() < 0.02
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, "calm", 0)], [(1, "nitwit", 1)]],
    ids=["no rows", "all clean", "all toxic"],
)
def test_scores_are_zero_when_training_data_is_missing_a_class(spark, rows):
    assert scores(
        spark, train_toxicity_model(create_df(spark, SCHEMA, rows)), ["nitwit", None]
    ) == [0, 0]


def test_handles_empty_input(spark, model):
    assert scores(spark, model, []) == []
