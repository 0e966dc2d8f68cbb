import base64
import random
import re

import pytest
import zstandard

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillhouse.llm import queries
from tillhouse.llm.quality_rules import QualityLimits, fit_limits, evaluate_quality


def reference_word_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = text.split("\n")
    trigrams = [words[start : start + 3] for start in range(len(words) - 2)]
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigrams.count(trigram) > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(
            bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in lines[:i]
            for i, line in enumerate(lines)
        ),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def make_noise(num_words):
    rng = random.Random(0)
    return " ".join(
        base64.b64encode(rng.randbytes(30)).decode() for _ in range(num_words)
    )


def make_boilerplate(num_lines):
    return "\n".join(
        f"https://shop.example/catalogue/products/item?number={i}"
        for i in range(num_lines)
    )


def make_padded_prose(num_words):
    # Synthetic low-quality text, deliberately corrupted with symbol padding.
    return " ".join(f"{word}$$$$$$" for word in make_prose(num_words, seed=500).split())


def test_word_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = ["a", "b", "é#", "<|>", " ", " ", "\n", "\r\n", "\xa0", "\x0b"]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        *("".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(100)),
    ]
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    quality_df = evaluate_quality(
        with_conflicting_columns(documents(spark, texts), "n_words", "kept")
    )
    assert collect_sorted_rows(quality_df, *columns) == [
        (doc_id, *reference_word_metrics(text or ""))
        for doc_id, text in enumerate(texts)
    ]


def test_rules_reject_low_quality_text_and_keep_valid_prose(spark):
    repeated_passage = make_prose(25, seed=1)
    cases = [
        (None, "too_short"),
        (make_prose(49), "too_short"),
        (make_prose(50), None),
        (make_prose(50), None),
        (make_prose(300_000), None),
        (f"{repeated_passage} {make_prose(50)} {repeated_passage}", None),
        (f"{repeated_passage} {make_prose(49)} {repeated_passage}", "repeated_words"),
        (make_boilerplate(200), "repetitive"),
        (make_noise(200), "incompressible"),
        (f"{make_boilerplate(100)} {make_noise(140)}", "bad_chunks"),
        (f"{make_prose(3000)} {make_noise(60)}", None),
    ]
    quality_df = evaluate_quality(documents(spark, [text for text, _ in cases]))
    assert collect_sorted_rows(quality_df, "doc_id", "reason", "kept") == [
        (doc_id, reason, reason is None) for doc_id, (_, reason) in enumerate(cases)
    ]


def test_compression_ratio_covers_full_text_and_bounds_decrease_with_length(spark):
    texts = [make_prose(60), make_prose(50_000)]
    short_row, long_row = collect_sorted_rows(
        evaluate_quality(documents(spark, texts)),
        "doc_id",
        "ratio",
        "min_ratio",
        "max_ratio",
    )
    assert long_row[1] == pytest.approx(
        len(zstandard.compress(texts[1].encode(), 3)) / len(texts[1])
    )
    assert long_row[2] < short_row[2] and long_row[3] < short_row[3]


def test_fitted_limits_reject_heavily_duplicated_outliers(spark):
    padded_text = " ".join(
        f"{word}$$$$$$" for word in make_prose(150, seed=500).split()
    )
    texts = [
        *[padded_text] * 200,
        None,
        make_prose(60),
        make_prose(9000),
        *(make_prose(250 + seed, seed) for seed in range(100)),
    ]
    docs_df = with_conflicting_columns(documents(spark, texts), "ratio", "step")
    assert collect_sorted_rows(
        evaluate_quality(docs_df).filter("NOT kept"), "doc_id"
    ) == [(200,)]
    rejected_df = evaluate_quality(docs_df, limits=fit_limits(docs_df)).filter(
        "NOT kept"
    )
    assert collect_sorted_rows(rejected_df.groupBy("reason").count()) == [
        ("repetitive", 200),
        ("too_short", 1),
    ]


@pytest.mark.parametrize(("short", "long"), [(12, 0), (300, 0), (300, 40)])
def test_long_padded_text_is_rejected_regardless_of_corpus_size(spark, short, long):
    clean_texts = [
        *(make_prose(250 + 7 * seed, seed) for seed in range(short)),
        *(make_prose(8000, seed) for seed in range(long)),
    ]
    docs_df = documents(
        spark, [make_padded_prose(4000), make_prose(20_000), *clean_texts]
    )
    assert evaluate_quality(docs_df).filter("NOT kept").isEmpty()
    rejected_df = evaluate_quality(docs_df, limits=fit_limits(docs_df)).filter(
        "NOT kept"
    )
    assert collect_sorted_rows(rejected_df, "doc_id", "reason") == [(0, "repetitive")]


def test_lower_bounds_extrapolate_beyond_fitted_lengths(spark):
    limits = fit_limits(
        documents(spark, [make_prose(500 + seed, seed) for seed in range(60)])
    )
    docs_df = documents(
        spark,
        [
            make_padded_prose(60),
            make_prose(120),
            make_padded_prose(30_000),
            make_prose(60_000),
        ],
    )
    assert collect_sorted_rows(
        evaluate_quality(docs_df, limits=limits).filter("NOT kept"), "doc_id"
    ) == [(0,), (2,)]


def test_compression_bounds_reject_no_clean_sample_documents(spark, corpus_dir):
    quality_df = queries.document_quality(spark, corpus_dir).join(
        queries.read_table(spark, corpus_dir, "labels"), "doc_id"
    )
    assert quality_df.filter("quality = 1 AND NOT base_failed AND NOT kept").isEmpty()
    assert not quality_df.filter("quality = 0 AND NOT kept").isEmpty()


def test_handles_empty_input(spark):
    assert collect_sorted_rows(evaluate_quality(documents(spark, []))) == []
    assert fit_limits(documents(spark, [])) == QualityLimits()
