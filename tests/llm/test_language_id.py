import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import SYLLABLES, documents, make_prose, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows
from tillhouse.llm import queries
from tillhouse.llm.language_id import (
    Lattice,
    identify_language,
    build_piece_matcher,
    read_vocabulary,
    train_language_model,
)

# Synthetic languages. The first two share an alphabet, so only multi-character subword pieces distinguish them.
LANGUAGES = {
    "open": SYLLABLES,
    "closed": [syllable[::-1] for syllable in SYLLABLES],
    "runic": list("ᚠᚢᚦᚨᚱᚲ"),
}
SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return read_vocabulary(f"{tokenizer_dir}/piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(spark, vocabulary):
    rows = [
        (seed, make_prose(200, seed, LANGUAGES[lang]), lang)
        for lang in LANGUAGES
        for seed in range(10)
    ]
    edge_case_rows = [
        (None, None, "open"),
        (1, "12 34", "silent"),
        (2, "unlabelled", None),
        rows[0],
    ]
    return train_language_model(
        with_conflicting_columns(
            create_df(spark, SCHEMA, rows + edge_case_rows), "word", "language"
        ),
        vocabulary,
    )


def test_lattice_sums_over_all_segmentations():
    pieces = [b" ", b"a", b"b", b" a", b"ab", b"ba", b"aba"]
    words = ["a", "abab", "baaba"]
    log_probs = np.log(np.random.default_rng(0).dirichlet(np.ones(len(pieces)), 2).T)

    def enumerate_paths(suffix):
        prefix_ids = [
            piece_id
            for piece_id, piece in enumerate(pieces)
            if suffix.startswith(piece)
        ]
        return (
            [
                [prefix_id, *path]
                for prefix_id in prefix_ids
                for path in enumerate_paths(suffix[len(pieces[prefix_id]) :])
            ]
            if suffix
            else [[]]
        )

    lattice = Lattice(build_piece_matcher(pieces), words)
    expected_counts = np.zeros(len(pieces))
    for word, log_likelihoods in zip(
        words, lattice.log_likelihoods(log_probs), strict=True
    ):
        paths = enumerate_paths(f" {word}".encode())
        assert np.exp(log_likelihoods) == pytest.approx(
            sum(np.exp(log_probs[path].sum(axis=0)) for path in paths)
        )
        for path in paths:
            np.add.at(
                expected_counts,
                path,
                math.exp(log_probs[path, 0].sum() - log_likelihoods[0]),
            )
    assert np.bincount(
        lattice.pieces, lattice.edge_shares(log_probs[lattice.pieces, 0])
    ) == pytest.approx(expected_counts)


def test_identifies_language_of_unseen_texts(spark, model):
    rows = [
        (seed, make_prose(12, seed, LANGUAGES[lang]).upper(), lang)
        for lang in LANGUAGES
        for seed in range(100, 130)
    ]
    predictions = identify_language(
        with_conflicting_columns(create_df(spark, SCHEMA, rows), "score", "lang_pred"),
        model,
    )
    assert model.languages == sorted(LANGUAGES)
    assert predictions.where(
        "lang_pred = lang AND score BETWEEN 0.5 AND 1"
    ).count() == len(rows)


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, model
):
    mixed_language_text = (
        f"{make_prose(20_000)} {make_prose(80_000, 1, LANGUAGES['closed'])}"
    )
    texts = [None, "", " 12 ² Ⅷ _ ́😀", mixed_language_text, "ᚠ" * 5_000]
    predictions = collect_sorted_rows(
        identify_language(documents(spark, texts), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert [row[1:] for row in predictions] == [
        *[("und", 0)] * 3,
        ("closed", 1),
        ("runic", 1),
    ]


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, corpus_dir, tokenizer_dir, tmp_path
):
    docs = queries.read_table(spark, corpus_dir, "documents")
    masked_lang = F.expr("if(crc32(string(doc_id)) % 4 = 2, 'leaked', lang)")
    docs.withColumn("lang", masked_lang).write.parquet(f"{tmp_path}/documents.parquet")
    result = (
        queries.document_languages(spark, str(tmp_path))
        .join(docs, "doc_id")
        .where("held_out")
        .toPandas()
    )
    assert "leaked" not in set(result.lang_pred)
    assert (result.lang_pred == result.lang).mean() > 0.97


def test_model_trained_on_empty_input_predicts_undetermined(spark, vocabulary):
    empty_df = create_df(spark, SCHEMA, [])
    model = train_language_model(empty_df, vocabulary)
    assert collect_sorted_rows(identify_language(empty_df, model)) == []
    assert collect_sorted_rows(
        identify_language(documents(spark, ["word"]), model), "lang_pred", "score"
    ) == [("und", 0)]
