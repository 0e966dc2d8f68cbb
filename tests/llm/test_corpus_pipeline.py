from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.texts import EDGE_CASE_TEXTS, make_prose, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows
from tillhouse.llm.packing import assemble_sequences
from tillhouse.llm.queries import packing_layout
from tillhouse.scratch import materialize

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
STAGES = dict(corpus_pipeline.STAGES)

pytestmark = pytest.mark.usefixtures("tokenizer_dir")


def make_document(doc_id, text):
    return doc_id, text, None, None, text and len(text) or None


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    original = make_prose(3000)
    unrelated = make_prose(200, seed=1)
    # The password is a dummy test value.
    texts = [
        "too short",
        original,
        original,
        f"{original} more",
        f"{unrelated} password=9f3a61c07be45d28",
        "spam " * 99,
    ]
    docs = create_df(
        spark,
        SCHEMA,
        [make_document(doc_id, text) for doc_id, text in enumerate(texts)],
    )
    results = list(
        accumulate(
            STAGES.values(),
            lambda df, stage: materialize(stage(spark, df, "")),
            initial=docs,
        )
    )
    assert [
        [row[0] for row in collect_sorted_rows(result)] for result in results[1:4]
    ] == [[1, 2, 3, 4], [1, 3, 4], [1, 4]]
    assert collect_sorted_rows(results[4]) == [
        make_document(1, original),
        make_document(4, f"{unrelated} password=[REDACTED]"),
    ]

    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, str(tmp_path)).drop("ids")
    ) == collect_sorted_rows(packing_layout(results[4]))


def test_packing_stage_preserves_all_tokens(spark, tokenizer_dir):
    rows = [(1, make_prose(3000)), (2, "twice"), (2, "twice"), (None, None)]
    packed = materialize(
        STAGES["best_fit_packing"](
            spark, create_df(spark, SCHEMA, [make_document(*row) for row in rows]), ""
        )
    )
    sequences = {
        sequence_id: np.frombuffer(ids, "<u4").tolist()
        for sequence_id, ids, _ in collect_sorted_rows(assemble_sequences(packed))
    }
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json")
    expected_tokens = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for doc_id, text in rows
    }
    assert sum(map(len, sequences.values())) == sum(
        len(expected_tokens[doc_id]) for doc_id, _ in rows
    )
    for doc_id, start, length, sequence_id, offset in collect_sorted_rows(
        packed, "doc_id", "start", "length", "sequence_id", "offset"
    ):
        assert (
            sequences[sequence_id][offset : offset + length]
            == expected_tokens[doc_id][start : start + length]
        )


@pytest.mark.parametrize(
    ("name", "rows_left"),
    [
        ("quality_rules", 3),
        ("exact_dedup", 11),
        ("ngram_jaccard_join", 12),
        ("secret_scan", 13),
    ],
)
def test_stage_handles_edge_cases_and_preserves_passthrough_columns(
    spark, name, rows_left
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, make_prose(80)),
        *[(50, make_prose(80, seed=1))] * 2,
    ]
    docs = with_conflicting_columns(
        create_df(spark, SCHEMA, [make_document(*row) for row in rows]),
        "kept",
        "ratio",
        "secrets",
        "masked",
    )
    result = STAGES[name](spark, docs, "")
    assert result.dtypes == docs.dtypes
    assert len(collect_sorted_rows(result)) == rows_left and set(
        collect_sorted_rows(result)
    ) <= set(collect_sorted_rows(docs))


def test_handles_empty_input(spark, tmp_path):
    create_df(spark, SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
