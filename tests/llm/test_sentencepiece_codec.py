import random
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows
from tillhouse.llm import queries
from tillhouse.llm.sentencepiece_codec import PieceModel, TrieViterbi, decode, encode


@pytest.fixture(scope="module")
def bpe_path(tokenizer_dir):
    return f"{tokenizer_dir}/piece_bpe_32k.model"


@pytest.fixture(scope="module", params=["bpe", "unigram", "unigram without bytes"])
def model_path(request, bpe_path, tmp_path_factory):
    """Return the path to the public BPE model, or to a unigram model built from its pieces with random scores."""
    if request.param == "bpe":
        return bpe_path
    proto = ModelProto.FromString(Path(bpe_path).read_bytes())
    rng = random.Random(0)
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in proto.pieces[259:]:
        piece.score = -rng.uniform(2, 12)
    if request.param.endswith("bytes"):
        proto.trainer_spec.byte_fallback = False
        del proto.pieces[3:259]
    path = tmp_path_factory.mktemp("model") / "unigram.model"
    path.write_bytes(proto.SerializeToString())
    return str(path)


def test_token_ids_match_sentencepiece_library(spark, model_path):
    reference = SentencePieceProcessor(model_file=model_path)
    model = PieceModel.load(model_path)
    rng = random.Random(1)
    pieces = [piece.replace("▁", " ") for piece in list(model.ids)[::7]] + [
        "\n",
        "𝔘",
        "𝔘𝔙",
    ] * 200
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *("".join(rng.choices(pieces, k=20)) for _ in range(500)),
    ]
    encoded_rows = collect_sorted_rows(
        encode(with_conflicting_columns(documents(spark, texts), "ids"), model),
        "doc_id",
        "ids",
    )
    # A run of one character has several optimal unigram paths that differ only in piece order.
    normalize = list if model.is_bpe else sorted
    assert [normalize(ids) for _, ids in encoded_rows] == [
        normalize(reference.encode(text or "")) for text in texts
    ]


def test_long_and_edge_case_texts_round_trip(spark, bpe_path):
    model = PieceModel.load(bpe_path)
    reference = SentencePieceProcessor(model_file=bpe_path)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        make_prose(200_000),
        *(f"a{' ' * run_length}b{'=' * run_length}" for run_length in range(70)),
    ]
    decoded_df = decode(encode(documents(spark, texts), model), model)
    assert collect_sorted_rows(decoded_df, "doc_id", "text", "ids") == [
        (doc_id, text or "", reference.encode(text or ""))
        for doc_id, text in enumerate(texts)
    ]


def test_verify_flags_round_trip_mismatch(spark, bpe_path):
    verified_df = encode(
        documents(spark, [None, " plain ", "a▁b"]),
        PieceModel.load(bpe_path),
        verify=True,
    )
    assert collect_sorted_rows(verified_df, "doc_id", "round_trip") == [
        (0, True),
        (1, True),
        (2, False),
    ]


def test_shared_prefix_is_scored_once(bpe_path):
    viterbi = TrieViterbi(PieceModel.load(bpe_path))
    words = ["▁inter", "▁internal", "▁internet", "▁it"]
    batch_ids = list(viterbi.encode(words))
    assert viterbi.nodes_visited == len(
        {word[:end] for word in words for end in range(1, len(word) + 1)}
    )
    assert batch_ids == [next(viterbi.encode([word])) for word in words]
    assert [len(np.frombuffer(ids, np.int32)) for ids in batch_ids] == [1, 1, 1, 1]


def test_decode_handles_null_special_and_invalid_ids(spark, bpe_path):
    ids_df = create_df(
        spark,
        "n int, ids array<int>",
        enumerate([None, [], [1, 2], [None], [-1], [10**6], [3 + 0xFF]]),
    )
    assert collect_sorted_rows(
        decode(ids_df, PieceModel.load(bpe_path)), "n", "text"
    ) == list(enumerate([*[""] * 3, *["⁇ "] * 3, "�"]))


def test_all_sample_documents_round_trip(spark, corpus_dir, tokenizer_dir):
    assert collect_sorted_rows(
        queries.sentencepiece_round_trip(spark, corpus_dir)
        .groupBy("round_trip")
        .count()
    ) == [(True, 1000)]


def test_handles_empty_input(spark, bpe_path):
    model = PieceModel.load(bpe_path)
    assert collect_sorted_rows(decode(encode(documents(spark, []), model), model)) == []
