import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows
from tillhouse.llm import queries
from tillhouse.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_pieces,
    plan_packing,
)


def reference_packed_sizes(lengths, capacity):
    large_lengths = sorted(
        (length for length in lengths if 3 * length > capacity), reverse=True
    )
    sequences = []
    while large_lengths:
        sequences.append([large_lengths.pop(0)])
        if best_fit := next(
            (
                length
                for length in large_lengths
                if length + sequences[-1][0] <= capacity
            ),
            None,
        ):
            sequences[-1].append(large_lengths.pop(large_lengths.index(best_fit)))
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidates := [
            sequence for sequence in sequences if sum(sequence) + length <= capacity
        ]:
            max(candidates, key=sum).append(length)
        else:
            sequences.append([length])
    return sorted(map(sum, sequences))


def validate_and_get_sizes(placements):
    """Assert that each sequence's pieces are contiguous from offset 0 and return the sorted sequence sizes."""
    end_offsets = Counter()
    for sequence_id, offset, length in sorted(placements):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert sorted(end_offsets) == list(range(len(end_offsets)))
    return sorted(end_offsets.values())


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 20)))
def test_histogram_plan_matches_reference_packing(counts):
    placements = [
        (
            run.first_sequence + sequence_index,
            run.offset + slot * run.length,
            run.length,
        )
        for run in plan_packing(counts, 30)
        for sequence_index in range(run.sequences)
        for slot in range(run.per_sequence)
    ]
    assert Counter(length for _, _, length in placements) == counts
    assert validate_and_get_sizes(placements) == reference_packed_sizes(
        list(Counter(counts).elements()), 30
    )


def test_plan_stays_small_for_trillions_of_pieces():
    assert (
        len(
            plan_packing(
                {length: 10**12 // length + length for length in range(1, 2049)}, 2048
            )
        )
        < 20_000
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_placements_are_independent_of_partitioning_with_skewed_lengths(spark):
    pieces = spark.range(3000).selectExpr(
        "id AS piece", "if(id % 3 = 0, 7, 1 + pmod(hash(id), 64)) AS length"
    )
    baseline, repartitioned = (
        collect_sorted_rows(
            pack_pieces(with_conflicting_columns(df, "offset", "rank", "run"), 64),
            "sequence_id",
            "offset",
            "length",
            "piece",
        )
        for df in (pieces, pieces.repartition(5))
    )
    assert baseline == repartitioned
    assert validate_and_get_sizes(
        placement[:3] for placement in baseline
    ) == reference_packed_sizes([placement[2] for placement in baseline], 64)


@pytest.mark.parametrize(
    ("file", "by_word"),
    [("word_bpe_49k", True), ("word_bpe_49k", False), ("byte_bpe_50k", False)],
)
def test_packed_token_ids_match_tokenizer_output(spark, tokenizer_dir, file, by_word):
    path = f"{tokenizer_dir}/{file}.json"
    texts = [*EDGE_CASE_TEXTS, "a " * 99, "a " * 100, make_prose(100_000)]
    pieces = chunk_documents(
        with_conflicting_columns(documents(spark, texts), "piece", "ids"),
        path,
        100,
        0,
        by_word,
    )
    packed = pack_pieces(pieces, 100)
    sequences = {
        sequence_id: np.frombuffer(ids, "<u4")
        for sequence_id, ids, _ in collect_sorted_rows(assemble_sequences(packed))
    }
    tokens_by_doc = defaultdict(list)
    for doc_id, start, length, sequence_id, offset in collect_sorted_rows(
        packed, "doc_id", "start", "length", "sequence_id", "offset"
    ):
        assert start == len(tokens_by_doc[doc_id]) and start % 100 == 0
        tokens_by_doc[doc_id] += sequences[sequence_id][
            offset : offset + length
        ].tolist()
    tokenizer = Tokenizer.from_file(path)
    assert list(tokens_by_doc.values()) == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]


def test_duplicate_rows_and_null_ids_get_distinct_offsets(spark, tokenizer_dir):
    docs = create_df(
        spark, "doc_id bigint, text string", [(1, None), (1, None), (None, None)]
    )
    assert collect_sorted_rows(queries.packing_layout(docs), "offset", "ids_crc32") == [
        (offset, zlib.crc32(bytes(4))) for offset in range(3)
    ]


def test_sample_packing_is_within_one_percent_of_optimal(
    spark, corpus_dir, tokenizer_dir
):
    sizes = validate_and_get_sizes(
        collect_sorted_rows(
            queries.packed_sequences(spark, corpus_dir),
            "sequence_id",
            "offset",
            "length",
        )
    )
    assert max(sizes) <= 2048 and len(sizes) <= 1.01 * sum(sizes) / 2048


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_pieces(create_df(spark, "length bigint", [(length,)]), 10)


def test_handles_empty_input(spark, tokenizer_dir):
    assert collect_sorted_rows(queries.packing_layout(documents(spark, []))) == []
