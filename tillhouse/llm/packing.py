"""Packing documents into training sequences by large-item matching and best fit.

No sequence can hold three pieces of more than a third of its capacity, so those are matched in pairs:
the longest takes the longest that still fits. The shorter pieces follow, longest first, each into the
tightest gap that holds it.

Pieces of one length are interchangeable, so the plan is worked out from the count of each length. It
is the plan that a single pass over the whole corpus would make, and its size depends on the capacity
alone. Each piece then finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import os
from array import array
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillhouse.llm.columns import make_temp_column_name, encode_utf8
from tillhouse.llm.workers import (
    WordCache,
    batch_by_size,
    split_words,
    with_computed_columns,
)
from tillhouse.operators.numbering import add_row_number_by_group
from tillhouse.scratch import materialize

ID_BYTES = 4
_ENCODE_BATCH_CHARS = 1 << 12


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    by_word: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, add ``end_id``, and cut only what exceeds ``capacity`` into pieces of that size.

    Returns the id with ``piece`` (from 0), ``start`` (the document's tokens before it), ``length`` and
    ``ids``, which holds little-endian unsigned 32-bit numbers. A null or empty text is ``end_id`` alone. Every
    row is a document, whether or not its id is null or repeated. Other columns are ignored.

    ``by_word`` encodes each distinct word once, which is several times faster. Set it only for a
    tokenizer that marks the end of every run of letters and drops white space; the ids are then the same.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        _BroadcastTokenizer(Tokenizer.from_file(tokenizer_path).to_str())
    )
    ending = array("I", [end_id]).tobytes()
    piece_bytes = capacity * ID_BYTES

    def cut(text_slices: Iterator[list[bytes]]) -> Iterator[list[tuple]]:
        encoder = shared.value.encoder
        cache = shared.value.cache
        for block in text_slices:
            texts = [text.decode(errors="replace") for text in block]
            bodies = (
                cache.join(split_words(texts)) if by_word else encoder.encode(texts)
            )
            documents = (body + ending for body in bodies)
            yield [
                (
                    [
                        ids[at : at + piece_bytes]
                        for at in range(0, len(ids), piece_bytes)
                    ],
                )
                for ids in documents
            ]

    tokenized = with_computed_columns(
        docs.select(id_col, text_col),
        encode_utf8(text_col),
        "pieces array<binary>",
        cut,
    )
    return tokenized.select(
        id_col, F.posexplode("pieces").alias("piece", "ids")
    ).select(
        id_col,
        "piece",
        (F.col("piece").cast("bigint") * capacity).alias("start"),
        (F.length("ids") / ID_BYTES).cast("bigint").alias("length"),
        "ids",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, tag_col: str | None = None
) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, both gapless from 0, replacing columns of those names.

    Each row needs a ``length`` from 1 to ``capacity``; anything else, null included, is refused. Pieces of
    one length take their places in an order set by their content, so partitioning does not affect the result.
    ``tag_col`` names a column that is no part of that content.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    fitting_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(pieces.groupBy(fitting_length).count().collect())
    if None in counts:
        raise ValueError(f"every piece needs a length from 1 to {capacity}")

    # A plan has a few ranges of sequences per length, so its size is bounded by the capacity.
    run_type = pa.struct([(name, pa.int64()) for name in PlacementRun._fields])
    plan = pieces.sparkSession.createDataFrame(
        pa.table({"run": pa.array(plan_packing(counts, capacity), run_type)})
    )
    wrapped = pieces.select(F.struct("*").alias("piece"), "length")
    content = F.col("piece").dropFields(tag_col) if tag_col else F.col("piece")
    ranked = add_row_number_by_group(wrapped, ["length"], [F.xxhash64(content)], "rank")
    run = F.col("run")
    index = F.col("rank") - 1 - run["pieces_before"]
    in_run = (F.col("length") == run["length"]) & index.between(
        0, run["sequences"] * run["per_sequence"] - 1
    )
    return ranked.join(F.broadcast(plan), in_run).select(
        "piece.*",
        (
            run["first_sequence"] + F.call_function("div", index, run["per_sequence"])
        ).alias("sequence_id"),
        (run["offset"] + index % run["per_sequence"] * run["length"]).alias("offset"),
    )


def pack_with_ids(pieces: DataFrame, capacity: int) -> DataFrame:
    """Like ``pack_pieces``, but places are found without the ``ids``, which are thus stored and shuffled only once."""
    tag = make_temp_column_name(pieces, "tag")
    tagged = materialize(pieces.withColumn(tag, F.monotonically_increasing_id()))
    places = pack_pieces(tagged.drop("ids"), capacity, tag)
    # Hashing the narrow side lets the ids stream past it unsorted.
    return places.hint("shuffle_hash").join(tagged.select(tag, "ids"), tag).drop(tag)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Per ``sequence_id``, its ``ids`` end to end and the ``offsets`` at which its pieces begin."""
    in_order = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(
        in_order["ids"], F.lit(b""), lambda so_far, ids: F.concat(so_far, ids)
    )
    return packed.groupBy("sequence_id").agg(
        joined.alias("ids"), in_order["offset"].alias("offsets")
    )


@dataclass(frozen=True)
class _BroadcastTokenizer:
    """A tokenizer to broadcast. Each worker's copy remembers the words it has encoded for as long as the job runs."""

    definition: str

    @cached_property
    def encoder(self) -> _Encoder:
        return _Encoder(self.definition)

    @cached_property
    def cache(self) -> WordCache:
        return WordCache(self.encoder.encode_words)


class _Encoder:
    """A tokenizer that gives ids as bytes, and never pads or truncates."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # A task has one core.
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._is_end = np.zeros(max(vocabulary.values()) + 1, bool)
        self._is_end[
            [
                number
                for token, number in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        for batch in batch_by_size(texts, _ENCODE_BATCH_CHARS):
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield array("I", encoding.ids).tobytes()

    def encode_words(self, words: list[str]) -> Iterator[bytes]:
        """Like ``encode``. Half the cost of a short text is fixed, so plain words go many to a text."""
        for batch in batch_by_size(words, _ENCODE_BATCH_CHARS):
            found = self._encode_together(
                [word for word in batch if word.rstrip(".,").isalpha()]
            )
            others = [word for word in batch if word not in found]
            found.update(zip(others, self.encode(others)))
            yield from map(found.__getitem__, batch)

    def _encode_together(self, words: list[str]) -> dict[str, bytes]:
        """Letters have one end mark, and punctuation after them another. Any further mark voids the attempt."""
        (ids,) = self.encode([" ".join(words)])
        ends = (
            np.flatnonzero(self._is_end[np.frombuffer(ids, np.uint32)]) + 1
        ) * ID_BYTES
        marks = np.cumsum([2 if word[-1] in ".," else 1 for word in words])
        if not words or len(ends) != marks[-1]:
            return {}
        return dict(
            zip(
                words,
                (
                    ids[start:end]
                    for start, end in pairwise([0, *ends[marks - 1].tolist()])
                ),
            )
        )


class PlacementRun(NamedTuple):
    """The next pieces of one length go, ``per_sequence`` each, to consecutive sequences at ``offset``."""

    length: int
    pieces_before: int
    first_sequence: int
    sequences: int
    per_sequence: int
    offset: int


class _SequenceRange(NamedTuple):
    """Consecutive sequences that have the same room left."""

    gap: int
    first: int
    size: int


def plan_packing(counts: Mapping[int, int], capacity: int) -> list[PlacementRun]:
    """Places for all pieces, given how many there are of each length."""
    plan = _PackingPlan(counts, capacity)
    lengths = sorted(counts, reverse=True)
    large = [length for length in lengths if 3 * length > capacity]
    for position, length in enumerate(large):
        plan.match(
            length,
            [partner for partner in large[position:] if length + partner <= capacity],
        )
    for length in lengths[len(large) :]:
        plan.best_fit(length)
    return plan.runs


class _PackingPlan:
    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.runs: list[PlacementRun] = []
        self._counts = counts
        self._waiting = Counter(counts)
        self._capacity = capacity
        self._open: list[_SequenceRange] = []
        self._sequences = 0

    def match(self, length: int, partners: list[int]) -> None:
        """Open a sequence for each waiting piece of ``length``, shared with the first of ``partners`` that is left."""
        for partner in partners:
            waiting = self._waiting[length]
            if pairs := (
                waiting // 2
                if partner == length
                else min(waiting, self._waiting[partner])
            ):
                insort(
                    self._open,
                    self._place(self._place(self._new(pairs), length, 1), partner, 1),
                )
        if singles := self._waiting[length]:
            insort(self._open, self._place(self._new(singles), length, 1))

    def best_fit(self, length: int) -> None:
        """The tightest gap stays the tightest while it holds another piece, so it takes as many as fit."""
        while waiting := self._waiting[length]:
            tightest = bisect_left(self._open, (length,))
            if tightest < len(self._open):
                target = self._open.pop(tightest)
            else:
                target = self._new(max(1, waiting // (self._capacity // length)))
            per_sequence = min(target.gap // length, waiting)
            filled = min(target.size, waiting // per_sequence)
            insort(
                self._open,
                self._place(target._replace(size=filled), length, per_sequence),
            )
            if filled < target.size:
                insort(
                    self._open,
                    _SequenceRange(
                        target.gap, target.first + filled, target.size - filled
                    ),
                )

    def _new(self, size: int) -> _SequenceRange:
        self._sequences += size
        return _SequenceRange(self._capacity, self._sequences - size, size)

    def _place(
        self, target: _SequenceRange, length: int, per_sequence: int
    ) -> _SequenceRange:
        placed = self._counts[length] - self._waiting[length]
        self.runs.append(
            PlacementRun(
                length,
                placed,
                target.first,
                target.size,
                per_sequence,
                self._capacity - target.gap,
            )
        )
        self._waiting[length] -= target.size * per_sequence
        return target._replace(gap=target.gap - length * per_sequence)
