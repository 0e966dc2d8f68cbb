"""Queries that run each operator on a full table with production settings.

The data directory holds ``documents``, ``labels``, ``pages`` and ``conversations`` as Parquet. Tokenizer files are
read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import sentencepiece_codec
from tillhouse.llm.chat_formatting import rotate_perspectives
from tillhouse.llm.columns import text_or_empty
from tillhouse.llm.exact_dedup import mark_duplicates
from tillhouse.llm.html_extraction import extract_main_text, train_extractor
from tillhouse.llm.jaccard_join import SimilarityConfig, link_documents
from tillhouse.llm.language_id import (
    identify_language,
    read_vocabulary,
    train_language_model,
)
from tillhouse.llm.packing import chunk_documents, pack_pieces, pack_with_ids
from tillhouse.llm.quality_rules import fit_limits, evaluate_quality
from tillhouse.llm.sampling import sample_per_class
from tillhouse.llm.secret_scan import EXAMPLE, LIVE, RULES, find_secrets
from tillhouse.llm.sieve import semi_join
from tillhouse.llm.toxicity import TrainingConfig, score_toxicity, train_toxicity_model
from tillhouse.scratch import materialize

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
TOXICITY_THRESHOLD = 0.7

_PIECE_MODEL = "piece_bpe_32k.model"
_WORD_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and mark the largest id in each group as kept."""
    marked_df = mark_duplicates(_texts(spark, data_dir), keep="largest")
    checksum = F.sha2(text_or_empty("text"), 256)
    return marked_df.select(
        "doc_id", "keep_id", "group_size", "kept", checksum.alias("text_sha256")
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted_df = extract_main_text(pages, train_extractor(pages))
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, treating sources as owners and documents as repositories.

    Spans cover the full match, including the keyword, for base rules and only the value for other rules.
    ``value_sha256`` is computed like ``base_sha256``, but from the value-only spans.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    base_kinds = [rule.kind for rule in RULES if rule.base]

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda finding: finding[field].isin(*values))

    def serialize(findings: Column) -> Column:
        entries = F.transform(
            findings,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    def build_span(finding: Column) -> Column:
        start = F.when(
            finding["kind"].isin(base_kinds), finding["match_start"]
        ).otherwise(finding["start"])
        rule_position = F.array_position(
            F.lit([rule.kind for rule in RULES]), finding["kind"]
        )
        other_fields = (finding[name].alias(name) for name in ("end", "kind"))
        return F.struct(
            start.alias("start"), rule_position.alias("rule"), *other_fields
        )

    def format_spans(findings: Column) -> Column:
        return serialize(F.sort_array(F.transform(findings, build_span)))

    return find_secrets(docs, owner_col="source", repository_col="doc_id").select(
        "doc_id",
        *(
            F.size(filter_findings("kind", kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_findings("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        *(
            format_spans(filter_findings("verdict", verdict)).alias(f"{verdict}_spans")
            for verdict in (LIVE, EXAMPLE)
        ),
        F.sha2(serialize(filter_findings("kind", *base_kinds)), 256).alias(
            "value_sha256"
        ),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, compression ratio and quality filter result."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    detail_cols = ["reason", "ratio", "repetitive_share", "incompressible_share"]
    docs = _texts(spark, data_dir)
    return evaluate_quality(docs, limits=fit_limits(docs)).select(
        "doc_id", *count_cols, "base_failed", "kept", *detail_cols
    )


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether they decode to the original text."""
    model = sentencepiece_codec.PieceModel.load(
        _get_tokenizer_path(tokenizer_dir, _PIECE_MODEL)
    )
    encoded_df = sentencepiece_codec.encode(_texts(spark, data_dir), model, verify=True)
    return encoded_df.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "ids", "round_trip"
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once per participant, with the spans to train on."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document, or chunk of a long document, in packed 2,048-token sequences."""
    return packing_layout(_texts(spark, data_dir), tokenizer_dir)


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Chunk and pack ``docs``, replacing each chunk's token ids with a checksum to avoid shuffling them."""
    return pack_pieces(_build_pieces(docs, tokenizer_dir).drop("ids"), SEQUENCE_TOKENS)


def packed_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the rows of ``packing_layout`` with each chunk's token ``ids``."""
    return pack_with_ids(_build_pieces(docs, tokenizer_dir), SEQUENCE_TOKENS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. A third of the labels are held out of training."""
    docs = _texts(spark, data_dir)
    is_held_out = _in_fold(1, of=3)
    train_df = (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out)
        .select("doc_id", "toxic")
    )
    # Sample before the join to avoid shuffling labelled texts that are not used for training.
    labels = materialize(
        sample_per_class(
            train_df, F.col("toxic"), F.col("doc_id"), TrainingConfig().texts_per_label
        )
    )
    model = train_toxicity_model(
        semi_join(docs, F.col("doc_id"), labels).join(labels, "doc_id")
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "worst_word",
    )


def document_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    is_held_out = _in_fold(2, of=4)
    model = train_language_model(
        docs.filter(~is_held_out),
        read_vocabulary(_get_tokenizer_path(tokenizer_dir, _PIECE_MODEL)),
    )
    return identify_language(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents linked by at least 85% Jaccard similarity on four-word shingles."""
    return link_documents(
        _texts(spark, data_dir), SimilarityConfig(width=4, percent=85)
    ).drop("set_id")


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _build_pieces(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer_path = _get_tokenizer_path(tokenizer_dir, _WORD_TOKENIZER)
    chunks_df = chunk_documents(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT, by_word=True
    )
    return chunks_df.withColumn("ids_crc32", F.crc32("ids"))


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold


def _get_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
