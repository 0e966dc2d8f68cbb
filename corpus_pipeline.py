"""Turn raw documents into packed training sequences using five ``tillhouse.llm`` operators.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns, regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.exact_dedup import mark_duplicates
from tillhouse.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from tillhouse.llm.quality_rules import fit_limits, evaluate_quality
from tillhouse.llm.queries import packed_tokens, read_table
from tillhouse.llm.secret_scan import find_secrets, redacted
from tillhouse.scratch import materialize

_STAGE_INPUT_COLUMNS = ("doc_id", "text", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or incompressible. Null and empty texts count as too short."""
    return _restore_columns(
        evaluate_quality(
            _alias_passthrough_columns(docs), limits=fit_limits(docs)
        ).filter("kept"),
        docs,
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the smallest id. Null text is treated as empty, and null ids sort last."""
    return _restore_columns(
        mark_duplicates(_alias_passthrough_columns(docs)).filter("kept"), docs
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each connected component.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 80%.
    Rows with no words or a null id are kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(width=5, percent=80))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars`` for the changed rows.

    Example credentials shared by many sources are not redacted. No rows are dropped.
    """
    scanned = find_secrets(
        _alias_passthrough_columns(docs), owner_col="source", repository_col="doc_id"
    )
    masked = scanned.withColumn("masked", redacted(F.col("text"), F.col("secrets")))
    if "n_chars" in docs.columns:
        is_changed = F.col("masked") != F.col("text")
        masked = masked.withColumn(
            "n_chars",
            F.when(is_changed, F.length("masked")).otherwise(F.col("n_chars")),
        )
    return _restore_columns(masked.withColumn("text", F.col("masked")), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids and sequence placement of each document, or of each chunk of a long document.

    Null text yields only the EOS token. ``assemble_sequences`` turns the result into one row per sequence.
    """
    return packed_tokens(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the cluster's shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias the columns that no stage reads so that operator output columns cannot overwrite them."""
    return docs.toDF(
        *(
            name if name in _STAGE_INPUT_COLUMNS else f"_carried_{index}"
            for index, name in enumerate(docs.columns)
        )
    )


def _restore_columns(result: DataFrame, docs: DataFrame) -> DataFrame:
    return result.select(_alias_passthrough_columns(docs).columns).toDF(*docs.columns)
