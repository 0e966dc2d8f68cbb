"""Detect credentials and distinguish live values from examples by their number of distinct owners.

Regex rules find candidates. A value that appears under many owners is assumed to come from documentation,
while a random-looking value under one or two owners is probably a real credential. Only hashes of the values
are stored or shuffled, and the scan uses only built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.columns import text_or_empty, encode_utf8
from tillhouse.llm.sieve import left_join
from tillhouse.operators.joins import lookup_join
from tillhouse.scratch import materialize

LIVE = "live"
DOUBTFUL = "doubtful"
EXAMPLE = "example"

# Substrings that identify a placeholder value.
_PLACEHOLDER = r"(?i)example|sample|placeholder|changeme|dummy|your|x{6}|0{8}|12345678"
_MIN_DISTINCT_CHARS = 7


@dataclass(frozen=True)
class Rule:
    """A secret detection rule, defined by a Java regex ``pattern``.

    ``value_group`` captures the value and must end the match. Values shorter than ``min_length`` are ignored.
    Matches of a ``base`` rule are always reported. Other matches are reported only if classified as live.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 1
    base: bool = True


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    # Long tokens that mix digits, lowercase and uppercase letters, and passwords embedded in URLs.
    Rule(
        "opaque",
        r"(?<![\w+-])(?=[\w+-]{24})(?=[\w+-]*\d)(?=[\w+-]*[a-z])(?=[\w+-]*[A-Z])[\w+-]+",
        base=False,
    ),
    Rule("login", r"://[^\s:/@]+:([^\s/@]+)(?=@)", 1, 8, base=False),
)


def find_secrets(
    docs: DataFrame,
    owner_col: str,
    repository_col: str,
    text_col: str = "text",
    rules: Sequence[Rule] = RULES,
    min_example_owners: int = 3,
    min_example_repositories: int = 5,
) -> DataFrame:
    """Add or replace a ``secrets`` column with each row's findings, sorted by start offset and then by rule.

    Each finding has the rule's ``kind``; the value's ``start`` and exclusive ``end`` in code points, and in bytes
    as ``start_byte`` and ``end_byte``; ``match_start``, the offset of the full match including any prefix; the
    ``n_owners`` and ``n_repositories`` counts for the value across ``docs``; and a ``verdict``. The verdict is
    ``example`` with at least ``min_example_owners`` owners and ``min_example_repositories`` repositories, otherwise
    ``live`` if the value looks random and ``doubtful`` if not.

    Each rule's matches are leftmost and non-overlapping; matches of different rules may overlap. Null text has no
    findings. Null owners count as one owner, and null repositories as one repository per owner. Duplicate rows get
    the same findings and do not affect the counts.
    """
    text = text_or_empty(text_col)
    text_key = F.unhex(F.sha2(text, 256))
    texts_df = docs.select(text, owner_col, repository_col).toDF(
        "text", "owner", "repository"
    )
    matches_df = materialize(_matches(texts_df, rules))

    is_example = (F.col("n_owners") >= min_example_owners) & (
        F.col("n_repositories") >= min_example_repositories
    )
    verdict = (
        F.when(is_example, EXAMPLE)
        .when(F.col("looks_random"), LIVE)
        .otherwise(DOUBTFUL)
    )
    classified_df = lookup_join(
        _locate_matches(matches_df),
        _count_owners_and_repositories(matches_df),
        "value_hash",
    ).withColumn("verdict", verdict)
    reported_df = classified_df.filter(
        F.col("base") | ((F.col("verdict") == LIVE) & ~F.col("inside_base"))
    )

    fields = [
        "kind",
        "start",
        "end",
        "start_byte",
        "end_byte",
        "match_start",
        "n_owners",
        "n_repositories",
        "verdict",
    ]
    sorted_findings = F.sort_array(
        F.collect_list(F.struct("start", "rule", F.struct(*fields).alias("finding")))
    )
    secrets_df = materialize(
        reported_df.groupBy("text_key").agg(sorted_findings["finding"].alias("secrets"))
    )
    return left_join(docs, text_key, secrets_df).withColumn(
        "secrets", F.coalesce("secrets", F.array())
    )


def redacted(
    text: Column,
    secrets: Column,
    verdicts: Sequence[str] = (LIVE, DOUBTFUL),
    mask: str = "[REDACTED]",
) -> Column:
    """Replace each secret value in ``text`` whose verdict is in ``verdicts`` with ``mask``. Null text stays null.

    Overlapping values share one mask. Surrounding text, such as ``password=``, is preserved.
    """
    to_redact = F.filter(secrets, lambda finding: finding["verdict"].isin(*verdicts))
    # With starts and ends sorted independently, unredacted segments run from each end to the next start.
    segment_starts = F.array_prepend(F.sort_array(to_redact["end_byte"]), 0)
    segment_ends = F.array_append(
        F.sort_array(to_redact["start_byte"]), F.octet_length(text)
    )

    def extract_unredacted_segments(content: Column) -> Column:
        return F.zip_with(
            segment_starts,
            segment_ends,
            lambda start, end: F.when(
                end >= start,
                F.substring(content, start + 1, end - start).cast("string"),
            ),
        )

    # Bind the text to a lambda argument so it is encoded once rather than once per segment.
    segments = F.transform(F.array(encode_utf8(text)), extract_unredacted_segments)[0]
    return F.when(F.size(to_redact) > 0, F.array_join(segments, mask)).otherwise(text)


def _matches(texts_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per match, with its end offset relative to the end of the same rule's previous match.

    Values shorter than the rule's ``min_length`` have a null hash.
    """

    def apply_rule(rule_index: int, rule: Rule) -> Column:
        def extract_group(group: int) -> Column:
            return F.regexp_extract_all("text", F.lit(rule.pattern), group)

        def build_match_struct(part: Column, index: Column) -> Column:
            consumed = F.concat(part["gap"], part["match"])
            value = part["value"]
            return F.struct(
                F.lit(rule_index).alias("rule"),
                F.lit(rule.kind).alias("kind"),
                F.lit(rule.base).alias("base"),
                index.alias("index"),
                F.length(consumed).alias("chars_passed"),
                F.octet_length(consumed).alias("bytes_passed"),
                F.length(part["match"]).alias("match_chars"),
                F.length(value).alias("value_chars"),
                F.octet_length(value).alias("value_bytes"),
                F.when(
                    F.length(value) >= rule.min_length, F.unhex(F.sha2(value, 256))
                ).alias("value_hash"),
                _looks_random(value).alias("looks_random"),
            )

        parts = F.arrays_zip(
            F.split("text", rule.pattern).alias("gap"),
            extract_group(0).alias("match"),
            extract_group(rule.value_group).alias("value"),
        )
        rule_matches = F.transform(
            F.filter(parts, lambda part: part["match"].isNotNull()), build_match_struct
        )
        return F.when(F.col("text").rlike(rule.pattern), rule_matches).otherwise(
            F.array()
        )

    keyed_df = texts_df.withColumn("text_key", F.unhex(F.sha2("text", 256)))
    all_matches = F.concat(
        *(apply_rule(rule_index, rule) for rule_index, rule in enumerate(rules))
    )
    return keyed_df.select("text_key", "owner", "repository", F.inline(all_matches))


def _looks_random(value: Column) -> Column:
    has_varied_chars = (
        F.size(F.array_distinct(F.split(value, ""))) >= _MIN_DISTINCT_CHARS
    )
    return (
        has_varied_chars
        & value.rlike("[A-Za-z]")
        & value.rlike("[A-Z0-9]")
        & ~value.rlike(_PLACEHOLDER)
    )


def _count_owners_and_repositories(matches_df: DataFrame) -> DataFrame:
    """Count distinct owners and repositories per value, partially aggregating hot keys before each shuffle."""
    distinct_df = (
        matches_df.filter(F.col("value_hash").isNotNull())
        .select("value_hash", "owner", "repository")
        .distinct()
    )
    per_owner_df = distinct_df.groupBy("value_hash", "owner").count()
    return per_owner_df.groupBy("value_hash").agg(
        F.count("*").alias("n_owners"), F.sum("count").alias("n_repositories")
    )


def _locate_matches(matches_df: DataFrame) -> DataFrame:
    """Compute candidate offsets per distinct text, deduplicating first so each window covers one copy of a text."""
    text_window = Window.partitionBy("text_key").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rule_window = text_window.partitionBy("text_key", "rule").orderBy("index")
    end, end_byte = (
        F.sum(delta_col).over(rule_window).cast("int")
        for delta_col in ("chars_passed", "bytes_passed")
    )
    distinct_df = (
        matches_df.drop("owner", "repository").distinct().repartition("text_key")
    )
    candidates_df = distinct_df.withColumns(
        {
            "match_start": end - F.col("match_chars"),
            "start": end - F.col("value_chars"),
            "end": end,
            "start_byte": end_byte - F.col("value_bytes"),
            "end_byte": end_byte,
        }
    ).filter(F.col("value_hash").isNotNull())
    base_end = F.when(F.col("base"), F.col("end_byte")).otherwise(0)
    max_base_end = F.max(base_end).over(
        text_window.orderBy("start_byte", F.desc("base"))
    )
    return candidates_df.withColumn("inside_base", max_base_end >= F.col("end_byte"))
