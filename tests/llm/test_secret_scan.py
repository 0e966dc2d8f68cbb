"""All credentials in this file are fake test data."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tests.llm.texts import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows
from tillhouse.llm import queries
from tillhouse.llm.secret_scan import find_secrets, redacted

SCHEMA = "doc_id bigint, source string, text string"
HEX = "9f3a61c07be45d28"
ACCESS = "AKIA" + "Q7M2X9TB4KD8RW"
OPAQUE = "mk_Zq81LmVt03RbXw75NcYs29Hd"


def scan_rows(spark, rows):
    return find_secrets(
        create_df(spark, SCHEMA, rows), owner_col="source", repository_col="doc_id"
    )


def reference_secret_scan(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches_by_kind = {
        "assign": [
            match
            for match in re.finditer(assignment_pattern, text, re.IGNORECASE | re.ASCII)
            if len(match[2]) >= 12
        ],
        "access": [
            match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 18
        ],
        "hex": [
            match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 16
        ],
    }

    def hash_spans(get_span):
        spans = sorted(
            (
                (kind, *get_span(match))
                for kind in matches_by_kind
                for match in matches_by_kind[kind]
            ),
            key=lambda span: span[1],
        )
        return hashlib.sha256(
            ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans).encode()
        ).hexdigest()

    return (
        *map(len, matches_by_kind.values()),
        hash_spans(re.Match.span),
        hash_spans(lambda match: match.span(match.lastindex or 0)),
    )


def test_base_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "Token",
        "API_key",
        "secret",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "é",
        HEX,
        HEX[1:],
        ACCESS,
        ACCESS[:-1],
    ]
    random_texts = (
        "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        f"token=secret: {HEX}",
        *random_texts,
        *[f"é {HEX} " * 30_000] * 2,
    ]
    rows = [(doc_id, None, text) for doc_id, text in enumerate(texts)]
    create_df(spark, SCHEMA, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.secret_spans(spark, str(tmp_path))
    actual = collect_sorted_rows(result_df, *result_df.columns[:5], "value_sha256")
    assert actual == [
        (doc_id, *reference_secret_scan(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    assert not re.search(
        "Python|Pandas|Arrow", result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_assignment_span_includes_keyword_and_precedes_nested_match(spark, tmp_path):
    create_df(spark, SCHEMA, [(1, "a", f'😀 Token = "{HEX}"')]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected_spans = "assign:2:27,hex:11:27"
    actual = collect_sorted_rows(
        queries.secret_spans(spark, str(tmp_path)), "spans", "base_sha256"
    )
    assert actual == [
        (expected_spans, hashlib.sha256(expected_spans.encode()).hexdigest())
    ]


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    multi_owner_rows = [
        (doc_id, f"owner {doc_id}", f"page {doc_id}: {ACCESS}") for doc_id in range(5)
    ]
    single_owner_rows = [
        (doc_id, "one owner", f"file {doc_id}: {HEX}") for doc_id in range(10, 30)
    ]
    placeholder_rows = [(None, None, "password=your_password_here")] * 2
    findings_df = scan_rows(
        spark, [*multi_owner_rows, *single_owner_rows, *placeholder_rows]
    ).select(F.inline("secrets"))
    assert collect_sorted_rows(
        findings_df.groupBy("kind", "verdict", "n_owners", "n_repositories").count()
    ) == [
        ("access", "example", 5, 5, 5),
        ("assign", "doubtful", 1, 1, 2),
        ("hex", "live", 1, 20, 20),
    ]


def test_additional_candidates_require_low_owner_count(spark):
    common_token_rows = [
        (doc_id, str(doc_id), f"see {OPAQUE[::-1]}") for doc_id in range(5)
    ]
    rare_token_rows = [
        (10, "a", f"use {OPAQUE}"),
        (11, "a", f"token={OPAQUE}"),
        (12, "b", "db://me:Xk29fLq0z@host"),
    ]
    findings_df = scan_rows(spark, [*common_token_rows, *rare_token_rows]).select(
        "doc_id", F.inline("secrets")
    )
    assert collect_sorted_rows(findings_df, "doc_id", "kind", "start") == [
        (10, "opaque", 4),
        (11, "assign", 6),
        (12, "login", 8),
    ]


def test_redaction_masks_values_once_and_preserves_examples_and_other_text(spark):
    cases = {
        None: None,
        "nothing here": "nothing here",
        HEX: "[REDACTED]",
        f'😀 token = "{HEX}" é {HEX}0.': '😀 token = "[REDACTED]" é [REDACTED].',
        f"secret:x{HEX}-{HEX}x y": "secret:[REDACTED] y",
        f"é {HEX}" * 30_000: "é [REDACTED]" * 30_000,
        **{f"{i} {ACCESS}": f"{i} {ACCESS}" for i in range(5)},
    }
    docs_df = create_df(
        spark, SCHEMA, [(i, str(i), text) for i, text in enumerate(cases)]
    )
    scanned_df = find_secrets(
        with_conflicting_columns(docs_df, "secrets", "owner", "text_key"),
        "source",
        "doc_id",
    )
    assert collect_sorted_rows(
        scanned_df.select("doc_id", redacted(F.col("text"), F.col("secrets")))
    ) == list(enumerate(cases.values()))


def test_handles_empty_input(spark):
    assert collect_sorted_rows(scan_rows(spark, [])) == []
