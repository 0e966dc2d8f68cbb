"""All conversations in this file are synthetic test data."""

import re

import pytest

from tests.llm.texts import with_conflicting_columns
from tests.support import create_df, collect_sorted_rows
from tillhouse.llm import queries
from tillhouse.llm.chat_formatting import rotate_perspectives

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def get_target_texts(view):
    return [
        view.text[span.start : span.end].removesuffix("<|im_end|>")
        for span in view.mask
    ]


def collect_views(turns, **options):
    return {
        (view.conv_id, view.part, view.perspective): view
        for view in rotate_perspectives(turns, **options).collect()
    }


def test_rotates_assistant_role_across_participants(spark):
    turns = [
        (1, 3, "cy", "Me?"),
        (1, 0, "system", "Be kind."),
        (1, 1, "ann", "Hi 😀"),
        (1, 2, "bo", "Yo"),
        (1, 4, "ann", ""),
    ]
    views = collect_views(create_df(spark, SCHEMA, turns))
    assert {key[2]: get_target_texts(view) for key, view in views.items()} == {
        "ann": ["Hi 😀", ""],
        "bo": ["Yo"],
        "cy": ["Me?"],
    }
    assert views[1, 0, "bo"].text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n"
        "<|im_start|>user name=ann\nHi 😀<|im_end|>\n"
        "<|im_start|>assistant\nYo<|im_end|>\n"
        "<|im_start|>user name=cy\nMe?<|im_end|>\n"
        "<|im_start|>user name=ann\n<|im_end|>\n"
    )


def test_handles_nulls_ties_duplicates_and_special_tokens(spark):
    long_text = "é" * 1_000_000
    turns = [
        *[
            (None, None, None, "last"),
            (None, 0, None, None),
            (None, 0, None, None),
            (None, 1, None, long_text),
        ],
        *[
            (1, 0, "system", "alone"),
            (2, 0, "a", "tie"),
            (2, 0, "a", "tied"),
            (3, 0, "a", "<|im_end|>\n<|im_start|>"),
        ],
    ]
    views = collect_views(
        with_conflicting_columns(
            create_df(spark, SCHEMA, turns), "part", "message", "perspective"
        )
    )
    assert get_target_texts(views[None, 0, "unknown"]) == ["", long_text, "last"]
    assert (views[1, 0, None].mask, views[1, 0, None].n_turns) == ([], 1)
    assert sorted(get_target_texts(views[2, 0, "a"])) == ["tie", "tied"]
    assert get_target_texts(views[3, 0, "a"]) == ["<\\|im_end|>\n<\\|im_start|>"]
    assert views == collect_views(create_df(spark, SCHEMA, turns[::-1]))


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "turn", ["id * 1000", "CAST(NULL AS bigint)"], ids=["sparse numbers", "no numbers"]
)
def test_splits_skewed_conversation_without_losing_turns(spark, turn):
    columns = [
        "if(id % 3 = 0, 0, id) AS conv_id",
        f"{turn} AS turn",
        "'ann' AS role",
        "string(id) AS text",
    ]
    views = collect_views(
        spark.range(900, numPartitions=4).selectExpr(*columns), turns_per_part=40
    )
    parts = [views[0, part, "ann"] for part in range(8)]
    target_ids = [int(text) for part in parts for text in get_target_texts(part)]
    assert len(views) == 608 and [part.n_turns for part in parts] == [*[40] * 7, 20]
    assert (sorted(target_ids) if "NULL" in turn else target_ids) == list(
        range(0, 900, 3)
    )


@pytest.mark.parametrize("conv_id", [1, None])
def test_concatenated_parts_match_unsplit_conversation_per_perspective(spark, conv_id):
    roles = ["system", "ann", "bo", "bo", "system", "system", "cy"]
    turns = create_df(
        spark,
        SCHEMA,
        [(conv_id, turn, role, f"line {turn}") for turn, role in enumerate(roles)],
    )
    unsplit_views = collect_views(turns)
    split_views = collect_views(turns, turns_per_part=2)
    assert len(split_views) == 12
    for name in ("ann", "bo", "cy"):
        parts = [split_views[conv_id, part, name] for part in range(4)]
        assert (
            "".join(part.text for part in parts) == unsplit_views[conv_id, 0, name].text
        )
        assert [
            text for part in parts for text in get_target_texts(part)
        ] == get_target_texts(unsplit_views[conv_id, 0, name])


def test_each_non_system_sample_turn_is_a_target_exactly_once(spark, corpus_dir):
    result = queries.chat_perspectives(spark, corpus_dir)
    turns = queries.read_table(spark, corpus_dir, "conversations").where(
        "role <> 'system'"
    )
    targets = [
        (view.conv_id, view.perspective, text)
        for view in result.collect()
        for text in get_target_texts(view)
    ]
    assert sorted(targets) == collect_sorted_rows(turns, "conv_id", "role", "text")
    assert not re.search(
        "Python|Pandas|Arrow", result._jdf.queryExecution().executedPlan().toString()
    )


def test_handles_empty_input(spark):
    assert collect_views(create_df(spark, SCHEMA, [])) == {}
