"""Chat formatting with perspective rotation, implemented with built-in Spark functions.

Each conversation is rendered once per participant, with that speaker as the assistant and the others as
named users. The loss mask covers the assistant's turns, so each participant turn is a training target exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import hash128, text_or_empty
from tillhouse.llm.sieve import left_join, semi_join
from tillhouse.operators.numbering import add_row_number_by_group
from tillhouse.scratch import materialize

UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Markers and role names for rendering a turn as ``start``, a role line, the text, ``end`` and a newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    system_role: str = "system"
    assistant_role: str = "assistant"
    user_role: str = "user name="

    def escaped(self, text: Column) -> Column:
        """Escape markers in ``text`` by inserting a backslash, so that they cannot open or close a turn."""
        for marker in (self.start, self.end):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]}\\{marker[1:]}"))
        return text


def rotate_perspectives(
    turns: DataFrame,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    speaker_col: str = "role",
    text_col: str = "text",
    system_speaker: str = "system",
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1_000,
) -> DataFrame:
    """Return one row per conversation, ``part`` and ``perspective``, with ``n_turns``, ``text`` and ``mask``.

    ``mask`` lists the ``start`` and exclusive ``end`` offsets, in code points, of each assistant turn, covering
    its text and end marker. A conversation longer than ``turns_per_part`` is split into parts numbered from 0,
    so that no task has to hold all of it. Each part is rendered for every participant in the conversation, with an
    empty mask if they have no turns in it, so concatenating a perspective's parts gives the full conversation.

    ``system_speaker`` is not a participant; a system-only conversation has a null perspective and an empty mask.
    Null speakers become ``unknown``, null text is treated as empty, and null conversation ids are grouped into
    one conversation. Turns are ordered by turn number (nulls last), then by speaker and text hash. Exact
    duplicate rows are deduplicated. Other columns are ignored.
    """
    text = text_or_empty(text_col)
    message = F.struct(
        F.col(turn_col).isNull().alias("unnumbered"),
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(speaker_col).cast("string"), F.lit(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        hash128(text).alias("digest"),
        template.escaped(text).alias("text"),
    )
    # Wrap the id in a struct to make the join key null-safe.
    conversation = F.struct(F.col(conversation_col).alias("id"))
    messages = turns.select(
        conversation.alias("conversation"), message.alias("message")
    )
    join_key = F.struct(
        "conversation", F.col("message").dropFields("text").alias("order")
    )
    part_assignments = _split_long_conversations(messages, join_key, turns_per_part)
    parts = (
        left_join(messages, join_key, part_assignments.filter("part > 0"))
        .fillna({"part": 0})
        .withColumn("speaker", F.col("message.speaker"))
        .unionByName(
            _pair_speakers_with_parts(part_assignments), allowMissingColumns=True
        )
        .groupBy("conversation", "part")
        .agg(
            F.sort_array(F.collect_set("message")).alias("messages"),
            F.collect_set("speaker").alias("speakers"),
        )
    )
    participants = F.array_remove("speakers", system_speaker)
    perspectives = parts.withColumn("perspective", F.explode_outer(participants))
    rendered = F.transform(
        "messages",
        lambda msg: _render_turn(msg, F.col("perspective"), system_speaker, template),
    )
    return perspectives.withColumn("turns", rendered).select(
        F.col("conversation.id").alias(conversation_col),
        "part",
        "perspective",
        F.size("turns").alias("n_turns"),
        F.array_join("turns.text", "").alias("text"),
        _build_loss_mask(F.col("turns")).alias("mask"),
    )


def _split_long_conversations(
    messages: DataFrame, key: Column, turns_per_part: int
) -> DataFrame:
    """Return the ``key`` and ``part`` of each turn in long conversations, numbered across tasks without the text."""
    long_conv_ids = materialize(
        messages.groupBy("conversation")
        .count()
        .filter(F.col("count") > turns_per_part)
        .select("conversation")
    )
    keys = (
        semi_join(messages, F.col("conversation"), long_conv_ids)
        .select(key.alias("key"))
        .distinct()
        .select("key.*")
    )
    numbered = add_row_number_by_group(keys, ["conversation"], ["order"], "position")
    part = F.floor((F.col("position") - 1) / turns_per_part)
    return materialize(
        numbered.select(
            F.struct("conversation", "order").alias("key"), part.alias("part")
        )
    )


def _pair_speakers_with_parts(part_assignments: DataFrame) -> DataFrame:
    """Return every combination of ``speaker`` and ``part`` within each conversation."""
    speakers = part_assignments.select(
        "key.conversation", "key.order.speaker"
    ).distinct()
    return (
        part_assignments.select("key.conversation", "part")
        .distinct()
        .join(speakers, "conversation")
    )


def _render_turn(
    message: Column, perspective: Column, system_speaker: str, template: ChatTemplate
) -> Column:
    """Render a turn as ``text`` with a ``target_start`` offset, which is null unless the turn is a training target."""
    speaker = message["speaker"]
    name = template.escaped(F.regexp_replace(speaker, r"\s+", " "))
    role = (
        F.when(speaker == system_speaker, template.system_role)
        .when(speaker == perspective, template.assistant_role)
        .otherwise(F.concat(F.lit(template.user_role), name))
    )
    text = F.concat(
        F.lit(template.start),
        role,
        F.lit("\n"),
        message["text"],
        F.lit(f"{template.end}\n"),
    )
    target_start = F.when(
        speaker == perspective, len(f"{template.start}{template.assistant_role}\n")
    )
    return F.struct(text.alias("text"), target_start.alias("target_start"))


def _build_loss_mask(turns: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        end = acc["length"] + F.length(turn["text"])
        target_span = F.struct(
            (acc["length"] + turn["target_start"]).alias("start"),
            (end - 1).alias("end"),
        )
        prev_spans = acc["spans"]
        spans = F.when(turn["target_start"].isNull(), prev_spans).otherwise(
            F.array_append(prev_spans, target_span)
        )
        return F.struct(end.alias("length"), spans.alias("spans"))

    initial = F.struct(
        F.lit(0).alias("length"),
        F.array().cast("array<struct<start:int,end:int>>").alias("spans"),
    )
    return F.aggregate(turns, initial, accumulate_spans, lambda acc: acc["spans"])
