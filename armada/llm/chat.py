"""Chat formatting: conversations as one training text with a loss mask.

A ``ChatTemplate`` declares the control strings, which roles are trained on and
a finite-state machine over roles.  The machine starts in ``start``; its state
is the role read last.  A turn whose role has no transition from the current
state is out of order.  Such conversations are still formatted and are marked
by ``first_bad_turn``, so that the caller decides what to do with them.

Control strings inside a role or text are broken up by a backslash after their
first character (and backslashes are doubled), so no text can open or close a
turn, and ``unescape`` restores every text exactly.

Everything is built-in column expressions.  Texts are escaped row by row before
the turns of a conversation meet; a conversation itself is one output value.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings, trained roles and turn order of a chat format."""

    open: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    close: str = "<|im_end|>"
    #: Control strings of other formats that must not survive inside a text.
    foreign: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)
    #: State -> roles that may follow it.
    transitions: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "start": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant", "tool"),
        }
    )
    #: States in which a conversation may end.
    final_states: tuple[str, ...] = ("assistant",)

    def controls(self) -> tuple[str, ...]:
        return (self.open, self.separator, self.close, *self.foreign)


DEFAULT_TEMPLATE = ChatTemplate()


def escape(text: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Break up the template's control strings inside ``text``, reversibly."""
    inside = "|".join(f"(?<={re.escape(c[0])})(?={re.escape(c[1:])})" for c in template.controls())
    return F.regexp_replace(text, rf"\\|{inside}", r"\\$0")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _transition_table(template: ChatTemplate) -> Column:
    moves = [F.lit(f"{state}\n{role}") for state, roles in template.transitions.items() for role in roles]
    return F.array(*moves)


def _first_bad_turn(roles: Column, template: ChatTemplate) -> Column:
    """Run the state machine: number (from 1) of the first turn out of order,
    one past the last turn if the conversation ends too early, else null."""
    start = F.struct(F.lit("start").alias("state"), F.lit(0).alias("at"), F.lit(None).cast("int").alias("bad"))
    allowed = _transition_table(template)

    def step(s: Column, role: Column) -> Column:
        legal = F.array_contains(allowed, F.concat(s["state"], F.lit("\n"), role))
        at = s["at"] + 1
        return F.struct(role.alias("state"), at.alias("at"), F.coalesce(s["bad"], F.when(~legal, at)).alias("bad"))

    def finish(s: Column) -> Column:
        return F.coalesce(s["bad"], F.when(~s["state"].isin(*template.final_states), s["at"] + 1))

    return F.aggregate(roles, start, step, finish)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """One row per conversation with its formatted text.

    Returns the conversation key, ``n_turns``, ``first_bad_turn`` (null when the
    turn order is right), ``segments`` (array of text and loss flag) and
    ``formatted``, their concatenation.  Null roles and texts count as empty;
    rows without a key form one conversation.  Rows with the same turn number
    are all kept, ordered by role and text.  Other columns are ignored.
    """
    flat = turns.select(
        F.col(conversation).alias("_conversation"),
        F.struct(
            F.col(turn).alias("turn"),
            F.coalesce(role, F.lit("")).alias("role"),
            escape(F.coalesce(text, F.lit("")), template).alias("text"),
        ).alias("_turn"),
    )
    gathered = flat.groupBy("_conversation").agg(F.sort_array(F.collect_list("_turn")).alias("_turns"))

    def segments(t: Column) -> Column:
        opening = F.concat(F.lit(template.open), escape(t["role"], template), F.lit(template.separator))
        return F.array(
            F.struct(opening.alias("text"), F.lit(False).alias("loss")),
            F.struct(t["text"].alias("text"), t["role"].isin(*template.trained_roles).alias("loss")),
            F.struct(F.lit(template.close).alias("text"), F.lit(False).alias("loss")),
        )

    return gathered.select(
        F.col("_conversation").alias(conversation),
        F.size("_turns").cast("long").alias("n_turns"),
        _first_bad_turn(F.col("_turns.role"), template).alias("first_bad_turn"),
        F.flatten(F.transform("_turns", segments)).alias("segments"),
    ).withColumn("formatted", F.array_join("segments.text", ""))


def read_turns(formatted: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Parse a formatted conversation back to an array of (role, text)."""
    pieces = F.filter(F.split(formatted, re.escape(template.close)), lambda p: p != "")

    def parse(piece: Column) -> Column:
        parts = F.split(F.substring(piece, F.lit(len(template.open) + 1), F.length(piece)), re.escape(template.separator))
        return F.struct(unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text"))

    return F.transform(pieces, parse)


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def format_digest(turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE) -> DataFrame:
    """Format all conversations and sum up what can be read back from each.

    ``turns_sha256`` covers role and text of every turn, each followed by a line
    feed; ``loss_chars`` and ``loss_sha256`` cover the text under the loss mask.
    """
    done = format_conversations(turns, template)
    lines = F.transform(read_turns(F.col("formatted"), template), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return done.select(
        "conv_id",
        F.size(lines).cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(trained_text(F.col("segments"))).cast("long").alias("loss_chars"),
        F.sha2(trained_text(F.col("segments")), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "first_bad_turn",
    )
