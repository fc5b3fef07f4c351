"""Conversations as training text with a loss mask.

A template says how turns are marked and which roles are learned from.  Its
control strings cannot be forged by a text: inside texts and roles every
``<|`` is written ``<||``, which no control string contains.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Marks around a turn; ``learned`` roles carry the loss.

    ``moves`` is a state machine over roles: the state is the last role ("" at
    the start), and a conversation is well formed if each turn has a move and
    the last state is one of ``ends``.
    """

    open: str = "<|im_start|>"
    after_role: str = "\n"
    close: str = "<|im_end|>"
    after_turn: str = "\n"
    learned: tuple[str, ...] = ("assistant",)
    moves: tuple[tuple[str, str], ...] = (
        ("", "system"), ("", "user"), ("system", "user"), ("user", "assistant"), ("assistant", "user"),
    )
    ends: tuple[str, ...] = ("assistant",)


CHAT = Template()
_LINE_BREAK = "<|n|>"


def _escaped(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def _plain(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def format_conversations(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """One row for each conversation: conv_id, well_formed and segments (text, loss).

    ``turns`` has conv_id, turn, role and text.  Turns are in order of turn, then
    role, then text; nulls come first; repeated rows are turns of their own, and a
    null role or text is empty.  Conversations that break the turn order are
    formatted all the same, with well_formed false.  A null conv_id is one
    conversation.  A conversation is one value, so it must fit one task.
    """
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    plain = turns.select("conv_id", "turn", *[F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")])

    def segments(turn: Column) -> Column:
        role = F.replace(_escaped(turn["role"]), F.lit("\n"), F.lit(_LINE_BREAK))
        parts = (
            (F.concat(F.lit(template.open), role, F.lit(template.after_role)), F.lit(False)),
            (_escaped(turn["text"]), turn["role"].isin(*template.learned)),
            (F.lit(template.close + template.after_turn), F.lit(False)),
        )
        return F.array(*[F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts])

    allowed = F.array(*[F.struct(F.lit(state).alias("state"), F.lit(role).alias("role")) for state, role in template.moves])
    move = lambda state, turn: F.when(
        F.array_contains(allowed, F.struct(state.alias("state"), turn["role"].alias("role"))), turn["role"]
    )
    last = F.aggregate("turns", F.lit(""), move)
    return plain.groupBy("conv_id").agg(ordered.alias("turns")).select(
        "conv_id",
        F.coalesce(last.isin(*template.ends), F.lit(False)).alias("well_formed"),
        F.flatten(F.transform("turns", segments)).alias("segments"),
    )


def read_turns(formatted: Column, template: Template = CHAT) -> Column:
    """The turns (role, text) that a formatted conversation consists of."""
    head, tail = template.after_role, template.close + template.after_turn

    def turn(part: Column) -> Column:
        role = F.substring_index(part, head, 1)
        size = F.length(part) - F.length(role) - len(head) - len(tail)
        return F.struct(
            _plain(F.replace(role, F.lit(_LINE_BREAK), F.lit("\n"))).alias("role"),
            _plain(F.substring(part, F.length(role) + len(head) + 1, size)).alias("text"),
        )

    marked = F.split(formatted, rf"\Q{template.open}\E")
    return F.transform(F.slice(marked, F.lit(2), F.size(marked) - 1), turn)


def conversation_digests(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """Format all conversations and report what reading them back gives."""
    formatted = format_conversations(turns, template).withColumns(
        {
            "formatted": F.array_join(F.transform("segments", lambda one: one["text"]), ""),
            "learned": F.array_join(F.transform(F.filter("segments", lambda one: one["loss"]), lambda one: _plain(one["text"])), ""),
        }
    )
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return formatted.withColumn("turns", read_turns(F.col("formatted"), template)).select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
        "well_formed",
    )
