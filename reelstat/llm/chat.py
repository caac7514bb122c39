"""Format conversations as training text with a loss flag for every segment.

A template names the control strings around a turn, the roles whose words are
learned and which role may follow which.  The same table drives a finite-state
machine whose state is the last role: it accepts or rejects the turn order.
Control strings that a speaker typed are broken up by an escape that
``read_turns`` takes out again, so no text can end its turn early.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """How turns are written; ``follows`` maps each state to the roles it may be followed by."""

    turn: str = "<|turn|>"
    text: str = "<|text|>"
    end: str = "<|end|>"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )
    final: tuple[str, ...] = ("assistant",)
    #: Control strings of common chat formats, none of which may survive inside a text.
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>", "<|endoftext|>")


def escaped(text: Column, template: Template) -> Column:
    """``text`` with backslashes doubled and ``\\.`` after the first character of each control string."""
    strings = (template.turn, template.text, template.end, *template.reserved)
    starts = "|".join(re.escape(string) for string in strings)
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), f"(?=(?:{starts}))(.)", r"$1\\.")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(?:\.|(\\))", "$1")


def format_conversations(
    turns: DataFrame,
    template: Template | None = None,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """One row per conversation: its ``segments`` (text, loss), their concatenation ``formatted``, and ``valid_order``.

    A conversation becomes one string, so its rows meet in one task.  Rows are
    ordered by turn (null first), then role and text; repeated rows are turns
    of their own.  Null roles and texts count as empty; a null conversation id
    is an id like any other.  A conversation in a wrong order is formatted all
    the same and has ``valid_order`` false.
    """
    template = template or Template()
    who, said = F.coalesce(F.col(role), F.lit("")), F.coalesce(F.col(text), F.lit(""))
    written = turns.select(
        F.col(conversation).alias("conversation"),
        F.struct(
            F.col(turn).alias("turn"),
            who.alias("role"),
            escaped(who, template).alias("name"),
            escaped(said, template).alias("text"),
        ).alias("row"),
    )
    steps = F.create_map(*[F.lit(x) for state, roles in template.follows.items() for to in roles for x in ((f"{state}>{to}"), to)])
    last = F.aggregate(
        "rows",
        F.lit(""),
        lambda state, row: F.when(state.isNotNull(), F.try_element_at(steps, F.concat(state, F.lit(">"), row["role"]))),
    )
    segments = F.flatten(
        F.transform(
            "rows",
            lambda row: F.array(
                F.struct(F.concat(F.lit(template.turn), row["name"], F.lit(template.text)).alias("text"), F.lit(False).alias("loss")),
                F.struct(row["text"].alias("text"), row["role"].isin(*template.learned).alias("loss")),
                F.struct(F.lit(template.end).alias("text"), F.lit(False).alias("loss")),
            ),
        )
    )
    return (
        written.groupBy("conversation")
        .agg(F.sort_array(F.collect_list("row")).alias("rows"))
        .select(
            F.col("conversation").alias(conversation),
            segments.alias("segments"),
            F.coalesce(last.isin(*template.final), F.lit(False)).alias("valid_order"),
        )
        .withColumn("formatted", F.array_join(F.col("segments.text"), ""))
    )


def read_turns(formatted: Column, template: Template | None = None) -> Column:
    """The (role, text) pairs that a formatted conversation was made of."""
    template = template or Template()
    turn, middle, end = (re.escape(part) for part in (template.turn, template.text, template.end))
    pattern = F.lit(f"(?s){turn}(.*?){middle}(.*?){end}")
    return F.transform(
        F.arrays_zip(
            F.regexp_extract_all(formatted, pattern, F.lit(1)).alias("role"),
            F.regexp_extract_all(formatted, pattern, F.lit(2)).alias("text"),
        ),
        lambda pair: F.struct(unescaped(pair["role"]).alias("role"), unescaped(pair["text"]).alias("text")),
    )


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was said."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
