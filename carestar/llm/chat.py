"""Conversations as training texts, with the part that a model learns from marked.

Turns are collected and sorted per conversation.  Neighbouring turns of the same role become one turn of several
parts.  Everything is written as ``<|im_start|>role<|im_sep|>text<|im_next|>text<|im_end|>``; a control string
inside a text gets a backslash before its bar, so it can be told apart and taken back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, NEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_next|>", "<|im_end|>"
LEARNT_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``conv_id, formatted, segments`` for each conversation.

    ``segments(text, learnt)`` cuts ``formatted`` into pieces; the loss applies to those that are ``learnt``, the
    texts of the assistant without any control string.  Turns are ordered by number, equal numbers by role and
    text.  Null texts and roles count as empty; rows with a null conversation id form one conversation.  Other
    columns are ignored.
    """
    rows = turns.select(F.col(conv_id).alias("conv_id"), F.struct(
        F.col(turn).alias("turn"), escape(F.col(role)).alias("role"), escape(F.col(text)).alias("text")).alias("row"))
    collected = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    same = lambda i: F.coalesce(F.get("rows", i - 1)["role"] == F.get("rows", i)["role"], F.lit(False))
    control = lambda r, i: (F.when(same(i), F.lit(NEXT))
                            .otherwise(F.concat(F.when(i > 0, F.lit(END)).otherwise(F.lit("")), F.lit(START), r["role"], F.lit(SEPARATOR))))
    piece = lambda text, learnt: F.struct(text.alias("text"), learnt.alias("learnt"))
    segments = F.flatten(F.transform("rows", lambda r, i: F.array(piece(control(r, i), F.lit(False)), piece(r["text"], r["role"] == LEARNT_ROLE))))
    return (collected.select("conv_id", F.concat(segments, F.array(piece(F.lit(END), F.lit(False)))).alias("segments"))
            .select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments"))


def read_turns(formatted: Column) -> Column:
    """The turns ``(role, text)`` that a formatted conversation was made of, before neighbours were merged."""
    def parts(block: Column) -> Column:
        role = F.substring_index(block, SEPARATOR, 1)
        texts = F.split(F.substring(block, F.length(role) + 1 + len(SEPARATOR), F.length(block)), r"<\|im_next\|>")
        return F.transform(texts, lambda t: F.struct(unescape(F.substring(role, len(START) + 1, F.length(role))).alias("role"), unescape(t).alias("text")))

    blocks = F.split(formatted, r"<\|im_end\|>")
    return F.flatten(F.transform(F.slice(blocks, F.lit(1), F.size(blocks) - 1), parts))


def learnt_text(segments: Column) -> Column:
    """All text under the loss, unescaped, with nothing between the turns."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learnt"]), lambda s: unescape(s["text"])), "")


def digests(turns: DataFrame) -> DataFrame:
    """One row per conversation with sizes and digests of what its formatted text gives back."""
    read = format_conversations(turns).select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
                                              read_turns(F.col("formatted")).alias("turns"), learnt_text(F.col("segments")).alias("learnt"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"), "formatted_chars")
