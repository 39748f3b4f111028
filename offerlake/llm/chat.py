r"""Chat formatting that proves itself by reading its own output back.

A turn is rendered as ``<|im_start|>role``, a line end, the text and
``<|im_end|>`` with a line end. A deterministic parser recovers the turns from
the rendered text. It takes a control string for what a tokenizer would take it
for, wherever it stands, so a text that holds one does not read back as it was.
Then the conversation's texts are escaped: every ``<``, any backslashes, ``|``
gets one backslash more. The parser takes one away, so the escaped form always
reads back exactly, and the only marks in it are the template's own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, LINE_END = "<|im_start|>", "<|im_end|>\n", "<|line_end|>"
#: Anything of this form can be a control token, such as the template's marks.
CONTROL = r"<\|\w+\|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _segments(turns: Column, escaped: bool) -> Column:
    """Rendered pieces of the turns, and whether a model learns from them."""
    change = escape if escaped else lambda text: text

    def turn(t: Column) -> Column:
        role = F.replace(change(t["role"]), F.lit("\n"), F.lit(LINE_END if escaped else "\n"))
        return F.array(
            F.struct(F.concat(F.lit(START), role, F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
            F.struct(change(t["text"]).alias("text"), (t["role"] == "assistant").alias("loss")),
            F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))

    return F.flatten(F.transform(turns, turn))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def parse(formatted: Column) -> Column:
    """Turns ``role, text`` of a formatted conversation; null roles mark what is
    no turn, or one with a control string inside."""
    def turn(piece: Column) -> Column:
        body = F.substring(piece, F.lit(len(START) + 1), F.length(piece))
        role = F.substring_index(body, "\n", 1)
        text = F.substring(body, F.length(role) + 2, F.length(body))
        name = F.replace(role, F.lit(LINE_END), F.lit("\n"))
        whole = F.startswith(piece, F.lit(START)) & ~F.rlike(F.concat(name, F.lit("\n"), text), F.lit(CONTROL))
        return F.struct(
            F.when(whole, unescape(name)).alias("role"),
            unescape(text).alias("text"))

    pieces = F.split(formatted, r"<\|im_end\|>\n?", -1)
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, segments`` for each conversation.

    ``segments`` lists pieces of the formatted conversation in order; ``loss``
    marks the assistant's texts. Turns go by ``turn``, equal ones by role and
    text, null first; null roles and texts are empty; repeated rows stay. A
    conversation is one output value, so its turns must fit into one task.
    """
    held = turns.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")).alias("t"))
    source = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return (held.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
            .withColumn("plain", _segments(F.col("turns"), False))
            .select("conv_id", F.when(parse(formatted_text(F.col("plain"))) == source, F.col("plain"))
                    .otherwise(_segments(F.col("turns"), True)).alias("segments")))


def read_back(conversations: DataFrame) -> DataFrame:
    """Counts and digests of what the formatted conversations hold.

    Turns come from parsing the formatted text; loss figures from the marked
    segments. ``turns_sha256`` covers role, line end, text, line end per turn.
    """
    learnt = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    return (conversations
            .select("conv_id", formatted_text(F.col("segments")).alias("formatted"),
                    F.array_join(learnt, "").alias("learnt"))
            .withColumn("turns", parse(F.col("formatted")))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(
                        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").cast("binary"), 256)
                    .alias("turns_sha256"),
                    F.length("learnt").cast("long").alias("loss_chars"),
                    F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
