"""Chat formatting with one training example per assistant reply.

A conversation becomes one text in which every turn is ``<|im_start|>role``, a
line end, the turn's text and ``<|im_end|>``. Control strings inside roles and
texts are escaped, so the text reads back to exactly the turns it came from.

Every assistant turn is an example of its own: all that precedes the reply is its
context, and only the reply is trainable. Since each context is a beginning of
the same text, an example is stored as three places in it (context end, reply
start, reply end) and costs no copy; ``write_out`` spells the examples out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Stands for a line end inside a role.
LINE_END = "<|line_end|>"
TRAINED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """Text in which ``<|`` no longer occurs: a backslash follows each ``<`` that stands before backslashes and a bar."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, formatted, examples`` from ``turns(conv_id, turn, role, text)``.

    ``examples`` has one ``context_end, reply_start, reply_end`` (code points from 0,
    end exclusive) per assistant turn, in order. Turns with the same number are
    ordered by role and text and all kept. A null role or text is empty; rows
    without ``conv_id`` form one conversation. Other columns are ignored.
    """
    role, text = (escaped(F.coalesce(F.col(c), F.lit(""))) for c in ("role", "text"))
    lead = F.concat(F.lit(START), F.replace(role, F.lit("\n"), F.lit(LINE_END)), F.lit("\n"))
    parts = turns.select("conv_id", "turn", "role", "text", lead.alias("lead"), text.alias("body"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    length = F.length("lead") + F.length("body") + len(END)
    parts = parts.withColumn("place", F.row_number().over(order)).withColumn(
        "end", F.sum(length).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    reply_end = (F.col("end") - len(END)).cast("long")
    example = F.struct((F.col("end") - length).cast("long").alias("context_end"),
                       (reply_end - F.length("body")).alias("reply_start"), reply_end.alias("reply_end"))
    turn = F.struct("place", F.concat("lead", "body", F.lit(END)).alias("text"), F.when(F.col("role") == TRAINED_ROLE, example).alias("example"))
    grouped = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return grouped.select("conv_id", F.array_join(F.col("turns.text"), "").alias("formatted"),
                          F.filter(F.col("turns.example"), lambda e: e.isNotNull()).alias("examples"))


def write_out(conversations: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per example: ``conv_id, example, context, reply`` and the columns in ``keep``; the reply alone is trainable.

    The context ends with the mark that opens the reply's turn. A conversation without a reply has one row, in which
    ``example``, ``context`` and ``reply`` are null.
    """
    rows = conversations.select("conv_id", *keep or [], "formatted", F.posexplode_outer("examples").alias("example", "at"))
    return rows.select("conv_id", *keep or [], "example", F.expr("substring(formatted, 1, int(at.reply_start))").alias("context"),
                       F.expr("substring(formatted, int(at.reply_start) + 1, int(at.reply_end - at.reply_start))").alias("reply"))


def read_back(formatted: Column) -> Column:
    """The turns of a formatted conversation, as ``role, text``."""
    parts = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda part, i: i > 0)
    role = lambda part: F.substring_index(part, "\n", 1)
    text = lambda part: F.substring(part, F.length(role(part)) + 2, F.length(part) - F.length(role(part)) - 1 - len(END))
    return F.transform(parts, lambda part: F.struct(
        unescaped(F.replace(role(part), F.lit(LINE_END), F.lit("\n"))).alias("role"), unescaped(text(part)).alias("text")))
