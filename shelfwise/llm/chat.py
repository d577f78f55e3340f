"""Chat training examples from every participant's point of view.

A dialogue of several people teaches a model more than the assistant's lines: each participant in turn is taken for the
assistant, the others become named users, and only the lines of the one in focus are marked for training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def _harmless(text: Column) -> Column:
    """The text with a gap in any control mark, so that no message can end its turn or begin another."""
    return F.regexp_replace(text, r"<\|(?=im_(start|end)\|>)", "< |")


def perspectives(conversations: DataFrame) -> DataFrame:
    """The whole dialogue as each of its speakers sees it, one row for every speaker and message.

    The texts of one ``conv_id`` and ``speaker``, ordered by turn, then sender and text, are the dialogue with that speaker as
    the assistant. ``mask`` holds the [start, end) ranges in characters of ``text`` to train on: the speaker's own words with
    their end mark, and nothing of the others. Dialogues of every length look alike, and none is gathered in one place.

    System messages are context for everyone and nobody's point of view. Repeated rows are one message. Control marks in
    messages and names are broken up. Rows without a role are by "unknown", null texts are empty, and a row without conv_id or
    turn has no place in a dialogue, so it is one by itself.
    """
    lines = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("sender"),
                                 F.coalesce("text", F.lit("")).alias("said")).distinct()
    placed, speaks = F.col("conv_id").isNotNull() & F.col("turn").isNotNull(), F.col("sender") != "system"
    speakers = conversations.where(placed).select("conv_id", F.coalesce("role", F.lit("unknown")).alias("speaker")) \
        .where("speaker <> 'system'").distinct()
    rows = lines.where(placed).join(speakers, "conv_id") \
        .union(lines.where(~placed & speaks).select("conv_id", "turn", "sender", "said", F.col("sender").alias("speaker")))
    own = F.col("sender") == F.col("speaker")
    name = F.translate(_harmless(F.col("sender")), "\r\n", "  ")
    role = F.when(own, "assistant").when(~speaks, "system").otherwise(F.concat(F.lit("user name="), name))
    head, body = F.concat(F.lit(START), role, F.lit("\n")), F.concat(_harmless(F.col("said")), F.lit(END + "\n"))
    span = F.array(F.struct(F.char_length("head").alias("start"), F.char_length("text").alias("end")))
    return rows.select("conv_id", "speaker", "turn", "sender", own.alias("own"), head.alias("head"), F.concat(head, body).alias("text")) \
        .select("conv_id", "speaker", "turn", "sender", "text", F.when(F.col("own"), span).otherwise(F.slice(span, 1, 0)).alias("mask"))
