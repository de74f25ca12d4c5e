"""Render a dialogue once for each participant, who then is the assistant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _unmarked(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<|"), F.lit("< |")), F.lit("|>"), F.lit("| >"))


def rotate_perspectives(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role", text: str = "text", system: str = "system") -> DataFrame:
    """Every turn of every dialogue, rendered for each participant in it.

    In the rendering for one participant (``perspective``) their turns are the
    assistant's, all others are users with their name, and ``system`` turns stay
    what they are.  ``rendered`` is the turn as it stands in the training text;
    characters ``learn_start`` to before ``learn_end`` of it are to be learned, the
    text and end mark of the assistant's turns, and none elsewhere (both 0).  The
    pieces of a perspective in the order of ``turn`` are the dialogue, so no
    dialogue has to fit in one row.

    A mark inside a text or name is broken up by a space (``< |im_end| >``), and line
    ends in a name become spaces, so nobody can forge a turn.  Turns with equal
    numbers have no order among themselves.

    Turns without a speaker are by an unnamed user who gets no perspective.  A
    dialogue in which only the system or nobody named speaks has none.  Null texts
    count as empty, rows without a conversation id as one conversation, and
    repeated rows are kept.  Columns beside the four named ones don't go along.
    """
    rows = turns.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), F.col(speaker).alias("speaker"), _unmarked(F.coalesce(F.col(text), F.lit(""))).alias("text"))
    cast = rows.where((F.col("speaker") != system) & F.col("speaker").isNotNull()).select(F.col("conversation").alias("of"), F.col("speaker").alias("perspective")).distinct()
    seen = rows.join(cast, F.col("conversation").eqNullSafe(F.col("of")))
    own = F.coalesce(F.col("speaker") == F.col("perspective"), F.lit(False))
    part = F.when(own, "assistant").when(F.col("speaker") == system, "system").otherwise("user")
    name = F.when((part == "user") & F.col("speaker").isNotNull(), F.concat(F.lit(" name="), _unmarked(F.translate("speaker", "\r\n", "  ")))).otherwise("")
    head, end = F.concat(F.lit("<|im_start|>"), part, name, F.lit("\n")), F.lit("<|im_end|>")
    return seen.select(
        F.col("conversation").alias(conversation),
        "perspective",
        F.col("turn").alias(turn),
        part.alias("part"),
        F.concat(head, "text", end, F.lit("\n")).alias("rendered"),
        F.when(own, F.length(head)).otherwise(0).alias("learn_start"),
        F.when(own, F.length(F.concat(head, "text", end))).otherwise(0).alias("learn_end"),
    )
