"""Dialogues as training text from the perspective of each participant.

A dialogue among several parties is rendered once for every participant.  In its own rendering a
participant is the assistant, whose turns are trained on; all others are users with their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.tables import table

#: Roles that give instructions and take no perspective.
DIRECTORS = ("system",)
END = "<|end|>\n"


def _header(speaker: Column, perspective: Column) -> Column:
    name = F.coalesce(speaker, F.lit("unknown"))
    return (F.when(speaker == perspective, F.lit("<|assistant|>\n")).when(speaker.isin(*DIRECTORS), F.concat(F.lit("<|"), speaker, F.lit("|>\n")))
            .otherwise(F.concat(F.lit("<|user:"), name, F.lit("|>\n"))))


def rotate_perspectives(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role", text: str = "text",
                        part_turns: int | None = None) -> DataFrame:
    """Render every conversation once for each of its participants.

    Returns ``conv_id``, ``assistant`` (the participant in that role), ``part``, ``n_turns``,
    ``text`` and ``trained``: start and end (exclusive) of each stretch of ``text`` to train on, in
    characters; these are the assistant's words with the end mark after them.

    Participants are all speakers but DIRECTORS.  A dialogue is rendered whole, as ``part`` 0, and so
    takes as much memory as its text.  With ``part_turns``, part p holds the turns numbered p *
    ``part_turns`` and up, for dialogues longer than a row can be; every participant gets every part.
    Turns with equal numbers follow each other by speaker and text; turns without number come
    first, as a part -1 of their own if there are parts.  A turn without speaker is a user named
    ``unknown``, a null text is empty, and a null conversation is a conversation like others.
    Conversations without participant give no row.  ``<|`` inside names and texts is parted by a
    space, so that nobody can speak for others.
    """
    plain = lambda column: F.replace(F.col(column).cast("string"), F.lit("<|"), F.lit("< |"))
    rows = turns.select(F.col(conversation).alias("conv_id"), F.col(turn).cast("long").alias("turn"), plain(speaker).alias("speaker"),
                        F.coalesce(plain(text), F.lit("")).alias("text"))
    part = F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(-1)) if part_turns else F.lit(0)
    parts = rows.groupBy("conv_id", part.cast("long").alias("part")).agg(F.sort_array(F.collect_list(F.struct("turn", "speaker", "text"))).alias("turns"))
    people = (rows.where(F.col("speaker").isNotNull() & ~F.col("speaker").isin(*DIRECTORS))
              .select(F.col("conv_id").alias("of"), F.col("speaker").alias("assistant")).distinct())
    own = lambda t: F.coalesce(t["speaker"] == F.col("assistant"), F.lit(False))
    pieces = F.transform("turns", lambda t: F.struct(_header(t["speaker"], F.col("assistant")).alias("header"), F.concat(t["text"], F.lit(END)).alias("words"), own(t).alias("own")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def walk(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["header"])
        end = begin + F.length(piece["words"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(piece["own"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return (parts.join(people, F.col("conv_id").eqNullSafe(F.col("of")))
            .select("conv_id", "assistant", "part", F.size("turns").alias("n_turns"), pieces.alias("pieces"))
            .select("conv_id", "assistant", "part", "n_turns",
                    F.array_join(F.transform("pieces", lambda p: F.concat(p["header"], p["words"])), "").alias("text"),
                    F.aggregate("pieces", start, walk)["spans"].alias("trained")))


def conversation_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """All conversations, rendered for each of their participants."""
    return rotate_perspectives(table(spark, folder, "conversations"))
