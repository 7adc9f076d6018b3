"""Training dialogues from every participant's point of view.

A conversation among several speakers gives one training example per speaker: that speaker's turns
become the assistant's, everyone else appears as a named user, and only the assistant's words are
marked for the loss.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def rotate_perspectives(
    turns: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    speaker_col: str = "role",
    text_col: str = "text",
    narrators: Sequence[str] = ("system",),
    turns_per_part: int = 256,
) -> DataFrame:
    """``conv_id, perspective, part, text, loss_spans, n_turns, n_trained``, one row for each
    participant and each part of the dialogue.

    ``text`` is the dialogue as that participant sees it; ``loss_spans`` are the (start, length)
    character ranges of the assistant's words and of the mark that ends them. Turns numbered
    0 to ``turns_per_part`` - 1 are part 0, and so on, so a conversation of any length is rendered
    by many tasks; parts in order are the whole dialogue. Speakers in ``narrators`` are context in
    every rendering and have none of their own.

    Turns are ordered by number, those with the same number by speaker and text. A repeated row is
    one turn; a null text is an empty turn; a null speaker is ``unknown``; a null turn number comes
    first. Marks that occur inside a text are broken up with a space, so no text can open a turn.
    A conversation of narrators alone has no participant and gives no row.
    """
    said = turns.select(
        F.col(f"`{conv_col}`").alias("conv_id"),
        F.col(f"`{turn_col}`").cast("long").alias("turn"),
        F.coalesce(F.col(f"`{speaker_col}`"), F.lit("unknown")).alias("speaker"),
        F.replace(F.coalesce(F.col(f"`{text_col}`"), F.lit("")), F.lit("<|"), F.lit("< |")).alias("text"),
    ).distinct()
    part = F.floor(F.coalesce("turn", F.lit(0)) / turns_per_part).cast("long")
    parts = said.groupBy("conv_id", part.alias("part")).agg(
        F.sort_array(F.collect_list(F.struct("turn", "speaker", "text"))).alias("turns")
    )
    participants = said.where(~F.col("speaker").isin(*narrators)).select(
        F.col("conv_id").alias("of"), F.col("speaker").alias("perspective")
    ).distinct()
    seen = parts.join(participants, parts["conv_id"].eqNullSafe(participants["of"])).drop("of")

    def rendered(t):
        own = t["speaker"] == F.col("perspective")
        name = F.replace(F.regexp_replace(t["speaker"], r"\s+", "_"), F.lit("<|"), F.lit("< |"))
        head = (
            F.when(own, F.lit("assistant"))
            .when(t["speaker"].isin(*narrators), name)
            .otherwise(F.concat(F.lit("user name="), name))
        )
        return F.struct(
            F.concat(F.lit(OPEN), head, F.lit("\n")).alias("head"), F.concat(t["text"], F.lit(CLOSE)).alias("body"), own.alias("own")
        )

    span = "array<struct<start:int,length:int>>"

    def add(s, t):
        start = s["at"] + F.length(t["head"])
        length = F.length(t["body"])
        here = F.when(t["own"], F.array(F.struct(start.alias("start"), length.alias("length")))).otherwise(F.array().cast(span))
        return F.struct((start + length).alias("at"), F.concat(s["spans"], here).alias("spans"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast(span).alias("spans"))
    return (
        seen.withColumn("turns", F.transform("turns", rendered))
        .withColumn("loss_spans", F.aggregate("turns", none, add, lambda s: s["spans"]))
        .select(
            "conv_id",
            "perspective",
            "part",
            F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"])), "").alias("text"),
            "loss_spans",
            F.size("turns").alias("n_turns"),
            F.size("loss_spans").alias("n_trained"),
        )
    )
