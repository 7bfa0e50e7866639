"""Turn conversations into training dialogues, one for each participant, with SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Control marks of the rendered format.
START, END = "<|im_start|>", "<|im_end|>\n"


def _escaped(text: Column) -> Column:
    """Text in which no control mark can open: ``<|`` gets a backslash, ``<\\|`` one more, and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def rotate_perspectives(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role",
                        text_col: str = "text", instructions: tuple[str, ...] = ("system",),
                        part_turns: int = 256) -> DataFrame:
    """Every dialogue as seen by each of its participants.

    In one rendering its participant speaks as ``assistant``; all others are ``user`` with their name, and speakers
    listed in ``instructions`` stay ``system`` and get no rendering of their own.  ``masks`` holds the character
    ranges, end marks included, that the participant wrote: the part of ``text`` to learn from.

    Long conversations are rendered in parts of ``part_turns`` turn numbers, counted from 0, so no task gathers an
    unbounded one; every participant gets all parts, whoever speaks in them.  Turns that share a number follow speaker and
    text.  Exact repeats of a turn count once.  A null text is empty, a null speaker is ``unknown``, null turn
    numbers come first, in part 0, and null conversation ids form one conversation.  Other columns are ignored.
    """
    speaker = F.coalesce(F.col(speaker_col).cast("string"), F.lit("unknown"))
    lines = turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).cast("long").alias("turn"),
                         speaker.alias("speaker"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    part = F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(0)).cast("long")
    parts = (lines.withColumn("part", part).groupBy("conv_id", "part")
             .agg(F.array_sort(F.collect_set(F.struct("turn", "speaker", "text"))).alias("lines")))
    speakers = (lines.where(~F.col("speaker").isin(*instructions)).groupBy("conv_id", "speaker").agg(F.lit(0))
                .select(F.col("conv_id").alias("conversation"), F.col("speaker").alias("participant")))
    views = parts.join(speakers, parts["conv_id"].eqNullSafe(speakers["conversation"]))
    name = F.col("participant")

    def head(line: Column) -> Column:
        who = (F.when(line["speaker"] == name, "assistant").when(line["speaker"].isin(*instructions), "system")
               .otherwise(F.concat(F.lit("user name="), _escaped(F.regexp_replace(line["speaker"], r"\s+", "_")))))
        return F.concat(F.lit(START), who, F.lit("\n"))

    rendered = F.transform("lines", lambda t: F.struct(
        head(t).alias("head"), F.concat(_escaped(t["text"]), F.lit(END)).alias("body"),
        (t["speaker"] == name).alias("own")))
    views = views.withColumn("rendered", rendered)
    start = F.expr("named_struct('at', 0, 'masks', cast(array() as array<struct<start:int,end:int>>))")

    def step(state: Column, line: Column) -> Column:
        first = state["at"] + F.length(line["head"])
        last = first + F.length(line["body"])
        mask = F.array(F.struct(first.alias("start"), last.alias("end")))
        return F.struct(last.alias("at"), F.when(line["own"], F.concat(state["masks"], mask))
                        .otherwise(state["masks"]).alias("masks"))

    return views.select(
        "conv_id", "part", "participant", F.size("lines").alias("n_turns"),
        F.array_join(F.transform("rendered", lambda t: F.concat(t["head"], t["body"])), "").alias("text"),
        F.aggregate("rendered", start, step, lambda state: state["masks"]).alias("masks"))
