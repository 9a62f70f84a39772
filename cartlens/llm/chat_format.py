"""Chat transcripts rendered from the perspective of each participant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.llm.tables import lookup, store

START, END = "<|im_start|>", "<|im_end|>\n"
SYSTEM = "system"


def rotate_perspectives(
    turns: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    speaker_col: str = "role",
    text_col: str = "text",
    turns_per_part: int | None = None,
) -> DataFrame:
    """Each conversation once for every participant: id, ``speaker``, ``part``, ``turns``, ``text``, ``spans``.

    In a row, ``speaker`` is the assistant, whose words ``spans`` mark for
    training, and everybody else is a user with a name. System turns stay
    system turns and nobody's perspective. Turns are in the order of their
    number, then of name and text. Rows that repeat another are rendered once,
    and a null text is empty. A turn without a number has no place in the
    dialogue and becomes a part of its own (``part`` null). A turn without a
    speaker is an unnamed user. ``spans`` are the places (from 0) and lengths in
    ``text`` of what the assistant says, end marks included. An empty table
    gives an empty result.

    Dialogues come whole, as ``part`` 0. Where a training text has to be
    shorter, ``turns_per_part`` cuts them at every so many turn numbers; each
    later part then begins with all system turns of the parts before it, which
    count in its ``turns``.
    """
    number = F.col("turn")
    part = F.when(number.isNotNull(), F.lit(0).cast("bigint")) if turns_per_part is None else F.floor(number / turns_per_part)
    said = store(
        turns.select(
            F.col(conv_col).alias("conv"),
            F.col(turn_col).cast("bigint").alias("turn"),
            F.col(speaker_col).alias("name"),
            F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        )
        .distinct()
        .withColumn("part", part),
        "distinct-turns",
    )
    # One name per participant and row; the turns of a conversation only count.
    cast = store(
        said.groupBy("conv").agg(
            F.collect_set(F.when(F.col("name") != SYSTEM, F.col("name"))).alias("speakers"),
            F.count("*").alias("size"),
            F.collect_set("part").alias("parts"),
        ),
        "participants",
    )
    if turns_per_part is not None:
        later = cast.where(F.size("parts") > 1).select(F.col("conv").alias("_conv"), F.explode("parts").alias("_part"))
        system = said.where(F.col("name") == SYSTEM)
        repeated = system.join(later, system["conv"].eqNullSafe(later["_conv"]) & (system["part"] < later["_part"]))
        said = said.unionByName(repeated.select("conv", "turn", "name", "text", F.col("_part").alias("part")))
    seen = lookup(said, cast.drop("parts"), "conv", "size", ["turn", "text"]).withColumn("speaker", F.explode("speakers"))

    own = F.coalesce((F.col("name") == F.col("speaker")) & (F.col("name") != SYSTEM), F.lit(False))
    named = F.concat(F.lit("user"), F.coalesce(F.concat(F.lit(" name="), "name"), F.lit("")))
    role = F.when(F.col("name") == SYSTEM, F.lit(SYSTEM)).when(own, F.lit("assistant")).otherwise(named)
    alone = F.when(F.col("turn").isNull(), F.xxhash64("name", "text"))
    pieces = seen.select(
        "conv", "speaker", "part", "turn", "name", "text", alone.alias("alone"), own.alias("learn"),
        F.concat(F.lit(START), role, F.lit("\n")).alias("head"), F.concat("text", F.lit(END)).alias("body"),
    )
    # Where a turn begins is the length of all before it. Grouping needs no further shuffle.
    text = ["conv", "speaker", "part", "alone"]
    before = Window.partitionBy(*text).orderBy("turn", "name", "text").rowsBetween(Window.unboundedPreceding, -1)
    begins = F.coalesce(F.sum(F.char_length("head") + F.char_length("body")).over(before), F.lit(0)).cast("int")
    placed = pieces.withColumn("at", begins)
    turn = F.struct("at", "head", "body", "learn")
    grouped = placed.groupBy(*text).agg(F.sort_array(F.collect_list(turn)).alias("turns_said"))
    span = lambda t: F.struct((t["at"] + F.char_length(t["head"])).alias("start"), F.char_length(t["body"]).alias("length"))
    return grouped.select(
        F.col("conv").alias(conv_col),
        "speaker",
        "part",
        F.size("turns_said").alias("turns"),
        F.array_join(F.transform("turns_said", lambda t: F.concat(t["head"], t["body"])), "").alias("text"),
        F.transform(F.filter("turns_said", lambda t: t["learn"]), span).alias("spans"),
    )
