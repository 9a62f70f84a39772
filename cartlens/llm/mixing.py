"""Mixing of sources to target weights by hash thresholds.

Every document has a fixed random place, its hash. A source that needs a part
of its words takes the documents below a threshold. The threshold comes from a
histogram of words by source and hash bucket: whole buckets are taken while the
budget lasts, and only the bucket on the boundary is cut finer. Larger budgets
contain smaller ones, and nothing is sorted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.llm.tables import lookup, store

WORD = r"[^\x20\x09-\x0D]+"
PLACE_BITS = 60
# Bits of the hash that each histogram resolves: at most 4096 buckets a source.
ROUND_BITS = 12


def count_words(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def _targets(sources: DataFrame, weights: list[float], share: float, max_repeats: float) -> DataFrame:
    """Add ``target`` to one row per source: its part of ``share`` times all words, by weight.

    A target stops at ``max_repeats`` times its source, and the others share
    the rest by weight. That means least(limit, level * weight) with one common
    level. With sources ordered by limit / weight, the level is the largest of
    the levels that result when the sources before each one are at their limits.
    The windows are over one row per source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("limit") / F.col("weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    budget = F.lit(share) * F.sum("source_size").over(everything)
    level = (budget - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    return (
        sources.withColumn("place", place)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), F.pmod("place", F.lit(len(weights))).cast("int") + 1))
        .withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("level", level)
        .withColumn("target", F.least("limit", F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_size", "documents", "target")
    )


def _thresholds(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """``(source, threshold)``: documents placed below it hold about ``budget`` words of the source.

    Each round looks at the documents in the boundary bucket of the round before,
    until no such bucket holds two different places.
    """
    # Open buckets: the boundary's first place and what is left of the budget there.
    state = budgets.select("source", "documents", F.lit(0).cast("bigint").alias("start"), F.col("budget").alias("left"))
    closed = []
    for free in range(PLACE_BITS - ROUND_BITS, -1, -ROUND_BITS):
        held = lookup(sized.select("source", "place", "size"), state, "source", "documents", ["place"])
        inside = held.where(F.shiftright(F.col("place"), free + ROUND_BITS) == F.shiftright(F.col("start"), free + ROUND_BITS))
        buckets = inside.groupBy("source", F.shiftright("place", free).alias("bucket")).agg(
            F.sum("size").alias("words"), F.first("left").alias("left"), F.min("place").alias("low"), F.max("place").alias("high")
        )
        # At most 2 ** ROUND_BITS rows a source.
        running = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        boundary = (
            buckets.withColumn("upto", F.sum("words").over(running))
            .where("upto > left")
            .groupBy("source")
            .agg(F.min_by(F.struct("bucket", "words", "low", "high", (F.col("left") - F.col("upto") + F.col("words")).alias("left")), "bucket").alias("b"))
            .select(F.col("source").alias("_source"), "b.*")
        )
        found = store(
            state.select("source", "documents")
            .join(boundary, F.col("source").eqNullSafe(F.col("_source")), "left")
            .drop("_source"),
            "boundary-buckets",
        )
        # A single place is taken when that comes nearer to the budget; without a boundary all are.
        single = F.when(F.col("left") * 2 >= F.col("words"), F.col("high") + 1).otherwise(F.col("low"))
        done = F.col("bucket").isNull() | (F.col("low") == F.col("high"))
        closed.append(
            found.where(done).select("source", F.when(F.col("bucket").isNull(), F.lit(1 << PLACE_BITS)).otherwise(single).alias("threshold"))
        )
        state = found.where(~done).select("source", "documents", F.shiftleft("bucket", free).alias("start"), "left")
        if state.isEmpty():
            break
    return reduce(DataFrame.unionByName, closed)


def _place(doc_id: Column, size: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(doc_id, size), 64 - PLACE_BITS)


def _sizes(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), count_words(F.col(text_col)).alias("size"))
    return store(rows.withColumn("place", _place(F.col("id"), F.col("size"))), "document-sizes")


def _source_plan(sized: DataFrame, weights: list[float], share: float, max_repeats: int) -> DataFrame:
    """One row per source: its size and target, how often it is taken whole, and the threshold for once more."""
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
    targets = store(
        _targets(sources, weights, share, max_repeats)
        .withColumn("whole", whole.cast("int"))
        .withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size")),
        "source-targets",
    )
    thresholds = _thresholds(sized, targets.where("budget > 0"))
    plan = targets.join(
        thresholds.select(F.col("source").alias("_source"), "threshold"), F.col("source").eqNullSafe(F.col("_source")), "left"
    )
    return store(plan.select("source", "source_size", "documents", "target", "whole", F.coalesce("threshold", F.lit(0)).alias("threshold")), "source-plan")


def mix_sources(
    docs: DataFrame,
    weights: list[float],
    share: float,
    max_repeats: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per row of ``docs``: its id, ``size``, ``source_size``, ``target`` and ``copies`` to take.

    Sources in code-point order, null last, get ``weights`` in turn, and
    together ``share`` times all words; see ``_targets``. A source is taken
    whole as often as its target allows, and once more below its threshold.
    The choice depends on ids alone, so reruns agree, and rows with the same id
    and size are taken alike. A document without words counts as taken with the
    others. An empty table gives an empty result.
    """
    sized = _sizes(docs, id_col, text_col, source_col)
    plan = _source_plan(sized, weights, share, max_repeats)
    return lookup(sized, plan, "source", "documents", ["id"]).select(
        F.col("id").alias(id_col),
        "size",
        "source_size",
        "target",
        (F.col("whole") + (F.col("place") < F.col("threshold")).cast("int")).alias("copies"),
    )


def take_mix(
    docs: DataFrame,
    weights: list[float],
    share: float,
    max_repeats: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """``docs`` as ``mix_sources`` takes them: each row as often as its ``copies`` say, possibly not at all."""
    plan = _source_plan(_sizes(docs, id_col, text_col, source_col), weights, share, max_repeats)
    rows = docs.select(
        F.struct("*").alias("row"), F.col(source_col).alias("source"), _place(F.col(id_col), count_words(F.col(text_col))).alias("place")
    )
    planned = lookup(rows, plan.select("source", "documents", "whole", "threshold"), "source", "documents", ["place"])
    copies = F.col("whole") + (F.col("place") < F.col("threshold")).cast("int")
    return planned.select("row", F.explode(F.array_repeat(F.lit(0), copies))).select("row.*")
