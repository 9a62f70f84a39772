"""Approximate profiles that stay cheap at any scale: quantiles, distinct counts, heavy hitters.

Each runs as one scan with map-side partial results, so the shuffle carries a
few small sketches per task instead of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Quartiles and the 99th percentile.
DEFAULT_PROBABILITIES = (0.25, 0.5, 0.75, 0.99)


def approx_quantiles(
    ev: DataFrame,
    value: str = "price",
    group: str = "event_type",
    groups: Sequence[str] = ("view", "purchase"),
    probabilities: Sequence[float] = DEFAULT_PROBABILITIES,
    accuracy: int = 10_000,
) -> DataFrame:
    """``<group>, probability, <value>_estimate`` per group and probability.

    Spark's Greenwald-Khanna summary returns an actual value whose rank is
    within ``n / accuracy`` of the exact one; one pass, partial summaries
    merged after the shuffle.
    """
    probs = [float(p) for p in probabilities]
    per_group = (
        ev.where(F.col(group).isin(list(groups)) & F.col(value).isNotNull())
        .groupBy(group)
        .agg(F.percentile_approx(value, F.array(*[F.lit(p) for p in probs]), accuracy).alias("_q"))
    )
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("probability"), F.col("_q").alias("estimate"))
    return per_group.select(group, F.explode(pairs).alias("_z")).select(
        group,
        F.col("_z.probability").alias("probability"),
        F.col("_z.estimate").cast("double").alias(f"{value}_estimate"),
    )


def approx_distinct_per_day(ev: DataFrame, columns: dict[str, str], rsd: float = 0.01) -> DataFrame:
    """``date`` and one HyperLogLog++ distinct estimate per ``{output: column}`` (nulls not counted).

    ``rsd`` is the relative standard deviation; 0.01 keeps nearly all
    estimates within a few percent, and small counts are almost exact.
    """
    aggs = [F.approx_count_distinct(col, rsd).alias(out) for out, col in columns.items()]
    return ev.groupBy("date").agg(*aggs)


def heavy_hitters(df: DataFrame, key: str, support: float = 0.01) -> DataFrame:
    """``<key>, estimate``: every key holding at least ``support`` of the rows with a key, and its row count.

    Plain counts: each task sends one number per key, which is cheaper than a
    sketch in Python and exact.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("estimate"))
    return counts.where(F.col("estimate") >= F.lit(support) * counts.agg(F.sum("estimate")).scalar())


def daily_visitor_sketches(ev: DataFrame, precision: int = 14) -> DataFrame:
    """``date, visitors``: a HyperLogLog sketch of the users of each date, of at most ``2 ** precision`` bytes.

    Sketches of further events of a date can be stored next to the earlier ones.
    """
    return ev.groupBy("date").agg(F.hll_sketch_agg("user_id", precision).alias("visitors"))


def range_visitors(sketches: DataFrame, ranges: DataFrame) -> DataFrame:
    """``ranges (range_start, range_end)`` with ``visitors_estimate``, merged from the stored sketches of their dates.

    A user active on several dates counts once. A range without events gives 0.
    """
    inside = F.col("date").between(F.col("range_start"), F.col("range_end"))
    merged = ranges.join(sketches, inside, "left")
    return merged.groupBy("range_start", "range_end").agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("visitors")), F.lit(0)).alias("visitors_estimate"))
