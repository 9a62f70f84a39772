"""Top-k reports: products, categories, brands, hours and users.

Each ranking counts with a partial aggregate, then keeps the top ``n`` per
group with a filtered ``row_number``, which Spark turns into a group limit
applied before and after the shuffle.  Null keys are never ranked, and ties
break on the key ascending so every report is repeatable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.ranking import top_n_per_group
from cartlens.operators.segments import returning_users
from cartlens.schema import CONVERSION_TYPES

RANKED_TYPES = ("view", "cart", "purchase")


def _top_scoped(ev: DataFrame, key: str, types: Sequence[str], n: int) -> DataFrame:
    """``scope, event_type, rank, <key>, events, first_seq``: top keys over all users and over converted ones.

    One scan counts rows by user before users are told apart, so a busy user is
    no more than their distinct keys. Null keys are not ranked.
    """
    per_user = ev.where(F.col("event_type").isin(*types, *CONVERSION_TYPES)).groupBy("user_id", "event_type", key).agg(
        F.count("*").alias("n"), F.min("event_seq").alias("seq")
    )
    converted = F.max(F.col("event_type").isin(*CONVERSION_TYPES)).over(Window.partitionBy("user_id"))
    flagged = per_user.withColumn("converted", converted).where(F.col("event_type").isin(*types) & F.col(key).isNotNull())
    of_converted = lambda c: F.when(F.col("converted"), F.col(c))
    counts = flagged.groupBy("event_type", key).agg(
        F.sum("n").alias("all"), F.min("seq").alias("all_seq"), F.sum(of_converted("n")).alias("converted"), F.min(of_converted("seq")).alias("converted_seq")
    )
    scopes = [F.struct(F.lit(scope).alias("scope"), F.col(scope).alias("events"), F.col(f"{scope}_seq").alias("first_seq")) for scope in ("all", "converted")]
    rows = counts.select("event_type", key, F.inline(F.array(*scopes))).where(F.col("events").isNotNull())
    top = top_n_per_group(rows, ["scope", "event_type"], [F.desc("events"), F.asc(key)], n)
    return top.select("scope", "event_type", F.col("rank").cast("int"), key, "events", "first_seq")


def _with_first_row(top: DataFrame, ev: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Replace ``first_seq`` by the ``attributes`` of that row; ``top`` has a fixed number of rows."""
    first = ev.select(F.col("event_seq").alias("first_seq"), *attributes)
    return first.join(F.broadcast(top), "first_seq").select(*[c for c in top.columns if c != "first_seq"], *attributes)


def top_products(ev: DataFrame, n: int = 10, types: Sequence[str] = RANKED_TYPES) -> DataFrame:
    """Most frequent products per scope and event type, with code and brand of the first counted row."""
    return _with_first_row(_top_scoped(ev, "product_id", types, n), ev, ["category_code", "brand"])


def top_categories(ev: DataFrame, n: int = 10, types: Sequence[str] = RANKED_TYPES) -> DataFrame:
    """Most frequent category ids per scope and event type, with the first code seen."""
    return _with_first_row(_top_scoped(ev, "category_id", types, n), ev, ["category_code"])


def top_brands(ev: DataFrame, n: int = 10, types: Sequence[str] = RANKED_TYPES) -> DataFrame:
    """Most frequent non-null brands per scope and event type; text compared exactly."""
    return _top_scoped(ev, "brand", types, n).drop("first_seq")


def peak_hours(ev: DataFrame, n: int = 5, types: Sequence[str] = RANKED_TYPES) -> DataFrame:
    """Busiest hours of day overall ('all') and per event type."""
    per_hour = ev.groupBy("hour").agg(
        F.count("*").alias("all"), *[F.count_if(F.col("event_type") == t).alias(t) for t in types]
    )
    long = per_hour.unpivot("hour", ["all", *types], "event_type", "events").where(F.col("events") > 0)
    top = top_n_per_group(long, ["event_type"], [F.desc("events"), F.asc("hour")], n)
    return top.select("event_type", F.col("rank").cast("int"), "hour", F.col("events").cast("bigint"))


def top_categories_in_hours(
    ev: DataFrame, hours: Sequence[int] = (11, 12, 13, 14), n: int = 10, event_type: str = "purchase"
) -> DataFrame:
    """Category ids most often bought in a part of the day (lunchtime by default)."""
    rows = ev.where((F.col("event_type") == event_type) & F.col("hour").isin(*hours))
    counts = rows.groupBy("category_id").agg(F.count("*").alias("purchases"), F.min_by(F.struct("category_code"), "event_seq").alias("first"))
    top = top_n_per_group(counts, [], [F.desc("purchases"), F.asc("category_id")], n)
    return top.select(F.col("rank").cast("int"), "category_id", "purchases", "first.category_code")


def top_users(ev: DataFrame, n: int = 1) -> DataFrame:
    """Users with the most events and with the most purchases."""
    per_user = ev.groupBy("user_id").agg(
        F.count("*").alias("events"), F.count_if(F.col("event_type") == "purchase").alias("purchases")
    )
    long = per_user.unpivot("user_id", ["events", "purchases"], "measure", "n").where(F.col("n") > 0)
    top = top_n_per_group(long, ["measure"], [F.desc("n"), F.asc("user_id")], n)
    return top.select("measure", F.col("rank").cast("int"), "user_id", F.col("n").alias("events"))


def returning_top_products(ev: DataFrame, n: int = 5, min_days: int = 2) -> DataFrame:
    """Products most purchased by users active on at least ``min_days`` dates (first-day purchases included)."""
    back = returning_users(ev, min_days).select("user_id")
    rows = ev.where(F.col("event_type") == "purchase").join(back, "user_id", "left_semi")
    counts = rows.groupBy("product_id").agg(F.count("*").alias("purchases"))
    top = top_n_per_group(counts, [], [F.desc("purchases"), F.asc("product_id")], n)
    return top.select(F.col("rank").cast("int"), "product_id", "purchases")
