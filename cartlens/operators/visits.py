"""Reports on visits and campaigns: session funnels, conversion by session and by category, date ranges."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.money import cents
from cartlens.functions.ranking import top_n_per_group
from cartlens.operators.metrics import step_conversion
from cartlens.session import shuffle_partitions

# A session with more products is joined in parts of about this many.
PRODUCTS_PER_PART = 512

FUNNEL = {"view": "viewed", "cart": "carted", "purchase": "purchased"}


def _any(condition: Column) -> Column:
    return F.coalesce(F.bool_or(condition), F.lit(False))


def session_funnel(ev: DataFrame) -> DataFrame:
    """Per session: its user, which of view, cart and purchase it reached, and in what order (``path``)."""
    first = {kind: F.min(F.when(F.col("event_type") == kind, F.struct("event_time", "event_seq"))) for kind in FUNNEL}
    sessions = ev.where(F.col("user_session").isNotNull()).groupBy("user_session").agg(
        F.min_by("user_id", "event_seq").alias("user_id"), *[at.alias(kind) for kind, at in first.items()]
    )
    reached = [F.struct(F.col(kind).alias("at"), F.lit(kind).alias("kind")) for kind in FUNNEL]
    in_order = F.sort_array(F.filter(F.array(*reached), lambda r: r["at"].isNotNull()))
    return sessions.select(
        "user_session",
        "user_id",
        *[F.col(kind).isNotNull().alias(flag) for kind, flag in FUNNEL.items()],
        F.array_join(F.transform(in_order, lambda r: r["kind"]), ">").alias("path"),
    )


def session_conversion(ev: DataFrame) -> DataFrame:
    """Step conversion within single sessions, next to that of users over all their visits."""
    visits = ev.where(F.col("user_session").isNotNull()).select(F.col("user_session").alias("user_id"), "event_type")
    by_session = step_conversion(visits).toDF("step", "from_sessions", "both_sessions", "session_pct")
    return by_session.join(step_conversion(ev).withColumnRenamed("pct", "user_pct"), "step")


def category_conversion(ev: DataFrame) -> DataFrame:
    """Viewers of each top-level category and brand, and the shares of them who also carted or bought there."""
    flags = {flag: _any(F.col("event_type") == kind).alias(flag) for kind, flag in FUNNEL.items()}
    # The log shrinks to one row per user and pair of values before it is counted under both of them.
    category = F.substring_index("category_code", ".", 1).alias("category")
    pairs = ev.groupBy(category, "brand", "user_id").agg(*flags.values())
    values = F.array(*[F.struct(F.lit(name).alias("dimension"), F.col(name).alias("value")) for name in ("category", "brand")])
    users = (
        pairs.select(F.explode(values).alias("of"), "user_id", *flags)
        .where("of.value IS NOT NULL")
        .groupBy("of.dimension", "of.value", "user_id")
        .agg(*[F.bool_or(flag).alias(flag) for flag in flags])
    )
    counted = users.groupBy("dimension", "value").agg(
        F.count(F.when(F.col("viewed"), F.col("user_id"))).alias("viewers"),
        *[F.count(F.when(F.col("viewed") & F.col(flag), F.col("user_id"))).alias(flag) for flag in ("carted", "purchased")],
    )
    share = lambda flag: F.try_divide(F.col(flag) * 100.0, F.col("viewers"))
    return counted.select("*", share("carted").alias("view_to_cart_pct"), share("purchased").alias("view_to_purchase_pct"))


def compare_date_ranges(ev: DataFrame, ranges: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    """Active users, buyers and revenue of each range of local dates, both ends included; ranges may overlap."""
    bought = F.col("event_type") == "purchase"
    days = ev.groupBy("user_id", "date").agg(_any(bought).alias("bought"), F.sum(F.when(bought, cents(F.col("price")))).alias("spent"))
    table = ev.sparkSession.createDataFrame(list(dict.fromkeys(ranges)), "range_start date, range_end date")
    spans = F.array(*[F.struct(F.lit(a).alias("range_start"), F.lit(b).alias("range_end")) for a, b in ranges])
    inside = F.filter(spans, lambda r: F.col("date").between(r["range_start"], r["range_end"]))
    users = days.select(F.explode(F.array_distinct(inside)).alias("r"), "user_id", "bought", "spent")
    found = users.groupBy("r.range_start", "r.range_end").agg(
        F.count_distinct("user_id").alias("active_users"),
        F.count_distinct(F.when(F.col("bought"), F.col("user_id"))).alias("buyers"),
        F.sum("spent").alias("spent"),
    )
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    # One row per range.
    every = Window.partitionBy()
    return table.join(found, ["range_start", "range_end"], "left").select(
        "range_start",
        "range_end",
        count("active_users"),
        count("buyers"),
        F.coalesce(F.col("spent").cast("double"), F.lit(0.0)).alias("revenue"),
        F.bround(F.avg(F.coalesce("active_users", F.lit(0))).over(every), 0).cast("bigint").alias("mean_active_users"),
    )


def products_viewed_together(ev: DataFrame, n: int = 10) -> DataFrame:
    """``product_id, rank, other_product_id, sessions``: the ``n`` products most often viewed in the same sessions.

    Each pair of products is counted once, lower id first, and listed under both
    afterwards.  A session travels once, as the list of its products.  That of a
    very long one is copied to several tasks, each of which pairs a part of the
    products with all higher ones.
    """
    views = ev.where((F.col("event_type") == "view") & F.col("user_session").isNotNull())
    seen = views.groupBy("user_session").agg(F.sort_array(F.collect_set("product_id")).alias("products"))
    seen = seen.withColumn("parts", F.floor(F.size("products") / PRODUCTS_PER_PART) + 1)
    short = seen.where("parts = 1").withColumn("part", F.lit(0).cast("bigint"))
    long = seen.where("parts > 1").withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
    dealt = short.unionByName(long.repartition(shuffle_partitions(ev.sparkSession), "user_session", "part"))
    lower = dealt.select("products", "parts", "part", F.posexplode("products").alias("at", "a")).where("at % parts = part")
    higher = F.slice("products", F.col("at") + 2, F.size("products"))
    pairs = lower.select("a", F.explode(higher).alias("b")).groupBy("a", "b").agg(F.count("*").alias("sessions"))
    both = F.array(*[F.struct(F.col(x).alias("product_id"), F.col(y).alias("other_product_id")) for x, y in ("ab", "ba")])
    listed = pairs.select(F.inline(both), "sessions")
    top = top_n_per_group(listed, ["product_id"], [F.desc("sessions"), F.asc("other_product_id")], n)
    return top.select("product_id", F.col("rank").cast("int"), "other_product_id", "sessions")


def peak_concurrent_sessions(ev: DataFrame) -> DataFrame:
    """``date, peak_sessions, peak_time``: the most sessions open in the same second of a date, and the first such second.

    A session is open from its first to its last event, both seconds included.
    It is cut at midnight, so every date is added up on its own, over one row a
    second at most.
    """
    sessions = ev.where(F.col("user_session").isNotNull()).groupBy("user_session").agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    days = F.sequence(F.to_date("first"), F.to_date("last"))
    second = lambda time: F.timestamp_diff("SECOND", F.col("date").cast("timestamp_ntz"), time)
    open_from = F.greatest(second(F.col("first")), F.lit(0))
    open_until = F.least(second(F.col("last")) + 1, F.lit(24 * 3600))
    marks = F.array(F.struct(open_from.alias("second"), F.lit(1).alias("change")), F.struct(open_until.alias("second"), F.lit(-1).alias("change")))
    changes = sessions.select("first", "last", F.explode(days).alias("date")).select("date", F.inline(marks))
    changes = changes.groupBy("date", "second").agg(F.sum("change").alias("change"))
    running = changes.withColumn("open", F.sum("change").over(Window.partitionBy("date").orderBy("second")))
    peak = running.groupBy("date").agg(F.max(F.struct("open", (-F.col("second")).alias("earliness"))).alias("peak"))
    time = F.timestamp_add("SECOND", -F.col("peak.earliness"), F.col("date").cast("timestamp_ntz"))
    return peak.select("date", F.col("peak.open").alias("peak_sessions"), time.alias("peak_time"))


def revenue_subtotals(ev: DataFrame, depths: int = 3) -> DataFrame:
    """Purchases and revenue by date, category depth and brand, with the subtotals over each of them.

    ``by_date``, ``category_depth`` (0 for all categories) and ``by_brand`` tell
    subtotals from groups without a category or brand. Purchases are added up
    once by the finest groups, and all subtotals are formed from those.
    """
    levels = [f"category{depth}" for depth in range(1, depths + 1)]
    codes = [F.substring_index("category_code", ".", depth).alias(level) for depth, level in enumerate(levels, 1)]
    finest = ev.where("event_type = 'purchase'").select("date", "brand", *codes, cents(F.col("price")).alias("cents"))
    finest = finest.groupBy("date", "brand", *levels).agg(F.count("*").alias("purchases"), F.sum("cents").alias("cents"))
    ways = [[*date, *level, *brand] for date in ([], ["date"]) for level in ([], *[[c] for c in levels]) for brand in ([], ["brand"])]
    grouped = lambda c: F.grouping(c) == 0
    depth = F.coalesce(*[F.when(grouped(level), n) for n, level in enumerate(levels, 1)], F.lit(0))
    totals = finest.groupingSets([[F.col(c) for c in way] for way in ways], "date", *levels, "brand").agg(
        grouped("date").alias("by_date"), depth.alias("category_depth"), grouped("brand").alias("by_brand"), F.sum("purchases").alias("purchases"), F.sum("cents").alias("cents")
    )
    # Without any purchase there is no group, not even the total.
    return totals.where("purchases > 0").select(
        "by_date", "date", "category_depth", F.coalesce(*levels).alias("category"), "by_brand", "brand", "purchases", F.col("cents").cast("double").alias("revenue")
    )
