"""How shoppers get to a purchase: prices seen before, visits, categories on the way, time taken, interest."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.operators.cleaning import DEFAULT_END
from cartlens.operators.sequences import asof_join, carry_forward
from cartlens.session import stored

VISIT_PAUSE = dt.timedelta(minutes=30)
HALF_LIFE = dt.timedelta(days=7)
START, BOUGHT, LEFT = "start", "bought", "left"


def last_viewed_price(ev: DataFrame) -> DataFrame:
    """Every purchase with the time and price at which the shopper last viewed the product until then."""
    bought = ev.where("event_type = 'purchase'").select("event_seq", "user_id", "product_id", "event_time", "date", F.col("price").alias("paid_price"))
    views = ev.where("event_type = 'view'").select("user_id", "product_id", "date", "event_time", "event_seq", "price")
    seen = {"viewed_time": "event_time", "viewed_price": "price"}
    return asof_join(bought, views, ["user_id", "product_id"], "event_time", "event_seq", "date", seen).drop("date")


def visits_by_inactivity(ev: DataFrame, pause: dt.timedelta = VISIT_PAUSE) -> DataFrame:
    """Visits of every user, which end at pauses of ``pause`` or more, with the delivered session ids in them.

    ``given_sessions`` counts the session ids of a visit, ``split_sessions``
    those of them that occur in another visit too.
    """
    # The log is dealt once, by user and day. What leaves a day is a row for each session of each of its visits.
    of_day, so_far = Window.partitionBy("user_id", "date").orderBy("event_time"), (Window.unboundedPreceding, 0)
    times = ev.where(F.col("user_id").isNotNull()).select("user_id", "date", "event_time", "user_session").repartition("user_id", "date")
    times = times.withColumn("previous", F.lag("event_time").over(of_day))
    times = times.withColumn("begin", F.when(F.col("event_time") - F.col("previous") >= F.lit(pause), F.col("event_time")))
    times = times.withColumn("begin", F.last("begin", True).over(of_day.rowsBetween(*so_far)))
    pieces = times.groupBy("user_id", "date", "begin", "user_session").agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.count("*").alias("events")
    )
    pieces = stored(pieces, "visits-by-day")

    # A day's first visit may have begun on an earlier day.
    days = pieces.groupBy("user_id", "date").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.max("begin").alias("latest"))
    by_day = Window.partitionBy("user_id").orderBy("date")
    idle = F.col("first") - F.lag("last").over(by_day)
    days = days.withColumn("opening", F.when(idle.isNull() | (idle >= F.lit(pause)), F.col("first")))
    carried = F.last(F.coalesce("latest", "opening"), True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    days = days.select("user_id", "date", F.coalesce("opening", carried).alias("day_start"))

    parts = pieces.join(days, ["user_id", "date"]).groupBy("user_id", F.coalesce("begin", "day_start").alias("visit_start"), "user_session").agg(
        F.max("last").alias("visit_end"), F.sum("events").alias("events")
    )
    split = parts.where(F.col("user_session").isNotNull()).groupBy("user_session").agg(F.count("*").alias("visits")).where("visits > 1")
    return parts.join(split, "user_session", "left").groupBy("user_id", "visit_start").agg(
        F.max("visit_end").alias("visit_end"),
        F.sum("events").alias("events"),
        F.count("user_session").alias("given_sessions"),
        F.count("visits").alias("split_sessions"),
    )


def category_steps(ev: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Steps ``(source, target, steps)`` between top-level categories, and the ``shoppers`` of each ``category``.

    A shopper's chain runs over their views of products with a category, up to
    the first purchase. It begins in ``start`` and ends in ``bought`` or ``left``.
    """
    at = F.struct("event_time", "event_seq")
    first = ev.where("event_type = 'purchase'").groupBy("user_id").agg(F.min(at).alias("first_purchase"))
    views = ev.where((F.col("event_type") == "view") & F.col("category_code").isNotNull())
    views = views.select("user_id", "date", "event_time", "event_seq", F.substring_index("category_code", ".", 1).alias("category")).join(first, "user_id", "left")
    chain = views.where(F.col("first_purchase").isNull() | (at < F.col("first_purchase")))

    moves = carry_forward(chain, ["user_id"], "date", ["event_time", "event_seq"], "category", "previous")
    # Categories are marked, so that none is taken for the start or an end.
    named = lambda c: F.concat(F.lit("="), c)
    inner = moves.groupBy(F.coalesce(named(F.col("previous")), F.lit(START)).alias("source"), named(F.col("category")).alias("target")).agg(F.count("*").alias("steps"))
    last = chain.groupBy("user_id").agg(F.max_by("category", at).alias("category"), F.max("first_purchase").isNotNull().alias("bought"))
    ends = last.groupBy(named(F.col("category")).alias("source"), F.when(F.col("bought"), BOUGHT).otherwise(LEFT).alias("target")).agg(F.count("*").alias("steps"))
    shoppers = chain.groupBy("category", "user_id").count().groupBy("category").agg(F.count("*").alias("shoppers"))
    return inner.unionByName(ends), shoppers


def removal_effects(steps: list[tuple[str, str, int]]) -> dict[str, float | None]:
    """Share of conversion that is lost if every step into a state leads to ``left`` instead; None if nobody buys.

    A walk that would have bought is lost if it ever enters the state. How often
    each state is visited, and how likely it leads to a purchase, both come from
    one inverse matrix of the steps.
    """
    states = sorted({name for step in steps for name in step[:2]} - {START, BOUGHT, LEFT})
    place = {name: n for n, name in enumerate([*states, START, BOUGHT, LEFT])}
    counts = np.zeros((len(states) + 1, len(place)))
    for source, target, n in steps:
        counts[place[source], place[target]] += n
    chance = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    inner, n = chance[:, : len(states) + 1], len(states)
    visits = np.linalg.inv(np.eye(n + 1) - inner)
    buys = visits @ chance[:, place[BOUGHT]]
    lost = visits[n, :n] / visits.diagonal()[:n] * buys[:n]
    return {name: round(min(max(float(x / buys[n]), 0.0), 1.0), 6) if buys[n] > 0 else None for name, x in zip(states, lost, strict=True)}


def category_attribution(ev: DataFrame) -> DataFrame:
    """Shoppers who viewed each top-level category before buying or leaving, and how much conversion it carries.

    The driver receives one count for each pair of top-level categories.
    """
    steps, shoppers = category_steps(ev)
    effects = removal_effects([tuple(row) for row in steps.collect()])
    table = ev.sparkSession.createDataFrame([(name[1:], effect) for name, effect in effects.items()], "category string, removal_effect double")
    return shoppers.join(table, "category")


def time_to_first_purchase(ev: DataFrame, end: dt.datetime = DEFAULT_END) -> DataFrame:
    """Product-limit estimate of the share of shoppers who have not bought by each day after their first view.

    Shoppers without a purchase are watched until ``end``. Those who bought
    before they ever viewed are left out.
    """
    first = lambda kind: F.min(F.when(F.col("event_type") == kind, F.col("event_time")))
    users = ev.groupBy("user_id").agg(first("view").alias("viewed"), first("purchase").alias("purchase"))
    users = users.where(F.col("viewed").isNotNull() & F.coalesce(F.col("purchase") >= F.col("viewed"), F.lit(True)))
    until = F.coalesce("purchase", F.lit(end).cast("timestamp_ntz"))
    days = F.timestamp_diff("DAY", F.col("viewed"), until).cast("int")
    counts = users.groupBy(days.alias("days")).agg(F.count("purchase").alias("bought"), F.count_if(F.col("purchase").isNull()).alias("unfinished"))
    # From here on there is one row for each day of the log.
    every_day = counts.agg(F.max("days").alias("last")).where("last IS NOT NULL").select(F.explode(F.sequence(F.lit(0), "last")).alias("days"))
    table = every_day.join(counts, "days", "left").fillna(0, ["bought", "unfinished"])
    onwards = Window.orderBy("days").rowsBetween(0, Window.unboundedFollowing)
    so_far = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    table = table.withColumn("at_risk", F.sum(F.col("bought") + F.col("unfinished")).over(onwards))
    return table.select("days", "at_risk", "bought", "unfinished", F.product(1 - F.col("bought") / F.col("at_risk")).over(so_far).alias("not_bought_share"))


def _faded(age_seconds: Column, half_life: dt.timedelta) -> Column:
    return F.pow(F.lit(0.5), age_seconds / half_life.total_seconds())


def category_interest(ev: DataFrame, at: dt.datetime = DEFAULT_END, half_life: dt.timedelta = HALF_LIFE) -> DataFrame:
    """Views of each user and category, and their ``interest``: a view counts half as much for every ``half_life`` before ``at``."""
    age = F.timestamp_diff("SECOND", F.col("event_time"), F.lit(at).cast("timestamp_ntz"))
    views = ev.where((F.col("event_type") == "view") & F.col("category_code").isNotNull())
    return views.groupBy("user_id", "category_code").agg(F.count("*").alias("views"), F.sum(_faded(age, half_life)).alias("interest"))


def merge_interest(stored: DataFrame, new: DataFrame, elapsed: dt.timedelta, half_life: dt.timedelta = HALF_LIFE) -> DataFrame:
    """``stored`` interest, ``elapsed`` older than ``new``, faded to its time and added up with it; no event is read again."""
    faded = stored.withColumn("interest", F.col("interest") * _faded(F.lit(elapsed.total_seconds()), half_life))
    return faded.unionByName(new).groupBy("user_id", "category_code").agg(F.sum("views").alias("views"), F.sum("interest").alias("interest"))
