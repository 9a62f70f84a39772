"""Per-shopper drill-downs, computed for all shoppers at once.

Each report first aggregates to the (user, date[, hour]) grain with partial
aggregation, so a crawler with millions of events contributes a few rows per
day before any per-user window runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.ranking import top_n_per_group
from cartlens.schema import CONVERSION_TYPES


def user_daily_activity(ev: DataFrame) -> DataFrame:
    """Events per user and date; ``day_rank`` 1 is the busiest day (ties: earliest)."""
    daily = ev.groupBy("user_id", "date").agg(F.count("*").alias("events"))
    w = Window.partitionBy("user_id").orderBy(F.desc("events"), F.asc("date"))
    return daily.withColumn("day_rank", F.row_number().over(w).cast("int"))


def user_hourly_activity(ev: DataFrame) -> DataFrame:
    """24 rows per active user-day, idle hours as 0.

    Hourly counts are folded into one map per user-day (at most 24 entries) and
    expanded over a 0-23 spine, so no join is needed.
    """
    hourly = ev.groupBy("user_id", "date", "hour").agg(F.count("*").alias("n"))
    per_day = hourly.groupBy("user_id", "date").agg(F.map_from_entries(F.collect_list(F.struct("hour", "n"))).alias("_h"))
    return per_day.select("user_id", "date", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"), "_h").select(
        "user_id", "date", "hour", F.coalesce(F.try_element_at("_h", F.col("hour")), F.lit(0)).cast("bigint").alias("events")
    )


def user_event_mix(ev: DataFrame, by: tuple[str, ...] = ("date",)) -> DataFrame:
    """Events per user, bucket (``()``, ``('date',)`` or ``('date', 'hour')``) and event type."""
    return ev.groupBy("user_id", *by, "event_type").agg(F.count("*").alias("events"))


def user_active_span(ev: DataFrame, by: tuple[str, ...] = ("date", "hour")) -> DataFrame:
    """First and last event time per user and bucket, and the whole seconds between them."""
    return (
        ev.groupBy("user_id", *by)
        .agg(F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"))
        .withColumn("span_seconds", F.timestamp_diff("SECOND", F.col("first_time"), F.col("last_time")))
    )


def user_top_category_brands(ev: DataFrame, n: int = 10, by: tuple[str, ...] = ()) -> DataFrame:
    """The most frequent (category code, brand) pairs per user and bucket; rows missing either are left out."""
    counts = (
        ev.where(F.col("category_code").isNotNull() & F.col("brand").isNotNull())
        .groupBy("user_id", *by, "category_code", "brand")
        .agg(F.count("*").alias("events"))
    )
    top = top_n_per_group(counts, ["user_id", *by], [F.desc("events"), F.asc("category_code"), F.asc("brand")], n)
    return top.select("user_id", *by, F.col("rank").cast("int"), "category_code", "brand", "events")


def user_category_events(ev: DataFrame, n: int = 15) -> DataFrame:
    """Each user's most frequent (category code, event type) pairs, with the code's total over all types."""
    counts = (
        ev.where(F.col("category_code").isNotNull())
        .groupBy("user_id", "category_code", "event_type")
        .agg(F.count("*").alias("events"))
        .withColumn("code_events", F.sum("events").over(Window.partitionBy("user_id", "category_code")))
    )
    top = top_n_per_group(counts, ["user_id"], [F.desc("events"), F.asc("category_code"), F.asc("event_type")], n)
    return top.select("user_id", F.col("rank").cast("int"), "category_code", "event_type", "events", F.col("code_events").cast("bigint"))


def user_distinct_counts(ev: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per user and bucket: events, distinct products (all, viewed, purchased) and distinct sessions."""
    return ev.groupBy("user_id", *by).agg(
        F.count("*").alias("events"),
        F.count_distinct("product_id").alias("products"),
        F.count_distinct(F.when(F.col("event_type") == "view", F.col("product_id"))).alias("viewed_products"),
        F.count_distinct(F.when(F.col("event_type") == "purchase", F.col("product_id"))).alias("purchased_products"),
        F.count_distinct("user_session").alias("sessions"),
    )


def user_day_profile(ev: DataFrame, n: int = 10) -> DataFrame:
    """Per user and date: the distinct counts, and the ``n`` most frequent category-brand pairs as one list."""
    ranked = F.array_sort(F.collect_list(F.struct("rank", "category_code", "brand", "events")))
    pairs = F.transform(ranked, lambda p: F.struct(p["category_code"].alias("category_code"), p["brand"].alias("brand"), p["events"].alias("events")))
    top = user_top_category_brands(ev, n, by=("date",)).groupBy("user_id", "date").agg(pairs.alias("top_category_brands"))
    counts = user_distinct_counts(ev, by=("date",)).join(top, ["user_id", "date"], "left")
    return counts.withColumn("top_category_brands", F.coalesce("top_category_brands", F.array().cast("array<struct<category_code: string, brand: string, events: bigint>>")))


def user_conversion_events(ev: DataFrame) -> DataFrame:
    """Every event that is not exactly a view."""
    return ev.where(~F.col("event_type").eqNullSafe("view"))


def user_profile_report(ev: DataFrame) -> DataFrame:
    """One lookup row per user: segment, event mix, busiest day, distinct counts and time span."""
    daily = ev.groupBy("user_id", "date").agg(F.count("*").alias("n"))
    busiest = daily.groupBy("user_id").agg(
        F.max_by(F.struct("date", "n"), F.struct(F.col("n"), -F.unix_date("date"))).alias("_b")
    )
    per_user = ev.groupBy("user_id").agg(
        F.bool_or(F.col("event_type").isin(*CONVERSION_TYPES)).alias("_conv"),
        F.count_if(F.col("event_type") == "view").alias("views"),
        F.count_if(F.col("event_type") == "cart").alias("carts"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"),
        F.count_distinct("product_id").alias("products"),
        F.count_distinct("user_session").alias("sessions"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )
    return per_user.join(busiest, "user_id").select(
        "user_id",
        F.when(F.col("_conv"), F.lit("converted")).otherwise(F.lit("unconverted")).alias("segment"),
        "views",
        "carts",
        "purchases",
        F.col("_b.date").alias("busiest_date"),
        F.col("_b.n").alias("busiest_date_events"),
        "products",
        "sessions",
        "first_time",
        "last_time",
    )


def events_by_user(ev: DataFrame) -> DataFrame:
    """The log with ``seq_in_user``: each user's events numbered 1, 2, ... in source order.

    Numbering is a global row number over ``(user_id, event_seq)`` minus the
    position of the user's first row, so a user holding a large share of the log
    is numbered across many tasks instead of one.
    """
    from cartlens.functions.ranking import global_row_number

    rows = ev.select("user_id", "event_seq", "event_time", "event_type", "product_id")
    key = F.col("user_id").cast("double") * F.lit(2.0**40) + F.col("event_seq").cast("double")
    numbered = global_row_number(rows, [F.col("user_id"), F.col("event_seq")], key, name="_g")
    starts = numbered.groupBy("user_id").agg(F.min("_g").alias("_start"))
    return numbered.join(starts, "user_id").select(
        "user_id",
        (F.col("_g") - F.col("_start") + 1).alias("seq_in_user"),
        "event_seq",
        "event_time",
        "event_type",
        "product_id",
    )
