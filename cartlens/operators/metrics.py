"""Business metrics: visitors, revenue, active users, event counts and conversion.

Every metric is a grouped aggregate with map-side partial aggregation; means
over days or weeks are taken on the already-aggregated table (one row per day
or week), never on raw events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.money import cents, exact_revenue
from cartlens.functions.time import week_start
from cartlens.schema import CONVERSION_TYPES



def _over_all() -> Window:
    """Window over a whole table of one row per day or week: tiny, so one partition is fine."""
    return Window.partitionBy()


def _is(kind: str):
    return F.col("event_type") == kind


def total_visitors(ev: DataFrame) -> DataFrame:
    """Number of distinct users."""
    return ev.agg(F.count_distinct("user_id").alias("visitors"))


def total_revenue(ev: DataFrame) -> DataFrame:
    """Sum of purchase prices rounded to cents, added exactly; 0 without purchases."""
    return ev.where(_is("purchase")).agg(exact_revenue(F.col("price")).alias("revenue"))


def daily_revenue(ev: DataFrame) -> DataFrame:
    """Revenue per local date with a purchase, and its mean over those dates."""
    daily = ev.where(_is("purchase")).groupBy("date").agg(exact_revenue(F.col("price")).alias("revenue"))
    return daily.withColumn("mean_daily_revenue", F.avg("revenue").over(_over_all()))


def daily_active_users(ev: DataFrame) -> DataFrame:
    """Distinct users per local date and the mean over dates."""
    daily = ev.groupBy("date").agg(F.count_distinct("user_id").alias("active_users"))
    return daily.withColumn("mean_active_users", F.avg("active_users").over(_over_all()))


def weekly_active_users(ev: DataFrame) -> DataFrame:
    """Distinct users per Sunday-start week (partial weeks included) and the mean rounded half to even."""
    weekly = ev.groupBy(week_start(F.col("date")).alias("week_start")).agg(
        F.count_distinct("user_id").alias("active_users")
    )
    return weekly.withColumn("mean_active_users", F.bround(F.avg("active_users").over(_over_all()), 0).cast("bigint"))


def revenue_per_buyer(ev: DataFrame) -> DataFrame:
    """Revenue over distinct purchasers; null when nobody bought."""
    return (
        ev.where(_is("purchase"))
        .agg(exact_revenue(F.col("price")).alias("revenue"), F.count_distinct("user_id").alias("buyers"))
        .withColumn("revenue_per_buyer", F.try_divide(F.col("revenue"), F.col("buyers")))
    )


def daily_revenue_per_buyer(ev: DataFrame) -> DataFrame:
    """Revenue per buyer for each date with a purchase, and the unweighted mean of the daily ratios."""
    daily = (
        ev.where(_is("purchase"))
        .groupBy("date")
        .agg(exact_revenue(F.col("price")).alias("revenue"), F.count_distinct("user_id").alias("buyers"))
        .withColumn("revenue_per_buyer", F.col("revenue") / F.col("buyers"))
    )
    return daily.withColumn("mean_revenue_per_buyer", F.avg("revenue_per_buyer").over(_over_all()))


def _type_counts():
    return [
        F.count("*").alias("events"),
        F.count_if(_is("view")).alias("views"),
        F.count_if(_is("purchase")).alias("purchases"),
        F.count_if(_is("cart")).alias("carts"),
    ]


def events_by_day(ev: DataFrame) -> DataFrame:
    """Events per local date: all, views, purchases, carts."""
    return ev.groupBy("date").agg(*_type_counts())


def events_by_hour(ev: DataFrame) -> DataFrame:
    """Events per local hour of day across all dates: all, views, purchases, carts."""
    return ev.groupBy("hour").agg(*_type_counts())


def user_flags(ev: DataFrame) -> DataFrame:
    """One row per user with viewed, carted and bought flags."""
    return ev.groupBy("user_id").agg(
        F.bool_or(_is("view")).alias("viewed"),
        F.bool_or(_is("cart")).alias("carted"),
        F.bool_or(_is("purchase")).alias("bought"),
    )


def visitor_conversion(ev: DataFrame) -> DataFrame:
    """Share of all users who carted or bought, who carted, and who bought (not an ordered funnel)."""
    totals = user_flags(ev).agg(
        F.count("*").alias("_all"),
        F.count_if(F.col("carted") | F.col("bought")).alias("cart_or_purchase"),
        F.count_if("carted").alias("cart"),
        F.count_if("bought").alias("purchase"),
    )
    return totals.unpivot("_all", ["cart_or_purchase", "cart", "purchase"], "metric", "users").select(
        "metric", F.col("users").cast("bigint").alias("users"), F.try_divide(F.col("users") * 100.0, F.col("_all")).alias("pct")
    )


def step_conversion(ev: DataFrame) -> DataFrame:
    """Share of users with one action who also have another: view to cart, purchase, either; cart to purchase."""
    f = user_flags(ev)
    steps = {
        "view_to_cart": ("viewed", F.col("carted")),
        "view_to_purchase": ("viewed", F.col("bought")),
        "view_to_cart_or_purchase": ("viewed", F.col("carted") | F.col("bought")),
        "cart_to_purchase": ("carted", F.col("bought")),
    }
    aggs = []
    for name, (src, target) in steps.items():
        aggs.append(F.struct(F.count_if(F.col(src)).alias("from_users"), F.count_if(F.col(src) & target).alias("both_users")).alias(name))
    totals = f.agg(*aggs)
    return (
        totals.unpivot([], list(steps), "step", "s")
        .select("step", F.col("s.from_users").alias("from_users"), F.col("s.both_users").alias("both_users"))
        .withColumn("pct", F.try_divide(F.col("both_users") * 100.0, F.col("from_users")))
    )


def kpi_report(ev: DataFrame) -> DataFrame:
    """The month's business report in one row.

    Everything comes from one user-day table (one row per user and active date
    with that day's purchase cents and flags), so the log is scanned once.
    Means over days and weeks are pair counts over period counts.
    """
    ud = ev.groupBy("user_id", "date").agg(
        F.sum(F.when(_is("purchase"), cents(F.col("price")))).alias("rev"),
        F.bool_or(_is("purchase")).alias("bought"),
        F.bool_or(F.col("event_type").isin(*CONVERSION_TYPES)).alias("conv"),
    )
    wk = week_start(F.col("date"))
    row = ud.agg(
        F.count_distinct("user_id").alias("visitors"),
        F.coalesce(F.sum("rev"), F.lit(0).cast("decimal(28,2)")).cast("double").alias("revenue"),
        F.count_distinct(F.when(F.col("bought"), F.col("user_id"))).alias("buyers"),
        F.try_divide(F.count("*"), F.count_distinct("date")).alias("mean_daily_active_users"),
        F.bround(F.try_divide(F.count_distinct(F.struct(F.col("user_id"), wk)), F.count_distinct(wk)), 0)
        .cast("bigint")
        .alias("mean_weekly_active_users"),
        F.count_distinct(F.when(F.col("conv"), F.col("user_id"))).alias("_converted"),
    )
    return row.select(
        "visitors",
        "revenue",
        "buyers",
        F.try_divide(F.col("revenue"), F.col("buyers")).alias("revenue_per_buyer"),
        "mean_daily_active_users",
        "mean_weekly_active_users",
        F.try_divide(F.col("_converted") * 100.0, F.col("visitors")).alias("pct_converted"),
    )
