"""Cohort retention: tag activity with each user's first period, count, fill and index.

The pipeline works on distinct ``(user, period)`` activity, which is at most one
row per user and day (or month), so the per-user window that finds the first
period is bounded no matter how many raw events a user has.  Everything after
the count is a table of cohorts by periods: tiny.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.time import week_start
from cartlens.operators.segments import CONVERTED, UNCONVERTED
from cartlens.schema import CONVERSION_TYPES

GRAINS = ("day", "week", "month")


def _check_grain(grain: str) -> None:
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, got {grain!r}")


def _period_diff(later: Column, earlier: Column, grain: str) -> Column:
    if grain == "day":
        return F.datediff(later, earlier)
    if grain == "week":
        return (F.datediff(later, earlier) / 7).cast("int")
    return F.months_between(later, earlier).cast("int")


def cohort_assign(
    df: DataFrame,
    user: str = "user_id",
    period: str = "date",
    by: Sequence[str] = (),
    distinct: bool = False,
) -> DataFrame:
    """Distinct ``(user, activity_date)`` with ``cohort_date``: the user's earliest period.

    ``period`` must already be truncated to the grain (a date or first of month).
    Pass ``distinct=True`` when ``df`` already holds one row per user and period.
    """
    activity = df.select(*by, user, F.col(period).alias("activity_date"))
    if not distinct:
        activity = activity.distinct()
    first = F.min("activity_date").over(Window.partitionBy(*by, user))
    return activity.withColumn("cohort_date", first)


def cohort_counts(assigned: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct users per cohort and observed activity period."""
    return assigned.groupBy(*by, "cohort_date", "activity_date").agg(F.count("*").alias("total_users"))


def _step(grain: str) -> Column:
    return F.expr({"day": "INTERVAL 1 DAY", "week": "INTERVAL 7 DAY", "month": "INTERVAL 1 MONTH"}[grain])


def cohort_fill_gaps(
    counts: DataFrame, last_period: Column | None = None, grain: str = "day", by: Sequence[str] = ()
) -> DataFrame:
    """Every period from each cohort's start to the last period, with 0 where nobody was active.

    ``last_period`` defaults to the latest observed period over all cohorts (and
    all ``by`` groups).  Each cohort's observed counts are gathered into one map
    of at most one entry per period, then a period spine is generated from it:
    no self-join, and the input is read once.
    """
    _check_grain(grain)
    per_cohort = counts.groupBy(*by, "cohort_date").agg(
        F.map_from_entries(F.collect_list(F.struct("activity_date", "total_users"))).alias("_users"),
        F.max("activity_date").alias("_last"),
    )
    # One row per cohort: a handful of rows, so an unpartitioned window is fine here.
    last = last_period if last_period is not None else F.max("_last").over(Window.partitionBy())
    return per_cohort.withColumn("_last_all", last).select(
        *by,
        "cohort_date",
        F.explode(F.sequence("cohort_date", "_last_all", _step(grain))).alias("activity_date"),
        "_users",
    ).select(
        *by,
        "cohort_date",
        "activity_date",
        F.coalesce(F.try_element_at("_users", F.col("activity_date")), F.lit(0)).cast("bigint").alias("total_users"),
        F.try_element_at("_users", F.col("cohort_date")).cast("bigint").alias("_cohort_users"),
    )


def cohort_period_index(counts: DataFrame, grain: str = "day", by: Sequence[str] = ()) -> DataFrame:
    """Label observed periods by elapsed periods and by 0-based ordinal position in the cohort.

    The two differ after a period nobody returned in; ordinal labelling on
    unfilled counts reproduces position-based cohort tables.
    """
    _check_grain(grain)
    w = Window.partitionBy(*by, "cohort_date").orderBy("activity_date")
    return counts.withColumns(
        {
            "elapsed_period": _period_diff(F.col("activity_date"), F.col("cohort_date"), grain),
            "ordinal_period": (F.row_number().over(w) - 1).cast("int"),
        }
    )


def cohort_retention(
    df: DataFrame,
    user: str = "user_id",
    period: str = "date",
    grain: str = "day",
    by: Sequence[str] = (),
    cohort_name: str = "cohort_date",
    distinct: bool = False,
) -> DataFrame:
    """Share of each cohort active in each later period, gaps filled up to the latest period.

    Returns ``by..., <cohort_name>, cohort_period, total_users, retention`` with
    retention a fraction (1 at period 0).  The latest period is taken over the
    whole input, across all ``by`` groups.
    """
    _check_grain(grain)
    assigned = cohort_assign(df, user, period, by, distinct)
    filled = cohort_fill_gaps(cohort_counts(assigned, by), None, grain, by)
    return filled.select(
        *by,
        F.col("cohort_date").alias(cohort_name),
        _period_diff(F.col("activity_date"), F.col("cohort_date"), grain).alias("cohort_period"),
        "total_users",
        (F.col("total_users") / F.col("_cohort_users")).alias("retention"),
    )


def daily_visit_retention(ev: DataFrame) -> DataFrame:
    """Daily retention over all events: cohort is the user's first local date."""
    return cohort_retention(ev, "user_id", "date", "day")


def weekly_visit_retention(ev: DataFrame) -> DataFrame:
    """Weekly retention over all events: cohort is the Sunday that begins the user's first week."""
    weeks = ev.select("user_id", week_start(F.col("date")).alias("week"))
    return cohort_retention(weeks, "user_id", "week", "week", cohort_name="cohort_week")


def repurchase_retention(ev: DataFrame) -> DataFrame:
    """Daily retention over purchases: cohort is the user's first purchase date."""
    return cohort_retention(ev.where(F.col("event_type") == "purchase"), "user_id", "date", "day")


def segment_retention(ev: DataFrame) -> DataFrame:
    """Daily visit retention of converted versus unconverted users, each by first-day cohort."""
    daily = ev.groupBy("user_id", "date").agg(F.bool_or(F.col("event_type").isin(*CONVERSION_TYPES)).alias("_conv"))
    converted = F.max("_conv").over(Window.partitionBy("user_id"))
    tagged = daily.withColumn("segment", F.when(converted, F.lit(CONVERTED)).otherwise(F.lit(UNCONVERTED)))
    return cohort_retention(tagged, "user_id", "date", "day", by=("segment",), distinct=True)


def monthly_order_retention(orders: DataFrame, user: str = "user_id", time: str = "order_date") -> DataFrame:
    """Monthly reorder retention by month of first order, empty months filled with 0."""
    months = orders.select(F.col(user).alias("user_id"), F.trunc(F.col(time), "month").alias("order_month"))
    return cohort_retention(months, "user_id", "order_month", "month", cohort_name="cohort_month")


def cohort_matrix(retention: DataFrame, periods: int = 31) -> DataFrame:
    """One row per cohort with ``cohort_users`` and ``p0 .. p{periods-1}`` retention columns.

    A conditional aggregate per period (what ``pivot`` does) on the tiny
    retention table; periods beyond the data stay null.
    """
    cells = [
        F.max(F.when(F.col("cohort_period") == i, F.col("retention"))).alias(f"p{i}") for i in range(periods)
    ]
    return retention.groupBy("cohort_date").agg(
        F.max(F.when(F.col("cohort_period") == 0, F.col("total_users"))).alias("cohort_users"), *cells
    )
