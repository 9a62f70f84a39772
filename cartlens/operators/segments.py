"""Shopper segments and the product dimension.

Two segment definitions exist on purpose:

* the analytics split *converted* (any cart or purchase) versus *unconverted*
  (everyone else, even if they removed something from a cart);
* the recommender's *not converted* segment, which keeps only shoppers whose
  every event is a view.

Segments are applied with semi and anti joins against per-user flag tables,
so no id list ever passes through the driver.  The flag tables are built by
pre-aggregating per user (map-side partial aggregation), so a crawler holding
a large share of the log costs one row per map partition in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.schema import CONVERSION_TYPES

CONVERTED = "converted"
UNCONVERTED = "unconverted"


def _is_conversion():
    return F.col("event_type").isin(*CONVERSION_TYPES)


def converted_users(ev: DataFrame) -> DataFrame:
    """Users with at least one 'cart' or 'purchase' event, and which of the two they have."""
    return (
        ev.where(_is_conversion())
        .groupBy("user_id")
        .agg(
            F.bool_or(F.col("event_type") == "cart").alias("has_cart"),
            F.bool_or(F.col("event_type") == "purchase").alias("has_purchase"),
        )
    )


def user_segments(ev: DataFrame) -> DataFrame:
    """One row per user: ``segment`` is 'converted' or 'unconverted'."""
    return (
        ev.groupBy("user_id")
        .agg(F.bool_or(_is_conversion()).alias("_conv"))
        .select("user_id", F.when(F.col("_conv"), F.lit(CONVERTED)).otherwise(F.lit(UNCONVERTED)).alias("segment"))
    )


def conversion_events(ev: DataFrame) -> DataFrame:
    """All events, views included, of converted users."""
    return ev.join(converted_users(ev).select("user_id"), "user_id", "left_semi")


def unconverted_events(ev: DataFrame) -> DataFrame:
    """Events of users who never carted or bought (other event types may appear)."""
    return ev.join(converted_users(ev).select("user_id"), "user_id", "left_anti")


def non_view_users(ev: DataFrame) -> DataFrame:
    """Users with at least one event that is not exactly 'view'."""
    return ev.where(~F.col("event_type").eqNullSafe("view")).select("user_id").distinct()


def no_conversion_events(ev: DataFrame) -> DataFrame:
    """Events of users whose every event is a view: the recommender's not-converted segment."""
    return ev.join(non_view_users(ev), "user_id", "left_anti")


def segment_share(ev: DataFrame) -> DataFrame:
    """Each analytics segment's number of users and percentage of all users."""
    flags = ev.groupBy("user_id").agg(F.bool_or(_is_conversion()).alias("conv"))
    totals = flags.agg(
        F.count_if(F.col("conv")).alias(CONVERTED),
        F.count_if(~F.col("conv")).alias(UNCONVERTED),
        F.count("*").alias("_all"),
    )
    return totals.unpivot("_all", [CONVERTED, UNCONVERTED], "segment", "users").select(
        "segment",
        F.col("users").cast("bigint").alias("users"),
        F.try_divide(F.col("users") * F.lit(100.0), F.col("_all")).alias("pct"),
    )


def returning_users(ev: DataFrame, min_days: int = 2) -> DataFrame:
    """Users active on at least ``min_days`` distinct local dates, with their days, events and purchases."""
    return (
        ev.groupBy("user_id")
        .agg(
            F.count_distinct("date").alias("active_days"),
            F.count("*").alias("events"),
            F.count_if(F.col("event_type") == "purchase").alias("purchases"),
        )
        .where(F.col("active_days") >= min_days)
    )


def item_lookup(ev: DataFrame) -> DataFrame:
    """Product dimension: category code and brand from each product's first row (lowest event_seq).

    Nulls on that row are kept even if later rows carry a value.  ``min_by`` is a
    partial aggregate, so the hot product is combined map-side.
    """
    first = F.min_by(F.struct("category_code", "brand"), "event_seq")
    return ev.groupBy("product_id").agg(first.alias("_first")).select(
        "product_id", "_first.category_code", "_first.brand"
    )
