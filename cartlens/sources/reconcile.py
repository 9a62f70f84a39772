"""Comparing two sets of event rows in which the same event may occur several times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.money import cents
from cartlens.schema import CSV_FIELDS


def _sides(delivered: DataFrame, stored: DataFrame, price: Column) -> DataFrame:
    """Every distinct event with its numbers of ``delivered_rows`` and ``stored_rows``; events with equal ``price`` are the same."""
    marked = [df.select(*CSV_FIELDS, F.lit(side).alias("side")) for side, df in (("delivered", delivered), ("stored", stored))]
    others = [c for c in CSV_FIELDS if c != "price"]
    counts = [F.count_if(F.col("side") == side).alias(f"{side}_rows") for side in ("delivered", "stored")]
    # Grouping takes nulls as equal, and adds up the rows of a task before they travel.
    return marked[0].unionByName(marked[1]).groupBy(*others, price.alias("same_price")).agg(F.min("price").alias("price"), *counts)


def reconcile(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    """Events that a log does not hold as often as they were delivered: the nine fields, both numbers and the ``problem``.

    Events are the same if all nine fields are, nulls counting as equal.
    ``problem`` is ``missing`` where rows are lacking, ``surplus`` where there
    are too many. Each event is listed once, however many copies there are.
    """
    missing = F.col("stored_rows") < F.col("delivered_rows")
    return _sides(delivered, stored, F.col("price")).where("stored_rows <> delivered_rows").select(
        *CSV_FIELDS, "delivered_rows", "stored_rows", F.when(missing, F.lit("missing")).otherwise(F.lit("surplus")).alias("problem")
    )


def rows_to_add(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    """Delivered events, each as many times as the delivery holds it more often than ``stored``; prices are compared in cents.

    Stored rows travel as digests of their fields, which are much shorter.
    """
    others = [c for c in CSV_FIELDS if c != "price"]
    # JSON names the fields that it holds, so a null is told from any value.
    digest = lambda price: F.unhex(F.md5(F.to_json(F.struct(*others, price.alias("cents"))))).alias("event")
    wanted = delivered.groupBy(*others, cents(F.col("price")).alias("cents")).agg(F.min("price").alias("price"), F.count("*").alias("delivered_rows"))
    wanted = wanted.withColumn("event", digest(F.col("cents")))
    held = stored.select(digest(cents(F.col("price")))).join(wanted.select("event"), "event", "left_semi")
    held = held.groupBy("event").agg(F.count("*").alias("stored_rows"))
    lacking = F.col("delivered_rows") - F.coalesce("stored_rows", F.lit(0))
    missing = wanted.join(held, "event", "left").withColumn("lacking", lacking).where("lacking > 0")
    return missing.select(*CSV_FIELDS, F.explode(F.sequence(F.lit(1), F.col("lacking"))).alias("_copy")).drop("_copy")
