"""Table profiling: shape, missing values, distinct counts, distributions, previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.functions.category import category_levels


def table_shape(df: DataFrame) -> DataFrame:
    """One row per column in table order: position, name, SQL type, row and column counts."""
    spark = df.sparkSession
    fields = df.schema.fields
    meta = spark.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)],
        "position int, column_name string, data_type string",
    )
    rows = df.agg(F.count("*")).scalar()
    return meta.select("*", rows.alias("row_count"), F.lit(len(fields)).alias("column_count"))


def null_profile(df: DataFrame) -> DataFrame:
    """Missing values per column and their share of rows; NaN counts as missing in float columns."""
    aggs = []
    names = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        missing = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        aggs.append(F.count_if(missing).alias(f"c{i}"))
        names.append(f.name)
    totals = df.agg(F.count("*").alias("_rows"), *aggs)
    stacked = totals.select(
        "_rows",
        F.explode(F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"c{i}").alias("null_count")) for i, n in enumerate(names)])).alias("s"),
    )
    return stacked.select(
        "s.column_name",
        "s.null_count",
        F.try_divide(F.col("s.null_count") * 100.0, F.col("_rows")).alias("null_pct"),
    )


DISTINCT_MEASURES = ("product_id", "category_id", "category_code", "brand", "price", "user_id", "user_session")


def distinct_profile(ev: DataFrame, columns: Sequence[str] = DISTINCT_MEASURES) -> DataFrame:
    """Distinct non-null values per column, plus category ids seen on rows without a code."""
    aggs = [F.count_distinct(c).alias(c) for c in columns]
    aggs.append(
        F.count_distinct(F.when(F.col("category_code").isNull(), F.col("category_id"))).alias("category_id_without_code")
    )
    names = [*columns, "category_id_without_code"]
    return ev.agg(*aggs).unpivot([], names, "measure", "distinct_values")


def value_distribution(ev: DataFrame, column: str = "event_type") -> DataFrame:
    """Each non-null value's row count and percentage of rows with a non-null value."""
    counts = ev.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("events"))
    return counts.withColumn("pct", F.col("events") * 100.0 / F.sum("events").over(Window.partitionBy()))


def price_histogram(ev: DataFrame, bins: int = 20) -> DataFrame:
    """Event counts in ``bins`` equal-width price bins over the observed range.

    The maximum lands in the last bin; when every price is equal, all rows are in
    bin 1.  Empty bins are listed with 0.
    """
    spark = ev.sparkSession
    lo = ev.agg(F.min("price")).scalar()
    hi = ev.agg(F.max("price")).scalar()
    width = (hi - lo) / F.lit(bins)
    b = F.when(hi == lo, F.lit(1)).otherwise(F.least(F.floor((F.col("price") - lo) / width) + 1, F.lit(bins)))
    counts = ev.groupBy(b.cast("int").alias("bin")).agg(F.count("*").alias("events"))
    spine = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return spine.join(counts, "bin", "left").select(
        "bin",
        (lo + (F.col("bin") - 1) * width).alias("bin_low"),
        (lo + F.col("bin") * width).alias("bin_high"),
        F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
    )


def category_codes_of_ids(ev: DataFrame) -> DataFrame:
    """Every (category id, category code) pair seen, a null code included, with its row count."""
    return ev.groupBy("category_id", "category_code").agg(F.count("*").alias("events"))


def split_category(df: DataFrame) -> DataFrame:
    """First three levels of the dotted category code; missing levels null."""
    l1, l2, l3 = category_levels(F.col("category_code"))
    return df.select("event_seq", "category_code", l1.alias("level1"), l2.alias("level2"), l3.alias("level3"))


def category_level_counts(ev: DataFrame) -> DataFrame:
    """Rows per value at each of the first three levels, and the number of values in each level."""
    # The log shrinks to one row for each code before it is counted at every level.
    codes = ev.where(F.col("category_code").isNotNull()).groupBy("category_code").agg(F.count("*").alias("events"))
    levels = [F.struct(F.lit(n).alias("level"), value.alias("value")) for n, value in enumerate(category_levels(F.col("category_code")), 1)]
    stacked = codes.select(F.inline(F.array(*levels)), "events").where(F.col("value").isNotNull())
    counts = stacked.groupBy("level", "value").agg(F.sum("events").alias("events"))
    return counts.withColumn("values_in_level", F.count("*").over(Window.partitionBy("level")))


def preview_rows(df: DataFrame, n: int = 5, columns: Sequence[str] | None = None) -> DataFrame:
    """The first and last ``n`` rows in source (``event_seq``) order.

    Each end is a top-n (``TakeOrderedAndProject``), so only ``n`` rows per
    partition travel.
    """
    cols = list(columns) if columns is not None else df.columns
    head = df.orderBy(F.col("event_seq").asc()).limit(n).withColumn("end", F.lit("head"))
    head = head.withColumn("position", F.row_number().over(Window.partitionBy("end").orderBy(F.col("event_seq").asc())))
    tail = df.orderBy(F.col("event_seq").desc()).limit(n).withColumn("end", F.lit("tail"))
    tail = tail.withColumn("position", F.row_number().over(Window.partitionBy("end").orderBy(F.col("event_seq").desc())))
    return head.unionByName(tail).select("end", F.col("position").cast("int"), *cols)
