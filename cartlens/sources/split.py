"""Cutting an ordered table into contiguous slices and writing each slice separately."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.ranking import global_row_number


def assign_slices(df: DataFrame, parts: int = 4, order: str = "event_seq") -> DataFrame:
    """Add ``slice`` (1..parts) and ``position_in_slice`` (1-based) in ``order`` order.

    With ``n`` rows and ``s = floor(n / parts)``, slices 1..parts-1 take ``s``
    rows each and the last slice takes the rest.  Positions come from a
    distributed row number, so no task sees more than its share of rows.  ``df``
    is read several times and should be a stored table.
    """
    numbered = global_row_number(df, [F.col(order)], F.col(order), name="_p", materialize=False)
    n = numbered.agg(F.count("*")).scalar()
    s = F.floor(n / F.lit(parts))
    p0 = F.col("_p") - 1
    slice_no = F.when(s == 0, F.lit(parts)).otherwise(F.least(F.floor(p0 / s), F.lit(parts - 1)) + 1).cast("int")
    return (
        numbered.withColumn("slice", slice_no)
        .withColumn("position_in_slice", (p0 - (F.col("slice") - 1) * s + 1).cast("bigint"))
        .drop("_p")
    )


def write_slices(sliced: DataFrame, path: str) -> DataFrame:
    """Write each slice as its own Parquet folder (``slice=<k>``) and return the stored rows."""
    sliced.write.mode("errorifexists").partitionBy("slice").parquet(path)
    return sliced.sparkSession.read.parquet(path)


def slice_edges(sliced: DataFrame) -> DataFrame:
    """The first and last rows of every slice, with all columns; a slice of one row gives it once."""
    # One row per slice.
    lengths = sliced.groupBy(F.col("slice").alias("_slice")).agg(F.max("position_in_slice").alias("_last"))
    rows = sliced.join(F.broadcast(lengths), F.col("slice") == F.col("_slice"))
    return rows.where((F.col("position_in_slice") == 1) | (F.col("position_in_slice") == F.col("_last"))).drop("_slice", "_last")
