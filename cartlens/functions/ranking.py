"""Distributed row numbering and top-n per group.

``global_row_number`` gives every row its 1-based position in a total order
without funnelling the table through one task (which an unpartitioned window
would do).  Rows are cut into range buckets on a numeric key that follows the
order, numbered inside each bucket, and shifted by the sizes of the lower
buckets.  Only one count per bucket reaches the driver.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.session import checkpoint_root, shuffle_partitions


def _bucket_column(df: DataFrame, bucket_key: Column, n_buckets: int) -> DataFrame:
    keyed = df.withColumn("_rank_key", bucket_key.cast("double"))
    if n_buckets <= 1:
        return keyed.withColumn("_rank_bucket", F.lit(0.0))
    probs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = keyed.approxQuantile("_rank_key", probs, 1.0 / (4 * n_buckets))
    inner = sorted(set(b for b in bounds if b == b))
    if not inner:  # no rows
        return keyed.withColumn("_rank_bucket", F.lit(0.0))
    splits = [float("-inf"), *inner, float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol="_rank_key", outputCol="_rank_bucket", handleInvalid="keep")
    return bucketizer.transform(keyed)


def global_row_number(
    df: DataFrame,
    order_cols: list[Column | str],
    bucket_key: Column,
    name: str = "row_number",
    n_buckets: int | None = None,
    materialize: bool = True,
    weight: str | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order_cols`` order.

    ``bucket_key`` is a non-null numeric expression that never decreases along
    ``order_cols`` (for example the leading key itself, or an order-preserving
    prefix of a hash); it only decides which rows are numbered together, so ties
    in it are harmless.  ``order_cols`` must be a total order for the numbering
    to be repeatable.  Cost: one quantile sketch pass, one tiny count per bucket
    and one shuffle into the buckets.  With ``materialize`` the input is first
    checkpointed to the session's checkpoint folder, so the three passes read
    stored rows instead of recomputing the upstream plan (and survive executor
    loss).  With the name of an integer column as ``weight``, a row stands for so
    many rows and gets the position of the last of them.
    """
    spark = df.sparkSession
    if materialize:
        checkpoint_root(spark)
        df = df.checkpoint(eager=True)
    buckets = n_buckets or shuffle_partitions(spark)
    bucketed = _bucket_column(df, bucket_key, buckets)
    size = F.count("*") if weight is None else F.sum(weight)
    counts = bucketed.groupBy("_rank_bucket").agg(size.alias("count")).collect()
    offsets: dict[float, int] = {}
    running = 0
    for row in sorted(counts, key=lambda r: r["_rank_bucket"]):
        offsets[row["_rank_bucket"]] = running
        running += row["count"]
    if offsets:
        # Offsets indexed by bucket number; one entry per bucket, so bounded by n_buckets.
        table = [offsets.get(float(i), 0) for i in range(int(max(offsets)) + 1)]
        offset_col = F.element_at(F.array(*[F.lit(o) for o in table]), F.col("_rank_bucket").cast("int") + 1)
    else:
        offset_col = F.lit(0)
    w = Window.partitionBy("_rank_bucket").orderBy(*order_cols)
    position = F.row_number().over(w) if weight is None else F.sum(weight).over(w.rowsBetween(Window.unboundedPreceding, 0))
    return (
        bucketed.withColumn(name, (position + offset_col).cast("bigint"))
        .drop("_rank_key", "_rank_bucket")
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column | str],
    n: int,
    rank_name: str = "rank",
) -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order_cols`` order, numbered 1..n.

    Spark plans a filtered ``row_number`` as a group limit that already trims
    each map partition to ``n`` rows per group before the shuffle, so a huge
    group never travels whole.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols) if group_cols else Window.orderBy(*order_cols)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)
