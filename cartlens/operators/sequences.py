"""Looking back along ordered events: the latest earlier value, and joining rows to the latest earlier row.

Both cut a key's events into buckets, days for instance. Each bucket is one
group of its own, and only the last value of every bucket is carried on to the
later ones. So a crawler's or bestseller's events are spread over tasks, while
the rows themselves are dealt once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.session import stored


def carry_forward(rows: DataFrame, by: Sequence[str], bucket: str, order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the latest value of ``value``, other than null, in earlier rows with the same ``by``.

    ``order`` ranks the rows of a key, and should leave no ties; ``bucket`` is a
    column that never falls along it. Columns in ``by`` and ``bucket`` hold no
    nulls. The rows are stored first, because the bucket ends are read from them too.
    """
    rows = stored(rows, "ordered-rows")
    keys = [*by, bucket]
    earlier = (Window.unboundedPreceding, -1)
    inside = F.last(value, True).over(Window.partitionBy(*keys).orderBy(*order).rowsBetween(*earlier))
    # Where the order is null, max_by skips the row; a bucket without values still learns what came before it.
    ends = rows.groupBy(*keys).agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(*order))).alias("_end"))
    before = F.last("_end", True).over(Window.partitionBy(*by).orderBy(bucket).rowsBetween(*earlier))
    found = rows.withColumn("_inside", inside).join(ends.select(*keys, before.alias("_before")), keys, "left")
    return found.withColumn(name, F.coalesce("_inside", "_before")).drop("_inside", "_before")


def asof_join(left: DataFrame, right: DataFrame, by: Sequence[str], time: str, tie: str, bucket: str, values: dict[str, str]) -> DataFrame:
    """Rows of ``left`` with columns of the latest row of ``right`` that has the same ``by`` and is not later.

    Rows of ``right`` with equal ``time`` are ranked by ``tie``, the highest
    last. ``values`` maps new column names to columns of ``right``; they are null
    where no row qualifies. Every row of ``left`` comes back once.
    """
    wanted = right.join(left.select(*by).distinct(), list(by), "left_semi")
    row, seen = F.struct(*left.columns), F.struct(*[F.col(c).alias(name) for name, c in values.items()])
    row_type, seen_type = left.select(row).schema[0].dataType, wanted.select(seen).schema[0].dataType
    keys = [*by, bucket, time, tie]
    points = wanted.select(*keys, F.lit(0).alias("side"), F.lit(None).cast(row_type).alias("row"), seen.alias("seen"))
    asked = left.select(*keys, F.lit(1).alias("side"), row.alias("row"), F.lit(None).cast(seen_type).alias("seen"))
    # At equal times, what is looked up comes before who looks.
    both = carry_forward(points.unionByName(asked), by, bucket, [time, "side", tie], "seen", "latest")
    return both.where("side = 1").select("row.*", *[F.col(f"latest.{name}").alias(name) for name in values])
