"""Stored intermediate tables and joins that stay even when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.session import scratch_path

# Keys broadcast ahead of a lookup. Any other key holds at most one row in this many.
HEAVY_KEYS = 1000


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and read it back, which cuts its lineage."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def null_safe(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]]) -> Column:
    """An equality over column pairs in which null equals null; Spark still hashes and sorts on it."""
    condition = F.lit(True)
    for a, b in pairs:
        condition = condition & left[a].eqNullSafe(right[b])
    return condition


def lookup(rows: DataFrame, table: DataFrame, key: str, weight: str, spread: list[str]) -> DataFrame:
    """Left-join ``table``, which has one row for each ``key``, to ``rows``; a null key is a key like any other.

    ``weight`` is the column of ``table`` with the number of ``rows`` of the
    key. The HEAVY_KEYS keys with most rows are broadcast, and their rows are
    dealt by ``spread`` instead of by the key, so that no task gets a hot key
    whole. All columns of ``table`` but the key are added. ``table`` is read
    twice and should be stored or cheap.
    """
    values = [c for c in table.columns if c != key]
    row = F.struct(*[F.col(c) for c in values])
    heavy = table.orderBy(F.desc(weight), F.col(key)).limit(HEAVY_KEYS).select(F.col(key).alias("_heavy_key"), row.alias("_heavy"))
    light = table.select(F.col(key).alias("_light_key"), F.lit(0).alias("_light_salt"), row.alias("_light"))
    marked = rows.join(F.broadcast(heavy), F.col(key).eqNullSafe(F.col("_heavy_key")), "left").withColumn(
        "_salt", F.when(F.col("_heavy").isNull(), 0).otherwise(1 + F.pmod(F.hash(*spread), F.lit(1 << 20)))
    )
    joined = marked.join(
        light, F.col(key).eqNullSafe(F.col("_light_key")) & (F.col("_salt") == F.col("_light_salt")), "left"
    )
    found = F.coalesce("_heavy", "_light")
    return joined.select(*[F.col(c) for c in rows.columns], *[found[c].alias(c) for c in values])


def keep_named(docs: DataFrame, named: DataFrame, id_col: str, text_key: Column) -> DataFrame:
    """Rows of ``docs`` whose id and ``text_key`` are in ``named (id, text_key)``, once where they repeat; ids may be null.

    Both steps deal the rows by the same key, so texts are shuffled once.
    """
    # A struct is never null itself, and its null fields are equal to each other.
    key = lambda name: F.struct(F.col(name).alias("id"), "text_key").alias("key")
    keyed = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("named_id"), text_key.alias("text_key")).select("row", key("named_id"))
    return keyed.join(named.select(key("id")), "key", "left_semi").dropDuplicates(["key"]).select("row.*")
