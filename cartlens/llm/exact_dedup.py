"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash.

The first scan counts texts by length and prefix hash. A text that is alone
in its group cannot have a copy. The groups with several members are marked in
a bitmap of fixed size, which the second scan looks up to decide whether a
text needs its full hash. Only hashes and ids are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm.tables import keep_named, lookup, store

PREFIX_CHARS = 256
# Bits of the candidate bitmap: 8 MB whatever the input. Groups that share a bit only cost a needless full hash.
BITMAP_BITS = 1 << 26
_BITS_PER_ROW = 8 * 4096


def _refinement_key(text: Column) -> Column:
    return F.xxhash64(F.octet_length(text), F.xxhash64(F.substring(text, 1, PREFIX_CHARS)))


def _shared_groups(texts: DataFrame) -> DataFrame:
    """Bitmap rows ``(bitmap_row, bits)`` that mark every length-and-prefix group of two or more texts."""
    shared = texts.groupBy(_refinement_key(F.col("_text")).alias("_group")).count().where("count > 1")
    slot = F.pmod("_group", F.lit(BITMAP_BITS))
    return shared.groupBy(F.floor(slot / _BITS_PER_ROW).alias("bitmap_row")).agg(
        F.bitmap_construct_agg(F.pmod(slot, F.lit(_BITS_PER_ROW))).alias("bits")
    )


def _marked(bits: Column, position: Column) -> Column:
    """Whether the bit at ``position`` is set; false where there are no bits."""
    byte = F.conv(F.hex(F.substring(bits, (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, F.pmod(position, F.lit(8)).cast("int")) == 1, F.lit(False))


def find_exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", extra: dict[str, Column] | None = None
) -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id``, ``group_size``, ``kept`` and the ``extra`` expressions.

    Texts are copies when their bytes are equal; null counts as the empty
    text. The largest id of a group stays, and a null id only where the group
    has no other. Rows that repeat an id and its text all count in
    ``group_size`` and carry the same decision. ``extra`` maps names to
    expressions over ``docs``, evaluated where the texts are read. An empty
    table gives an empty result, and other columns of ``docs`` are not read.
    """
    extra = extra or {}
    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    bitmap = store(_shared_groups(texts), "shared-lengths-and-prefixes")
    rows = docs.select(
        F.col(id_col).alias("_id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("_text"),
        *[column.alias(name) for name, column in extra.items()],
    ).withColumn("_slot", F.pmod(_refinement_key(F.col("_text")), F.lit(BITMAP_BITS)))
    # At most BITMAP_BITS / 8 bytes.
    checked = rows.join(F.broadcast(bitmap), F.floor(F.col("_slot") / _BITS_PER_ROW) == F.col("bitmap_row"), "left")
    candidate = _marked(F.col("bits"), F.pmod("_slot", F.lit(_BITS_PER_ROW)))
    hashed = store(
        checked.select("_id", *extra, F.when(candidate, F.unhex(F.sha2("_text", 256))).alias("_digest")), "full-hashes"
    )
    groups = store(
        hashed.where("_digest IS NOT NULL")
        .groupBy("_digest")
        .agg(F.max("_id").alias("_keep"), F.count("*").alias("_size"))
        .where("_size > 1"),
        "exact-copy-groups",
    )
    found = lookup(hashed, groups, "_digest", "_size", ["_id"])
    keep = F.when(F.col("_size").isNull(), F.col("_id")).otherwise(F.col("_keep"))
    return found.select(
        F.col("_id").alias(id_col),
        keep.alias("keep_id"),
        F.coalesce("_size", F.lit(1)).cast("bigint").alias("group_size"),
        F.col("_id").eqNullSafe(keep).alias("kept"),
        *extra,
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row left of every distinct text: that with the largest id, once if it is repeated."""
    text_key = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
    kept = find_exact_copies(docs, id_col, text_col, {"_text_key": text_key}).where("kept")
    return keep_named(docs, kept.select(F.col(id_col).alias("id"), F.col("_text_key").alias("text_key")), id_col, text_key)
