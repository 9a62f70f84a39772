"""Lines that many documents share, such as menus, notices and licence headers, taken out of all but one of them.

Lines are exploded, normalised and hashed, and the documents of every hash are
counted. A second pass looks the hashes up again, and what is left of a
document is put together by position. Only hashes, ids and positions travel to
be counted; a text is shuffled once, to meet the places to leave out.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm.tables import lookup, null_safe, store

MIN_CHARS = 40
MIN_DOCUMENTS = 5


def line_key(line: Column) -> Column:
    """A line without ASCII white space at its ends, A-Z in lower case."""
    blanks = F.lit("\t\n\x0b\x0c\r ")
    return F.translate(F.btrim(line, blanks), string.ascii_uppercase, string.ascii_lowercase)


def _without(lines: Column, places: Column) -> Column:
    """``lines`` without those at ``places``, which ascend from 0: the stretches between them, one after another."""
    after, until = F.concat(F.array(F.lit(-1)), places), F.concat(places, F.array(F.size(lines)))
    return F.flatten(F.zip_with(after, until, lambda a, b: F.slice(lines, a + 2, b - a - 1)))


def drop_shared_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """``docs`` with shared lines taken out of the text, and the columns ``n_lines`` and ``n_dropped``.

    Lines end at ``\\n``. Lines are equal when their ``line_key`` is; keys of
    fewer than ``min_chars`` characters never count as shared. A line found in
    at least ``min_documents`` documents stays only in the one with the largest
    id, there as often as it occurs. ``n_lines`` is counted before dropping.

    A null text is one empty line. Rows with the same id are one document, and
    so are all rows without an id, which come before any other; repeated rows
    lose the same lines. An empty table gives an empty result. Columns of
    ``docs`` named ``n_lines`` or ``n_dropped`` are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.transform(F.split(text, "\n"), lambda line, n: F.struct(n.alias("place"), line_key(line).alias("key")))
    long_lines = F.filter(lines, lambda line: F.char_length(line["key"]) >= min_chars)
    # The text is hashed once for a document, not once for each of its lines.
    keyed = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_key"), long_lines.alias("lines"))
    keyed = keyed.select("id", "text_key", F.explode("lines").alias("line"))
    keyed = store(keyed.select("id", "text_key", "line.place", F.unhex(F.md5(F.col("line.key").cast("binary"))).alias("hash")), "line-hashes")

    per_document = keyed.groupBy("hash", "id").agg(F.count("*").alias("rows"))
    shared = per_document.groupBy("hash").agg(F.count("*").alias("documents"), F.max("id").alias("keeper"), F.sum("rows").alias("rows"))
    shared = store(shared.where(F.col("documents") >= min_documents).drop("documents"), "shared-lines")

    found = lookup(keyed, shared, "hash", "rows", ["id", "place"])
    dropped = found.where(F.col("rows").isNotNull() & ~F.col("id").eqNullSafe(F.col("keeper")))
    places = dropped.groupBy("id", "text_key").agg(F.sort_array(F.collect_set("place")).alias("places"))

    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("doc"), text.alias("text"), F.xxhash64(text).alias("doc_key"))
    joined = rows.join(places, null_safe(rows, places, [("doc", "id"), ("doc_key", "text_key")]), "left")
    places = F.coalesce("places", F.array().cast("array<int>"))
    split = joined.select("row", F.split("text", "\n").alias("lines"), places.alias("places"))
    kept = F.when(F.size("places") == 0, F.col(f"row.`{text_col}`")).otherwise(F.array_join(_without(F.col("lines"), F.col("places")), "\n"))
    counts = {"n_lines": F.size("lines").cast("bigint"), "n_dropped": F.size("places").cast("bigint")}
    own = [kept.alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns if c not in counts]
    return split.select(*own, *[count.alias(name) for name, count in counts.items()])
