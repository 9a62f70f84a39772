"""Document fingerprints from closed syncmers.

A document is cut into short tokens. A run of tokens is an anchor when the
least of its inner runs, by hash, lies at one of its ends. Whether a run is an
anchor depends on nothing around it, so two documents that share a passage
share its anchors, wherever it stands. A fingerprint is the set of all anchor
hashes of a document; the anchors themselves also say where each hash stands.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Words, and pieces of long words and of text without blanks.
TOKEN = r"[^\x20\x09-\x0D]{1,8}"
RUN_TOKENS = 5
INNER_TOKENS = 2
DOCUMENTS_PER_RANGE = 2000
MAX_RANGES = 1 << 16


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def syncmers(text: Column, run: int = RUN_TOKENS, inner: int = INNER_TOKENS) -> Column:
    """Anchors of a text as array<struct<position, hash>>, ``position`` counting tokens from 0.

    A text with fewer tokens than a run has one anchor, and so has the empty text.
    A few tokens more may hold no anchor; then every run counts as one.
    """
    width = run - inner + 1

    def hashes(tokens: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(tokens) - inner, F.lit(0)))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(tokens, i + n) for n in range(inner)]))

    def anchors(least: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(least) - width, F.lit(0)))
        at = lambda i: [F.get(least, i + n) for n in range(width)]
        closed = F.filter(starts, lambda i: (F.size(least) < width) | F.least(*at(i)).isin(at(i)[0], at(i)[-1]))
        chosen = _let(closed, lambda found: F.when(F.size(found) > 0, found).otherwise(starts))
        return F.transform(chosen, lambda i: F.struct(i.alias("position"), F.hash(*at(i)).alias("hash")))

    tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN), F.lit(0))
    return _let(_let(tokens, hashes), anchors)


def fingerprint(anchors: Column) -> Column:
    """All different hashes of a text's anchors, ascending."""
    return F.sort_array(F.array_distinct(anchors["hash"]))


def likeness(a: Column, b: Column) -> Column:
    """Share of the hashes in two fingerprints that are in both, 0 to 1."""
    return _let(F.size(F.array_intersect(a, b)), lambda shared: shared / (F.size(a) + F.size(b) - shared))


def as_text(hashes: Column) -> Column:
    """A fingerprint as hexadecimal digits, eight for each hash."""
    digits = F.transform(hashes, lambda h: F.lpad(F.hex(h.cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))
    return F.lower(F.array_join(digits, ""))


def with_next(docs: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the row with the next larger id; the last row is followed by the first.

    Rows are dealt into id ranges of about equal size, and the first row of
    each range also visits the range before, so each row is moved once. Ids are
    integers; a null id comes first. Rows with equal ids follow one another in
    the order of their hashes.
    """
    key = F.coalesce(F.col(id_col).cast("bigint"), F.lit(-(1 << 63)))
    ids = docs.select(key.alias("key"))
    ranges = min(MAX_RANGES, ids.count() // DOCUMENTS_PER_RANGE + 1)
    dealt = ids.repartitionByRange(ranges, "key").select("key", F.spark_partition_id().alias("range"))
    firsts = sorted(row["first"] for row in dealt.groupBy("range").agg(F.min("key").alias("first")).collect())
    bounds = F.split(F.lit(",".join(map(str, firsts))), ",").cast("array<bigint>")
    # Binary search of the range that holds the key.
    steps = F.array(*[F.lit(1 << n) for n in reversed(range(max(len(firsts), 1).bit_length()))])
    held = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(bounds, at + step) <= F.col("_key"), at + step).otherwise(at))
    own = F.struct(F.col("_range").alias("range"), F.lit(False).alias("visits"))
    before = F.struct(F.pmod(F.col("_range") - 1, F.lit(max(len(firsts), 1))).alias("range"), F.lit(True).alias("visits"))
    placed = (
        docs.withColumn("_key", key)
        .withColumn("_range", held)
        .withColumn("_at", F.explode(F.when(F.get(bounds, F.col("_range")) == F.col("_key"), F.array(own, before)).otherwise(F.array(own))))
    )
    order = Window.partitionBy("_at.range").orderBy("_at.visits", "_key", F.xxhash64(*columns))
    following = placed.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
    return following.where("NOT _at.visits").drop("_key", "_range", "_at")


def compare_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text, its next text, and an edited text made of both.

    The edited text is the first half of the text followed by as many
    characters from the start of the next one as the second half had. One row
    per row of ``docs``: id, ``n_chars``, ``edited`` (the text), the anchors of
    both (``anchors``, ``edited_anchors``), their fingerprints ``own`` and
    ``of_edited`` and the likeness of these, ``near_edited``, and ``near_next``,
    the likeness to the next text. Null texts count as empty. Only texts are
    moved between tasks, as anchors take more room than they do.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    pairs = with_next(texts, "id", ["text"])
    size = F.char_length("text")
    replaced = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - replaced), F.substring("next_text", F.lit(1), replaced))
    made = pairs.select("id", size.cast("bigint").alias("n_chars"), "text", "next_text", edited.alias("edited"))
    anchored = made.select(
        "id",
        "n_chars",
        "edited",
        syncmers(F.col("text")).alias("anchors"),
        syncmers(F.col("edited")).alias("edited_anchors"),
        fingerprint(syncmers(F.col("next_text"))).alias("next_own"),
    )
    printed = anchored.select("*", fingerprint(F.col("anchors")).alias("own"), fingerprint(F.col("edited_anchors")).alias("of_edited"))
    return printed.select(
        F.col("id").alias(id_col),
        "n_chars",
        "edited",
        "anchors",
        "edited_anchors",
        "own",
        "of_edited",
        likeness(F.col("own"), F.col("of_edited")).alias("near_edited"),
        likeness(F.col("own"), F.col("next_own")).alias("near_next"),
    )
