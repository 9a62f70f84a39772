"""Near-duplicates by SimHash: 64-bit fingerprints, linked when they differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm.components import connected_components
from cartlens.llm.gray_index import gray_rank, linked_classes
from cartlens.llm.tables import keep_named, lookup, store

HASH_SEED = 42
# Hashes whose bits are counted at once.
BIT_BLOCK = 1 << 16
# Rows that one call of the index takes, a few times over at most.
ROWS_PER_CALL = 50_000


def _fingerprint(text: bytes, words_per_shingle: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    width = min(words_per_shingle, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in spans), "<u8", len(words) - width + 1)
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BIT_BLOCK):
        block = hashes[at : at + BIT_BLOCK]
        set_bits += np.unpackbits(block.view(np.uint8).reshape(len(block), 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > len(hashes), bitorder="little").view("<i8")[0])


def simhash(text: Column, words_per_shingle: int) -> Column:
    """64-bit SimHash of a text as a bigint; null counts as empty, and a text without words gives 0.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    Shingles are hashed with XXH64, and repeats count. A text of fewer words
    than a shingle takes is one shingle.
    """

    @F.pandas_udf("bigint")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([_fingerprint(bytes(t), words_per_shingle) for t in batch], dtype="int64")

    return fingerprints(F.coalesce(text, F.lit("")).cast("binary"))


def _blocks(distance: int) -> list[tuple[int, int]]:
    """``(shift, width)`` of distance + 1 blocks of the 64 bits; two fingerprints within the distance agree on one."""
    cuts = [64 * i // (distance + 1) for i in range(distance + 2)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _links(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)`` that connect the distinct ``fingerprints (fp)`` exactly as all pairs within ``distance`` would."""
    total = fingerprints.count()
    keyed = fingerprints.select(
        "fp",
        F.explode(
            F.array(
                *[
                    F.xxhash64(F.lit(n), F.shiftrightunsigned("fp", shift).bitwiseAND(F.lit((1 << width) - 1)))
                    for n, (shift, width) in enumerate(_blocks(distance))
                ]
            )
        ).alias("key"),
    )
    parts = F.ceil(F.col("count") / ROWS_PER_CALL)
    heavy = store(keyed.groupBy("key").count().where(F.col("count") > ROWS_PER_CALL).withColumn("parts", parts), "crowded-blocks")
    copies = heavy.agg(F.sum(F.col("count") * (F.col("parts") - 1))).first()[0] or 0
    calls = 1 + ((distance + 1) * total + copies) // ROWS_PER_CALL
    # The rows of a heavy key are cut into parts, and each two parts meet in one cell.
    part = F.pmod(F.xxhash64("fp"), F.col("parts"))
    cells = F.transform(
        F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1),
        lambda other: F.xxhash64("key", F.least(part, other), F.greatest(part, other)),
    )
    dealt = (
        lookup(keyed, heavy, "key", "count", ["fp"])
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .select("fp", F.explode(cells).alias("cell"))
        .withColumn("call", F.pmod("cell", F.lit(calls)))
    )

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        fps, cell = rows["fp"].to_numpy().view(np.uint64), rows["cell"].to_numpy()
        order = np.lexsort((gray_rank(fps), cell))
        fps, cell = fps[order], cell[order]
        root = linked_classes(fps, cell, distance)
        linked = root != np.arange(len(root))
        return pd.DataFrame({"a": fps[linked].view(np.int64), "b": fps[root[linked]].view(np.int64)})

    return dealt.groupBy("call").applyInPandas(link, "a bigint, b bigint")


def _rooted(docs: DataFrame, words_per_shingle: int, distance: int, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """Rows ``(_id, _key, fp)`` of ``docs``, and each distinct ``fp`` with the ``root`` of its component.

    ``_key`` is a hash of the text. A fingerprint also has its number of
    ``rows`` and the ``first`` of them by id, one without an id coming last.
    """
    text_key = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
    prints = docs.select(F.col(id_col).alias("_id"), text_key.alias("_key"), simhash(F.col(text_col), words_per_shingle).alias("fp"))
    prints = store(prints, "simhash")
    first = F.min(F.struct(F.col("_id").isNull().alias("unnamed"), "_id", "_key")).alias("first")
    distinct = store(prints.groupBy("fp").agg(first, F.count("*").alias("rows")), "distinct-simhash")
    members = store(connected_components(_links(distinct.select("fp"), distance)), "simhash-components")
    rooted = distinct.join(members, distinct["fp"] == members["node"], "left").select(
        "fp", "first", "rows", F.coalesce("component", "fp").alias("root")
    )
    return prints, store(rooted, "rooted-simhash")


def find_near_copies(
    docs: DataFrame, words_per_shingle: int, distance: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` (bigint) and ``component_id``.

    Texts are linked when their fingerprints differ in at most ``distance``
    bits. A component is what links reach, and its id the smallest document id
    in it. Equal fingerprints are searched once. Distinct ones meet where they
    agree on one of distance + 1 blocks of bits, and are searched there in a
    Gray-ordered hierarchy (``gray_index``). Null texts count as empty. Empty
    texts are linked like any other. A null id is never a component's id unless
    the component has no other.
    """
    prints, rooted = _rooted(docs, words_per_shingle, distance, id_col, text_col)
    roots = store(rooted.groupBy("root").agg(F.min("first._id").alias("component_id"), F.count("*").alias("prints")), "component-ids")
    named = store(lookup(rooted, roots, "root", "prints", ["fp"]).select("fp", "component_id", "rows"), "named-simhash")
    return lookup(prints, named, "fp", "rows", ["_id"]).select(
        F.col("_id").alias(id_col), F.col("fp").alias("fingerprint"), "component_id"
    )


def drop_near_copies(
    docs: DataFrame, words_per_shingle: int, distance: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with one row left of every component: that whose id names it, once if it is repeated.

    Rows are told apart by id and text, so different texts may share an id or have none.
    """
    _, rooted = _rooted(docs, words_per_shingle, distance, id_col, text_col)
    first = rooted.groupBy("root").agg(F.min("first").alias("first"))
    text_key = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
    return keep_named(docs, first.select(F.col("first._id").alias("id"), F.col("first._key").alias("text_key")), id_col, text_key)
