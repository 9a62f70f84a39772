"""Merkle manifests: hash trees over the rows of a dataset, with proofs and their verification.

Rows are leaves. The leaves of a group stand in the order of their ids, every
``fanout`` neighbours become one parent, and so on until one node is left. The
roots of the groups are then the leaves of one more tree. A level is built by
spreading the children of every parent into ``fanout`` slot columns: their
concatenation is what the parent hashes, and leaving out the own slot gives a
child's siblings. The proof of a row is the list of its siblings on the way up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.llm.tables import lookup, store

FANOUT = 8
# Bits of monotonically_increasing_id that count the rows of one partition.
_ROW_BITS = 33
_STEPS = "array<struct<before:string,after:string>>"


def digest(text: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of a text in UTF-8."""
    return F.sha2(text.cast("binary"), 256)


def row_digest(*values: Column) -> Column:
    """Digest of a row: every value as its UTF-8 length, ``:`` and the value; ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to along its ``proof``."""
    return F.aggregate(proof, leaf, lambda node, step: digest(F.concat(step["before"], node, step["after"])))


def siblings(proof: Column) -> Column:
    """All digests of a proof, level by level and from left to right, as one text."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def _placed(leaves: DataFrame) -> DataFrame:
    """Leaves ``(group, key, digest, row)`` with ``place``, counted from 0 in each group by key and digest, and ``size`` of the group.

    Leaves are dealt by ranges of all three columns, so a group of any size is
    spread over tasks, and only the counts of the ranges meet in one place.
    """
    order = ["group", "key", "digest"]
    dealt = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    row_id = F.monotonically_increasing_id()
    at = row_id.bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    dealt = store(dealt.select("group", "digest", "row", F.shiftright(row_id, _ROW_BITS).alias("range"), at.alias("at")), "dealt-leaves")
    # The part of a group that lies in one range; there are at most as many as ranges and groups together.
    pieces = dealt.groupBy("group", "range").agg(F.count("*").alias("rows"), F.min("at").alias("first"))
    group = Window.partitionBy("group")
    before = F.sum("rows").over(group.orderBy("range")) - F.col("rows")
    pieces = pieces.select(F.struct("group", "range").alias("piece"), "rows", (before - F.col("first")).alias("shift"), F.sum("rows").over(group).alias("size"))
    found = lookup(dealt.withColumn("piece", F.struct("group", "range")), store(pieces, "leaf-ranges"), "piece", "rows", ["at"])
    return found.select("group", (F.col("at") + F.col("shift")).alias("place"), "size", "digest", "row")


def _digests(fanout: int) -> list[Column]:
    return [F.col(f"slot{n}.digest") for n in range(fanout)]


def _levels(leaves: DataFrame, fanout: int) -> list[DataFrame]:
    """Parents ``(group, place, size, slot0, slot1, ..., digest)`` of every level, lowest first.

    ``size`` is the number of nodes that the group has on the level. A group
    with one node is finished and has no parents above.
    """
    width = leaves.agg(F.max("size")).first()[0] or 0
    levels, nodes = [], leaves
    while width > 1:
        child = F.struct(*[c for c in ("digest", "row") if c in nodes.columns])
        slots = [F.any_value(F.when(F.pmod("place", F.lit(fanout)) == n, child), True).alias(f"slot{n}") for n in range(fanout)]
        above = [F.floor(F.col("place") / fanout).alias("place"), F.ceil(F.col("size") / fanout).alias("size")]
        parents = nodes.where("size > 1").groupBy("group", *above).agg(*slots)
        levels.append(store(parents.withColumn("digest", digest(F.concat_ws("", *_digests(fanout)))), "manifest-level"))
        nodes = levels[-1].select("group", "place", "size", "digest")
        width = -(-width // fanout)
    return levels


def _last_nodes(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """The one node ``(group, digest)`` that every group ends in."""
    last = leaves.where("size = 1").select("group", "digest")
    for parents in levels:
        last = last.unionByName(parents.where("size = 1").select("group", "digest"))
    return last


def _ways_up(leaves: DataFrame, levels: list[DataFrame], known: DataFrame, fanout: int) -> DataFrame:
    """Leaves ``(digest, row)`` with what is ``known (group, proof, ...)`` above the last node of their group.

    From the top down, every node hands its way on to its children, each of
    which adds its siblings to the ``proof``.
    """
    carried = [c for c in known.columns if c not in ("group", "proof")]
    digests = _digests(fanout)
    step = lambda n: F.struct(F.concat_ws("", *digests[:n]).alias("before"), F.concat_ws("", *digests[n + 1 :]).alias("after"))
    slots = F.array(*[F.struct(F.lit(n).alias("slot"), step(n).alias("step"), F.col(f"slot{n}").alias("node")) for n in range(fanout)])
    alone = leaves.where("size = 1").join(known, "group").select("digest", "row", *carried, "proof")
    ways = None
    for parents in reversed(levels):
        reached = parents.where("size = 1").join(known, "group")
        if ways is not None:
            reached = reached.unionByName(parents.where("size > 1").join(ways, ["group", "place"]))
        below = reached.select("group", "place", *carried, "proof", F.explode(F.filter(slots, lambda c: c["node"].isNotNull())).alias("child"))
        proof = F.concat(F.array("child.step"), "proof").alias("proof")
        if parents is levels[0]:
            return alone.unionByName(below.select("child.node.digest", "child.node.row", *carried, proof))
        ways = below.select("group", (F.col("place") * fanout + F.col("child.slot")).alias("place"), *carried, proof)
    return alone


def build_manifest(
    rows: DataFrame,
    columns: list[str],
    id_col: str = "doc_id",
    group_col: str = "lang",
    extra: dict[str, Column] | None = None,
    fanout: int = FANOUT,
) -> DataFrame:
    """One row per row of ``rows``: its id, ``leaf``, ``subroot`` of its group, ``root``, ``proof`` and the ``extra`` expressions.

    A leaf is the ``row_digest`` of ``columns``. ``proof`` holds for every level
    the siblings before and after; ``fold`` leads from the leaf to the root, and
    ``siblings`` lists them. ``extra`` maps names to expressions over ``rows``,
    evaluated where the rows are read.

    The leaves of a group ascend by id, a null id first, and by digest where ids
    repeat; repeated rows are leaves of their own. Groups ascend by the bytes of
    their name, null first. The only leaf of a group is its subroot, and the
    only subroot is the root. Null values differ from empty ones. An empty table
    gives an empty result, and other columns are not read.
    """
    extra = extra or {}
    # A name that is never null and keeps the order.
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    row = F.struct(F.col(id_col).alias("id"), *[column.alias(f"extra{n}") for n, column in enumerate(extra.values())])
    leaves = rows.select(group.alias("group"), F.col(id_col).alias("key"), row_digest(*map(F.col, columns)).alias("digest"), row.alias("row"))
    # Dealing by ranges reads its input twice; digests are much shorter than rows.
    leaves = store(_placed(store(leaves, "leaves")), "placed-leaves")
    levels = _levels(leaves, fanout)

    tops = _last_nodes(leaves, levels).select(F.lit("").alias("group"), F.col("group").alias("key"), "digest", F.struct("group").alias("row"))
    subroots = store(_placed(store(tops, "subroots")), "placed-subroots")
    upper = _levels(subroots, fanout)
    root = _last_nodes(subroots, upper).select("group", F.col("digest").alias("root"), F.array().cast(_STEPS).alias("proof"))
    known = _ways_up(subroots, upper, root, fanout).select("row.group", F.col("digest").alias("subroot"), "root", "proof")

    ways = _ways_up(leaves, levels, store(known, "subroot-proofs"), fanout)
    return ways.select(
        F.col("row.id").alias(id_col), F.col("digest").alias("leaf"), "subroot", "root", "proof", *[F.col(f"row.extra{n}").alias(name) for n, name in enumerate(extra)]
    )
