"""Merkle manifests against a plain recursive tree over small made-up tables."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from cartlens.llm import merkle

SCHEMA = "doc_id bigint, lang string, text string, digest string, place int"


def plain_hash(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_leaf(*values):
    return plain_hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(nodes, fanout):
    """The root, and for every node its siblings on the way up."""
    above = [(n, []) for n in range(len(nodes))]
    while len(nodes) > 1:
        runs = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
        above = [(at // fanout, [*proof, "".join(nodes[at - at % fanout : at] + runs[at // fanout][at % fanout + 1 :])]) for at, proof in above]
        nodes = [plain_hash(*run) for run in runs]
    return nodes[0], [proof for _, proof in above]


def plain_manifest(rows, fanout):
    groups = {}
    for doc_id, lang, text in rows:
        groups.setdefault(lang, []).append((doc_id is not None, doc_id or 0, plain_leaf(doc_id, text)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [plain_tree([leaf for *_, leaf in sorted(groups[g])], fanout) for g in names]
    root, upper = plain_tree([subroot for subroot, _ in trees], fanout)
    found = []
    for name, (subroot, proofs), last in zip(names, trees, upper, strict=True):
        for (named, doc_id, leaf), proof in zip(sorted(groups[name]), proofs, strict=True):
            found.append((doc_id if named else None, leaf, subroot, root, "".join(proof + last)))
    return found


def table(spark, rows):
    """Extra columns carry names that the operator uses itself."""
    return spark.createDataFrame([(i, g, t, "x", 1) for i, g, t in rows], SCHEMA)


def made_up_rows(n):
    draw = random.Random(4)
    rows = [(i, draw.choice(["en", "en", "en", "de", "é", "", None]), draw.choice([None, "", "é", f"text {i}"])) for i in range(n)]
    return [*rows, (n, "alone", "long " * 50_000), (3, "en", "an id again"), (None, "en", "no id"), (None, "en", "no id")]


@pytest.mark.parametrize("fanout", [2, 8])
def test_manifest_matches_a_plain_tree(spark, fanout):
    rows = made_up_rows(150)
    built = merkle.build_manifest(table(spark, rows), ["doc_id", "text"], fanout=fanout, extra={"size": F.length("text")})
    found = built.select("doc_id", "leaf", "subroot", "root", merkle.siblings(F.col("proof")), merkle.fold(F.col("leaf"), F.col("proof")), "size").collect()
    assert sorted((tuple(r)[:5] for r in found), key=str) == sorted(plain_manifest(rows, fanout), key=str)
    assert all(r[5] == r.root for r in found)
    assert sorted(str(r.size) for r in found) == sorted(str(None if t is None else len(t)) for *_, t in rows)


def test_an_altered_row_leads_to_another_root(spark):
    built = merkle.build_manifest(table(spark, made_up_rows(20)), ["doc_id", "text"])
    folded = built.select("root", merkle.fold(merkle.row_digest(F.lit(1), F.lit("altered")), F.col("proof")).alias("folded"))
    assert folded.where("root = folded").count() == 0


def test_one_leaf_is_the_root_and_no_rows_give_none(spark):
    one = table(spark, [(5, None, "text")])
    assert [tuple(r) for r in merkle.build_manifest(one, ["text"]).collect()] == [(5, *[plain_leaf("text")] * 3, [])]
    assert merkle.build_manifest(one.limit(0), ["text"]).collect() == []
