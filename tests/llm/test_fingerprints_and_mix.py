"""Syncmer fingerprints and source mixing against plain Python."""

import re
from collections import defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from cartlens.llm import syncmers
from cartlens.llm.mixing import mix_sources, take_mix

# Made-up texts: empty, shorter than a run, repeated words, and long.
TEXTS = [None, "", "one", "a b c d e", "same same same same same same same", *[" ".join(f"w{n * n % (k + 7)}" for n in range(k)) for k in (5, 6, 7, 8, 9, 60, 4000)], "x" * 5000]


def signed(n):
    return n - 2**64 if n >= 2**63 else n


def plain_anchors(text):
    """Start tokens of the runs of 5 whose least inner run of 2, by hash, is the first or the last."""
    tokens = re.findall(r"[^\x20\x09-\x0D]{1,8}", text or "")
    inner = [signed(xxhash.xxh64_intdigest(b.encode(), xxhash.xxh64_intdigest(a.encode(), 42))) for a, b in zip(tokens, tokens[1:], strict=False)]
    if len(inner) < 4:
        return [0]
    runs = range(len(inner) - 3)
    return [i for i in runs if min(inner[i : i + 4]) in (inner[i], inner[i + 3])] or list(runs)


def test_anchors_are_closed_syncmers(spark):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "id int, text string").select("id", syncmers.syncmers(F.col("text")).alias("found"))
    for row in rows.collect():
        assert [a["position"] for a in row["found"]] == plain_anchors(TEXTS[row["id"]])


def test_each_text_is_compared_with_the_next_and_an_edited_one(spark):
    texts = [t or "" for t in TEXTS]
    rows = spark.createDataFrame([(3 * n, t, "extra") for n, t in enumerate(TEXTS)], "doc_id bigint, text string, own string").repartition(3)
    found = {r["doc_id"] // 3: r for r in syncmers.compare_with_next(rows).collect()}
    assert len(found) == len(texts)
    for n, text in enumerate(texts):
        following, half = texts[(n + 1) % len(texts)], len(text) // 2
        assert found[n]["edited"] == text[: len(text) - half] + following[:half]
        assert 0 <= found[n]["near_edited"] <= 1
        assert found[n]["own"] and found[n]["own"] == sorted(set(found[n]["own"]))
    assert found[0]["near_next"] == 1  # null and the empty text
    assert found[10]["near_edited"] > found[10]["near_next"]
    assert syncmers.compare_with_next(rows.limit(0)).collect() == []


def plain_runs(text):
    tokens = re.findall(r"[^\x20\x09-\x0D]{1,8}", text)
    return {tuple(tokens[i : i + 5]) for i in plain_anchors(text)}


def test_likeness_counts_every_anchor_of_long_texts(spark):
    # Made-up texts of some thousand words that share a passage.
    passage = " ".join(f"p{n}" for n in range(300))
    texts = [" ".join(f"a{n}" for n in range(3000)) + " " + passage, passage + " " + " ".join(f"b{n}" for n in range(5000))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["doc_id"]: r for r in syncmers.compare_with_next(rows).collect()}
    for n, text in enumerate(texts):
        own, edited, following = (plain_runs(t) for t in (text, found[n]["edited"], texts[1 - n]))
        assert len(found[n]["own"]) == len(own)
        assert found[n]["near_edited"] == pytest.approx(len(own & edited) / len(own | edited))
        assert found[n]["near_next"] == pytest.approx(len(own & following) / len(own | following))
        assert [a["position"] for a in found[n]["edited_anchors"]] == plain_anchors(found[n]["edited"])
    places = [{a["hash"]: a["position"] for a in found[n]["anchors"]} for n in (0, 1)]
    # The passage begins at token 3000 of one text and at token 0 of the other.
    assert {places[0][h] - places[1][h] for h in places[0].keys() & places[1].keys()} == {3000}


WEIGHTS = [5.0, 2.0, 1.0]


def plain_targets(sizes):
    """Share 150% of all words by weight; a source stops at twice its size and the others share the excess."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: WEIGHTS[n % 3] for n, s in enumerate(order)}
    target, free, budget = {}, set(order), 1.5 * sum(sizes.values())
    while free:
        level = budget / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > 2 * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in free}
        target |= {s: 2.0 * sizes[s] for s in full}
        budget -= sum(2 * sizes[s] for s in full)
        free -= full
    return target


@pytest.fixture(scope="module")
def sourced(spark):
    """Made-up documents of five sources, one of them without a name and one with a third of all rows."""
    sources = ["web", "books", "web", None, "Ä", "code", "web"]
    rows = [(n, "word " * (n * 7 % 23), sources[n % 7], "extra", n) for n in range(900)]
    rows += [(900, None, "web", "extra", 900), (901, "", "silent", "extra", 901), (5, "word " * 12, "code", "extra", 5)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, _place string, place int").repartition(4)


def test_mix_meets_targets(sourced):
    mixed = mix_sources(sourced, WEIGHTS, 1.5, 2).join(sourced.select("doc_id", "source").distinct(), "doc_id").collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for row in mix_sources(sourced, WEIGHTS, 1.5, 2).collect():
        assert 0 <= row["copies"] <= 2
    for row in mixed:
        sizes[row["source"]] += row["size"]
        taken[row["source"]] += row["size"] * row["copies"]
    targets = plain_targets(sizes)
    for row in mixed:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 44  # two documents at most


def test_taken_rows_agree_with_the_mix(sourced):
    expected = sum(r["copies"] for r in mix_sources(sourced, WEIGHTS, 1.5, 2).collect())
    rows = take_mix(sourced, WEIGHTS, 1.5, 2)
    assert rows.columns == sourced.columns
    assert rows.count() == expected
    assert rows.where("_place <> 'extra'").isEmpty()
    assert take_mix(sourced.limit(0), WEIGHTS, 1.5, 2).collect() == []
