"""Exact and near duplicates against brute force over small made-up tables."""

import random
from collections import defaultdict

import numpy as np
import xxhash

from cartlens.llm.components import connected_components
from cartlens.llm.exact_dedup import drop_exact_copies, find_exact_copies
from cartlens.llm.gray_index import gray_rank, linked_classes
from cartlens.llm.simhash import drop_near_copies, find_near_copies

LONG = "a long text " * 3000
# Made-up texts: copies, case and blank variants, a shared long prefix, nulls and a repeated row.
TEXTS = [(1, "one two three"), (2, "one two three"), (3, "One two  three"), (4, None), (5, ""), (6, LONG + "x"), (7, LONG + "y"), (8, LONG + "x"), (9, "é"), (9, "é"), (None, "lost id"), (10, "lost id"), (None, "alone")]
SCHEMA = "doc_id bigint, text string, `_text_key` string, row int"


def docs(spark, rows=TEXTS):
    """Extra columns carry names that the operators use themselves."""
    return spark.createDataFrame([(i, t, "kept as it is", n) for n, (i, t) in enumerate(rows)], SCHEMA)


def test_exact_copies_match_grouping_by_text(spark):
    groups = defaultdict(list)
    for i, text in TEXTS:
        groups[text or ""].append(i)
    keep = {text: max((i for i in ids if i is not None), default=None) for text, ids in groups.items()}
    expected = [(i, keep[t or ""], len(groups[t or ""]), i == keep[t or ""]) for i, t in TEXTS]
    assert sorted(map(tuple, find_exact_copies(docs(spark)).collect()), key=str) == sorted(expected, key=str)
    left = drop_exact_copies(docs(spark))
    assert left.columns == ["doc_id", "text", "_text_key", "row"]
    assert sorted(((r.doc_id, r.text or "") for r in left.collect()), key=str) == sorted(((i, t) for t, i in keep.items()), key=str)


def plain_fingerprint(text, width):
    words = bytes(text or "", "utf-8").lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, distance):
    """Smallest position that links lead to, for each fingerprint."""
    root = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= distance:
                    root[i] = root[j] = min(root[i], root[j])
    return root


def test_near_copies_match_all_pairs(spark):
    draw = random.Random(5)
    words = [f"w{n}" for n in range(60)]
    rows = []
    for _ in range(12):
        text = draw.choices(words, k=150)
        for _ in range(4):
            rows.append((len(rows), " ".join(text)))
            text[draw.randrange(150)] = "changed"
    rows += [(len(rows), None), (len(rows) + 1, " "), (len(rows) + 2, "two words"), (len(rows) + 3, "TWO  words")]
    prints = [plain_fingerprint(t, 3) for _, t in rows]
    root = plain_components(prints, 4)
    found = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in find_near_copies(docs(spark, rows), 3, 4).collect()}
    assert found == {i: (prints[i], root[i]) for i, _ in rows}
    assert 1 < len(set(root)) < len(rows)
    assert sorted(r.doc_id for r in drop_near_copies(docs(spark, rows), 3, 4).collect()) == sorted(set(root))


def test_one_row_of_each_near_copy_group_stays_without_unique_ids(spark):
    # Made-up texts: near-copies, and different texts that have no id or share one.
    draw = random.Random(5)
    rows = []
    for group in range(8):
        words = [f"w{draw.randrange(10**6)}" for _ in range(400)]
        rows += [(None if group < 4 else 7, " ".join(words)), (None if group < 4 else 7, " ".join([*words, "more"]))]
    rows.append(rows[0])
    prints = [plain_fingerprint(t, 3) for _, t in rows]
    root = plain_components(prints, 6)
    kept = [r.text for r in drop_near_copies(docs(spark, rows), 3, 6).collect()]
    assert len(set(root)) >= 8
    assert sorted(root[[t for _, t in rows].index(t)] for t in kept) == sorted(set(root))


def test_gray_index_links_what_brute_force_links():
    draw = np.random.default_rng(3)
    centres = draw.integers(0, 2**63, 30, dtype=np.uint64)
    prints = np.unique(np.repeat(centres, 12) ^ (np.uint64(1) << draw.integers(0, 64, 360).astype(np.uint64)))
    groups = (prints & np.uint64(1)).astype(np.int64)
    order = np.lexsort((gray_rank(prints), groups))
    prints, groups = prints[order], groups[order]
    root = linked_classes(prints, groups, 2)
    for group in (0, 1):
        at = np.flatnonzero(groups == group)
        assert [at[r] for r in plain_components([int(p) for p in prints[at]], 2)] == root[at].tolist()


def test_components_of_paths_stars_and_loops(spark):
    links = [(n, n + 1) for n in range(40)] + [(100, n) for n in range(101, 160)] + [(200, 200), (301, 300), (300, 301)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    assert found == {n: 0 for n in range(41)} | {n: 100 for n in range(100, 160)} | {300: 300, 301: 300}


def test_empty_tables_give_empty_results(spark):
    none = docs(spark).limit(0)
    for result in (find_exact_copies(none), drop_exact_copies(none), find_near_copies(none, 3, 2), drop_near_copies(none, 3, 2)):
        assert result.collect() == []
