"""Dropping shared lines against a plain version over small made-up texts."""

import random
import re
from collections import defaultdict

import pytest

from cartlens.llm.line_dedup import drop_shared_lines

NOTICE = "This made-up notice stands at the end of many pages."


def plain_version(rows, min_chars, min_documents):
    key = lambda line: re.sub(r"[A-Z]+", lambda m: m[0].lower(), line.strip("\t\n\x0b\x0c\r "))
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(-1 if doc_id is None else doc_id)
    found = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        stays = lambda k: len(k) < min_chars or len(holders[k]) < min_documents or max(holders[k]) == (-1 if doc_id is None else doc_id)
        kept = [line for line in lines if stays(key(line))]
        found.append((doc_id, text if len(kept) == len(lines) else "\n".join(kept), len(lines), len(lines) - len(kept)))
    return found


def made_up_rows():
    draw = random.Random(2)
    usual = [f"made-up line number {n} " + "é" * draw.randrange(30) for n in range(12)]
    variants = [lambda s: s, str.upper, lambda s: f"\t {s}\r", lambda s: s + "\x0b\x0c", lambda s: s + " "]
    rows = [(i, "\n".join(draw.choice(variants)(draw.choice(usual)) for _ in range(draw.randrange(1, 9)))) for i in range(40)]
    rows += [(40, None), (41, ""), (42, "\n\n"), (43, NOTICE), (44, "\n".join([NOTICE] * 3)), (3, NOTICE), (None, NOTICE), (None, NOTICE + "\n"), (45, NOTICE), (45, NOTICE)]
    return [*rows, (46, "\n".join(f"{NOTICE}{n % 7}" * (n % 5) for n in range(20_000)))]


@pytest.mark.parametrize(("min_chars", "min_documents"), [(40, 5), (22, 3), (0, 1)])
def test_shared_lines_match_a_plain_version(spark, min_chars, min_documents):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, "other", t, 7) for i, t in rows], "doc_id bigint, hash string, text string, n_lines int")
    left = drop_shared_lines(docs, min_chars=min_chars, min_documents=min_documents)
    assert left.columns == ["doc_id", "hash", "text", "n_lines", "n_dropped"]
    found = [(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in left.collect()]
    assert sorted(found, key=str) == sorted(plain_version(rows, min_chars, min_documents), key=str)


def test_no_documents_leave_none(spark):
    assert drop_shared_lines(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
