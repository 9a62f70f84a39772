"""Collocations and their counting filters against plain versions over small made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlens.llm import phrases
from cartlens.llm.quotient_filter import Layout


@pytest.mark.parametrize(("half", "keys"), [(8, 10), (8, 10**9), (17, 10**8), (34, 10**7), (40, 10)])
def test_filters_give_back_keys_and_counts(half, keys):
    draw = np.random.default_rng(1)
    layout = Layout.for_keys(half, keys, 1 << 20)
    left, right = draw.integers(0, 1 << half, (2, 5000), dtype=np.uint64)
    left[:1000], right[:1000] = left[0], right[0]
    expected = Counter(zip(left.tolist(), right.tolist()))
    shards = defaultdict(list)
    for part in (slice(0, 3000), slice(3000, None)):
        for shard, *packed in layout.filters(left[part], right[part]):
            shards[shard].append(packed)
    found = Counter()
    for shard, filters in shards.items():
        rest, counts = layout.merge(filters)
        assert (np.diff(rest.astype(object)) > 0).all()
        found.update(dict(zip(zip(*(half.tolist() for half in layout.restore(shard, rest))), counts.tolist(), strict=True)))
    assert found == expected
    assert list(layout.filters(left[:0], right[:0])) == []


def plain_collocations(rows, min_count):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    counts[lang, tuple(words[i : i + size])] += 1
    candidates = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= min_count}
    swallowed = set()
    for (lang, words), n in candidates.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                if 100 * n >= 80 * counts[lang, words[i : i + size]]:
                    swallowed.add((lang, words[i : i + size]))
    found = []
    for (lang, words), a in candidates.items():
        cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
        score, _, l, r = min((2000000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
        if (lang, words) not in swallowed:
            found.append((lang, " ".join(words), a, l, r, score))
    return sorted(found), {lang: n for lang, n in totals.items() if n}


def made_up_rows():
    draw = random.Random(9)
    words = ["New", "York", "the", "of", "é", "a b", "x" * 70, "\x00", "zebra", "Istanbul", "\x1cq", "c'est"] + [f"w{n}" for n in range(40)]
    ends = [" ", " ", " ", "  ", "\t", " ", ". ", ",", "\n", "\r\n", "!?"]
    text = lambda n: "".join(draw.choices(words, [9, 9, 9, 9, 5, 5, 5, 5, 5, 5, 5, 5] + [1] * 40)[0] + draw.choice(ends) for _ in range(n))
    rows = [(draw.choice(["en", "en", "de", "und", None]), text(draw.randrange(60))) for _ in range(150)]
    return [*rows, ("en", "new york city hall " * 40), ("en", None), ("fr", ""), (None, " . "), ("de", text(30_000)), ("en", "one"), ("en", "a a a a a a a")]


@pytest.mark.parametrize("listed", [phrases.DICTIONARY_WORDS, 12, 0])
def test_collocations_match_a_plain_version(spark, monkeypatch, listed):
    monkeypatch.setattr(phrases, "DICTIONARY_WORDS", listed)
    monkeypatch.setattr(phrases, "STRETCH", 500)
    monkeypatch.setattr(phrases, "PHRASES_PER_SHARD", 1000)
    rows = made_up_rows()
    docs = spark.createDataFrame([(lang, text, 1, "x") for lang, text in rows], "lang string, text string, n int, word string")
    counted, totals = phrases.count_phrases(docs, min_count=10)
    expected, sizes = plain_collocations(rows, 10)
    found = sorted(tuple(r) for r in phrases.score_phrases(counted).collect())
    assert len(expected) > 100
    assert found == expected
    assert dict(map(tuple, totals.collect())) == sizes


def test_counts_beyond_64_bits_are_exact(spark):
    n = 3 * 10**17
    table = spark.createDataFrame([("en", "a", 2 * n), ("en", "b", 2 * n + 1), ("en", "a b", n + 7)], "lang string, phrase string, n bigint")
    assert [r.score for r in phrases.score_phrases(table).collect()] == [2000000 * (n + 7) // (4 * n + 1)]


def test_no_texts_have_no_phrases(spark):
    counted, totals = phrases.count_phrases(spark.createDataFrame([], "lang string, text string"))
    assert phrases.score_phrases(counted).collect() == totals.collect() == []
    assert counted.select(F.count("*")).first()[0] == 0
