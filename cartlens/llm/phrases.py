"""Collocations: phrases of two to four words that occur more often than their parts suggest.

Only words that are frequent themselves can be in a frequent phrase. They get
ids, phrases of ids are counted in quotient filters, and the filters of all
tasks are merged shard by shard. Pairs are counted first, because a longer
phrase is worth counting only where all its pairs are frequent.
"""

from __future__ import annotations

import string
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm.quotient_filter import FILTER_COLUMNS, FILTER_SCHEMA, Layout
from cartlens.llm.tables import lookup, store

MIN_COUNT = 30
MAX_WORDS = 4
NO_LANGUAGE = "und"
# The dictionary that every task holds: so many words of so many bytes at most. Phrases with other words are spelled out.
DICTIONARY_WORDS = (1 << 20) - 1
DICTIONARY_WORD_BYTES = 64
# Bitmaps that every task holds have so many bits (16 MB). Values that share a bit only cost some needless counting.
BITMAP_BITS = 1 << 27
_BITS_PER_ROW = 8 * 4096
# Words gathered before their phrases become filters, and phrases of a shard.
WORDS_PER_FILTER = 1 << 21
PHRASES_PER_SHARD = 1 << 20
# A text is split into words in stretches of about so many bytes.
STRETCH = 1 << 20
# Pieces of a text end at these characters; they become full stops, which no word contains.
PIECE_ENDS = ".,;:!?\n\x0b\x0c\r"
_TO_STOPS = bytes.maketrans(PIECE_ENDS.encode(), b"." * len(PIECE_ENDS))


def _words(text: bytes) -> Iterator[list[bytes]]:
    """Words of a text in lower case (A-Z), in lists of whole pieces; a piece ends with the word ``.``."""
    text = text.lower().translate(_TO_STOPS) + b"."
    at = 0
    while at < len(text):
        end = text.find(b".", min(at + STRETCH, len(text) - 1)) + 1
        yield text[at:end].replace(b".", b" . ").split()
        at = end


def _word_counts(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` of every ``word`` by ``lang``, for words as ``_words`` splits them."""
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = docs.select("lang", F.explode(F.split(lowered, r"[\x20\x09.,;:!?\x0A-\x0D]+")).alias("word"))
    return words.where("word != ''").groupBy("lang", "word").agg(F.count("*").alias("n"))


def _bitmap(slots: DataFrame) -> np.ndarray:
    """Bytes of a bitmap with the bits ``slot`` set, lowest first."""
    rows = slots.groupBy(F.floor(F.col("slot") / _BITS_PER_ROW).alias("row")).agg(F.bitmap_construct_agg(F.pmod("slot", F.lit(_BITS_PER_ROW))).alias("bits"))
    bitmap = np.zeros((BITMAP_BITS // _BITS_PER_ROW, _BITS_PER_ROW // 8), np.uint8)
    for row, bits in rows.toLocalIterator():
        bitmap[row] = np.frombuffer(bits, np.uint8)
    return bitmap.ravel()


def _is_set(bitmap: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (bitmap[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1


class Dictionary:
    """Ids from 1 for the listed words of every language, held by every task."""

    def __init__(self, listed: DataFrame):
        rows = listed.select("lang", "word").toPandas()
        self.bits = max(8, len(rows).bit_length())
        self._held = listed.sparkSession.sparkContext.broadcast((rows["lang"].tolist(), rows["word"].tolist()))

    def ids(self) -> dict[str, dict[bytes, int]]:
        by_language: dict[str, dict[bytes, int]] = defaultdict(dict)
        for n, (lang, word) in enumerate(zip(*self._held.value, strict=True), 1):
            by_language[lang][word.encode()] = n
        return by_language

    def words(self) -> list[str]:
        """Words by id; 0 is no word."""
        return ["", *self._held.value[1]]

    def pair_slots(self, pairs: np.ndarray) -> np.ndarray:
        """Places of packed pairs in a bitmap."""
        return ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(65 - BITMAP_BITS.bit_length())).astype(np.int64)


def _pairs(ids: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Halves of the keys of all pairs of neighbouring words."""
    both = (ids[:-1] > 0) & (ids[1:] > 0)
    return ids[:-1][both], ids[1:][both]


def _longer(ids: np.ndarray, bits: int, frequent: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Halves, of two words each, of the keys of all phrases of three and four words whose pairs are all ``frequent``."""
    pairs = (ids[:-1] << np.uint64(bits)) | ids[1:]
    good = np.r_[(ids[:-1] > 0) & (ids[1:] > 0), False, False]
    good[:-2][good[:-2]] = frequent(pairs[good[:-2]])
    three = np.flatnonzero(good[:-1] & good[1:])
    four = three[good[three + 2]] if len(three) else three
    return np.r_[ids[three], pairs[four]], np.r_[pairs[three + 1], pairs[four + 2]]


def _filtered_counts(docs: DataFrame, words: Dictionary, layout: Layout, keys_of: Callable, min_count: int) -> DataFrame:
    """Phrases ``(lang, phrase, n, slot)`` that occur at least ``min_count`` times, of those that ``keys_of`` finds in word ids."""
    bits = np.uint64(words.bits)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = words.ids()
        gathered: dict[str, list[np.ndarray]] = defaultdict(list)

        def filters() -> pd.DataFrame:
            rows = [(lang, *row) for lang, ids in gathered.items() for row in layout.filters(*keys_of(np.concatenate(ids)))]
            gathered.clear()
            return pd.DataFrame(rows, columns=["lang", "shard", *FILTER_COLUMNS])

        size = 0
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                get = known[lang].get
                for found in _words(text):
                    gathered[lang].append(np.fromiter(map(get, found, repeat(0)), np.uint64, len(found)))
                    size += len(found)
                    if size >= WORDS_PER_FILTER:
                        yield filters()
                        size = 0
        if size:
            yield filters()

    def merge(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rest, counts = layout.merge(rows[FILTER_COLUMNS].itertuples(index=False, name=None))
        often = counts >= min_count
        left, right = layout.restore(key[1], rest[often])
        if layout.half_bits == words.bits:
            ids = [left, right]
        else:
            one = (np.uint64(1) << bits) - np.uint64(1)
            ids = [left >> bits, left & one, right >> bits, right & one]
        spelled = words.words()
        phrases = [" ".join(spelled[i] for i in row if i) for row in zip(*(column.tolist() for column in ids))]
        slots = words.pair_slots((ids[-2] << bits) | ids[-1])
        return pd.DataFrame({"lang": key[0], "phrase": np.array(phrases, object), "n": counts[often], "slot": slots})

    filters = docs.withColumn("text", F.col("text").cast("binary")).mapInPandas(count, f"lang string, shard bigint, {FILTER_SCHEMA}")
    return filters.groupBy("lang", "shard").applyInPandas(merge, "lang string, phrase string, n bigint, slot bigint")


def _spelled_counts(docs: DataFrame, words: Dictionary, unlisted: DataFrame, min_count: int) -> DataFrame:
    """Frequent phrases ``(lang, phrase, n)`` with at least one of the ``unlisted`` words, counted as text."""
    bitmap = docs.sparkSession.sparkContext.broadcast(_bitmap(unlisted.select(F.pmod(F.crc32("word"), F.lit(BITMAP_BITS)).alias("slot"))))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, marked = words.ids(), bitmap.value
        counts: Counter = Counter()
        flush = lambda: pd.DataFrame([(lang, phrase.decode(), n) for (lang, phrase), n in counts.items()], columns=["lang", "phrase", "n"])
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                listed = known[lang]
                for found in _words(text):
                    last = -MAX_WORDS
                    for at, word in enumerate(found):
                        if word == b"." or word in listed or not _is_set(marked, np.array([zlib.crc32(word) % BITMAP_BITS]))[0]:
                            continue
                        # Phrases that begin after the last such word, so that each is counted once.
                        for start in range(max(last + 1, at - MAX_WORDS + 1, 0), at + 1):
                            for end in range(max(at + 1, start + 2), min(start + MAX_WORDS, len(found)) + 1):
                                if b"." in found[start:end]:
                                    break
                                counts[lang, b" ".join(found[start:end])] += 1
                        last = at
                    if len(counts) >= PHRASES_PER_SHARD:
                        yield flush()
                        counts.clear()
        yield flush()

    parts = docs.withColumn("text", F.col("text").cast("binary")).mapInPandas(count, "lang string, phrase string, n bigint")
    return parts.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def count_phrases(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """Phrases ``(lang, phrase, n)`` of one to four words found ``min_count`` times or more, and all words ``(lang, n)`` of each language.

    Every contiguous occurrence within a piece counts, overlapping ones too. A
    null language is ``und``, and a null text has no words.
    """
    docs = docs.select(F.coalesce(lang_col, F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    every_word = store(_word_counts(docs), "word-counts")
    totals = store(every_word.groupBy("lang").agg(F.sum("n").alias("n")), "language-sizes")
    frequent = every_word.where(F.col("n") >= min_count)
    short = F.octet_length("word") <= DICTIONARY_WORD_BYTES
    listed = store(frequent.where(short).orderBy(F.desc("n"), "lang", "word").limit(DICTIONARY_WORDS), "listed-words")
    unlisted = store(frequent.join(listed, ["lang", "word"], "left_anti"), "unlisted-words")

    words = Dictionary(listed)
    largest = totals.agg(F.max("n")).first()[0] or 0
    layout = lambda bits, keys: Layout.for_keys(bits, keys, PHRASES_PER_SHARD)
    pairs = store(_filtered_counts(docs, words, layout(words.bits, largest), lambda ids: _pairs(ids, words.bits), min_count), "frequent-pairs")
    held = docs.sparkSession.sparkContext.broadcast(_bitmap(pairs.select("slot")))
    is_frequent = lambda found: _is_set(held.value, words.pair_slots(found))
    keys_of = lambda ids: _longer(ids, words.bits, is_frequent)
    longer = _filtered_counts(docs, words, layout(2 * words.bits, 2 * largest), keys_of, min_count)
    phrases = frequent.withColumnRenamed("word", "phrase").unionByName(pairs.drop("slot")).unionByName(longer.drop("slot"))
    if not unlisted.isEmpty():
        phrases = phrases.unionByName(_spelled_counts(docs, words, unlisted, min_count))
    return store(phrases, "frequent-phrases"), totals


def _wide(count: Column) -> Column:
    """A count that may be multiplied without overflow."""
    return count.cast("decimal(20,0)")


def score_phrases(phrases: DataFrame, max_share_inside: int = 80) -> DataFrame:
    """Collocations ``(lang, phrase, a, l, r, score)`` among ``phrases (lang, phrase, n)`` of one to four words.

    A phrase is cut in two at every place. ``a`` is its count, ``l`` and ``r``
    are those of its parts, and the score is 2,000,000 a / (l + r), rounded
    down, at the cut where it is lowest, the first of equal ones. Parts of a
    listed phrase have to be listed too. A phrase is left out if some longer one
    contains it and has at least ``max_share_inside`` percent of its count.
    """
    candidates = phrases.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 1)
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    size = F.size("words")
    parts = [(f"{side}{k}", k, p) for k in range(1, MAX_WORDS) for side, p in (("l", part(F.lit(1), F.lit(k))), ("r", part(F.lit(k + 1), F.greatest(size - k, F.lit(0)))))]
    cuts = F.array(*[F.when(size > k, F.struct(F.lit(of).alias("of"), p.alias("part"))) for of, k, p in parts])
    sides = candidates.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.array_compact(cuts)).alias("cut"))
    sides = store(sides.select(F.struct("lang", "cut.part").alias("key"), "phrase", "a", "cut.of"), "phrase-parts")
    known = phrases.select(F.struct("lang", F.col("phrase").alias("part")).alias("key"), F.col("n").alias("count"))
    counts = store(sides.groupBy("key").agg(F.count("*").alias("uses")).join(known, "key"), "counts-of-parts")
    found = lookup(sides, counts, "key", "uses", ["phrase"]).withColumn("lang", F.col("key.lang"))
    of = lambda side, k: F.max(F.when(F.col("of") == f"{side}{k}", F.col("count"))).alias(f"{side}{k}")
    scored = found.groupBy("lang", "phrase", "a").agg(*[of(side, k) for k in range(1, MAX_WORDS) for side in "lr"])
    score = lambda k: F.expr(f"CAST(a AS DECIMAL(20,0)) * 2000000 div (l{k} + r{k})")
    cut = lambda k: F.struct(score(k).alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r"))
    cut_scores = [F.when(F.col(f"l{k}").isNotNull(), cut(k)) for k in range(1, MAX_WORDS)]
    scored = scored.select("lang", "phrase", "a", F.array_min(F.array(*cut_scores)).alias("cut"))

    parts_of = lambda length: F.when(size > length, F.transform(F.sequence(F.lit(1), size - length + 1), lambda at: part(at, F.lit(length))))
    inner = [F.coalesce(parts_of(length), F.array().cast("array<string>")) for length in range(2, MAX_WORDS)]
    inside = candidates.where(size > 2).select("lang", F.explode(F.flatten(F.array(*inner))).alias("phrase"), "n")
    inside = inside.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    swallowed = F.coalesce(_wide(F.col("longer")) * 100 >= _wide(F.col("a")) * max_share_inside, F.lit(False))
    return scored.join(inside, ["lang", "phrase"], "left").where(~swallowed).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
