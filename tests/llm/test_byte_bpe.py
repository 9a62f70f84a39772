"""Byte-level BPE against a plain merge loop and a public tokenizer library."""

import os

import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartlens.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, merge_piece, read_ranks

# A made-up vocabulary: all bytes, then merges whose ranks tie up and overlap.
RANKS = {bytes([b]): b for b in range(256)} | {t: 256 + n for n, t in enumerate([b"ab", b"ba", b"aa", b"aab", b"abab", b"bb", b"aabb", b"ababab"])}
# Made-up texts with odd blanks, scripts and lengths.
TEXTS = [None, "", " ", "\n\n a", "it's 1234  ünïcode 漢字\x00 😀", "　\x85​ x", "ab" * 5000, "word " * 3000, "é" * 999]


def merge_plainly(piece: bytes) -> list[int]:
    parts = [piece[i : i + 1] for i in range(len(piece))]
    while True:
        ranks = [(RANKS[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in RANKS]
        if not ranks:
            return [RANKS[p] for p in parts]
        _, i = min(ranks)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]


@given(st.text("ab", min_size=1, max_size=300))
def test_segment_tree_merges_like_a_plain_loop(text):
    piece = text.encode()
    assert merge_piece(piece, RANKS) == ([RANKS[piece]] if piece in RANKS else merge_plainly(piece))


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_ids_match_the_tokenizer_library_and_decode_to_the_text(spark, vocabulary):
    bpe = ByteBpe(spark, vocabulary)
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "id int, text string").repartition(2)
    found = rows.select("id", bpe.encode(F.col("text")).alias("ids")).select("*", bpe.decode(F.col("ids")).alias("data")).collect()
    public = tiktoken.Encoding("public", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(vocabulary), special_tokens={})
    assert len(found) == len(TEXTS)
    for row in found:
        text = TEXTS[row["id"]] or ""
        assert row["ids"] == public.encode_ordinary(text)
        assert bytes(row["data"]).decode() == text
    assert rows.limit(0).select(bpe.encode(F.col("text"))).collect() == []
