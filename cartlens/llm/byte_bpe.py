"""Byte-level BPE encoding and decoding with a segment tree over byte positions."""

from __future__ import annotations

import base64
from array import array

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# How the vocabulary's authors cut text into pieces before merging, with white space spelled out.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
FAN_OUT = 32
# A Python worker remembers the ids of so many pieces of at most so many characters: about 50 MB.
REMEMBERED_PIECES = 200_000
REMEMBERED_CHARS = 32


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a ``.tiktoken`` file on the machine that starts the job."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece: merge the pair of lowest rank, the leftmost among equals, until none is in ``ranks``.

    Leaf i of the segment tree stands for the pair that begins at byte i and
    holds its rank and position as one number, so the least of all leaves is
    the leftmost pair of lowest rank. A merge changes three leaves: that of the
    merged part, the one it swallows and that of the live part before it. Nodes
    have FAN_OUT children, so a short piece is a single node.
    """
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    none = len(ranks) * n + n << 8
    rank_of = ranks.get
    leaves = [none if (rank := rank_of(piece[i : i + 2])) is None else rank * n + i for i in range(n - 1)] + [none]
    levels = [leaves]
    while len(levels[-1]) > FAN_OUT:
        below = levels[-1]
        levels.append([min(below[i : i + FAN_OUT]) for i in range(0, len(below), FAN_OUT)])
    top, upper = levels[-1], range(1, len(levels))
    after = list(range(1, n + 2))
    before = list(range(-1, n))
    while (least := min(top)) != none:
        at = least % n
        gone = after[at]
        after[at] = end = after[gone]
        before[end] = at
        leaves[gone] = none
        leaves[at] = none if end == n or (rank := rank_of(piece[at : after[end]])) is None else rank * n + at
        start = before[at]
        if start >= 0:
            leaves[start] = none if (rank := rank_of(piece[start:end])) is None else rank * n + start
        if upper:
            for place in (gone, at, max(start, 0)):
                for level in upper:
                    place //= FAN_OUT
                    levels[level][place] = min(levels[level - 1][place * FAN_OUT : (place + 1) * FAN_OUT])
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at : after[at]]])
        at = after[at]
    return ids


class Vocabulary:
    """Ranks of one vocabulary, and the ids of pieces met before in this process."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._known: dict[str, array] = {}

    def add_ids(self, pieces: list[str], to: array) -> None:
        """Append the ids of all ``pieces`` to ``to``."""
        known = self._known
        for piece in pieces:
            found = known.get(piece)
            if found is None:
                found = array("i", merge_piece(piece.encode(), self.ranks))
                if len(piece) <= REMEMBERED_CHARS:
                    if len(known) >= REMEMBERED_PIECES:
                        known.clear()
                    known[piece] = found
            to += found


class ByteBpe:
    """Encoder and decoder columns for one vocabulary, which is sent to each executor once.

    Both work on Arrow buffers: a task holds the ids of a batch as one run of
    32-bit numbers, and Python objects of one text at a time.
    """

    def __init__(self, spark: SparkSession, ranks_path: str, split_pattern: str = SPLIT_PATTERN):
        # As large as the vocabulary file.
        self._vocabulary = spark.sparkContext.broadcast(Vocabulary(read_ranks(ranks_path)))
        self._pattern = split_pattern

    def encode(self, text: Column) -> Column:
        """Token ids of a text as array<int>, without special tokens; null and the empty text give an empty array."""
        vocabulary, pattern = self._vocabulary, self._pattern

        @F.arrow_udf("array<int>")
        def ids(texts: pa.Array) -> pa.Array:
            pieces_of = regex.compile(pattern).findall
            flat, ends = array("i"), array("i", [0])
            for text in texts:
                vocabulary.value.add_ids(pieces_of(text.as_py()), flat)
                ends.append(len(flat))
            return pa.ListArray.from_arrays(pa.array(np.asarray(ends)), pa.array(np.asarray(flat)))

        return ids(F.coalesce(text, F.lit("")))

    def decode(self, ids: Column) -> Column:
        """The bytes that token ids stand for; null gives no bytes. An id outside the vocabulary is an error."""
        vocabulary = self._vocabulary

        @F.arrow_udf("binary")
        def data(rows: pa.Array) -> pa.Array:
            token = vocabulary.value.tokens.__getitem__
            return pa.array((b"".join(map(token, row.values.to_numpy().tolist())) for row in rows), pa.binary(), size=len(rows))

        return data(F.coalesce(ids, F.array().cast("array<int>")))
