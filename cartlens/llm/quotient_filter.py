"""Counting quotient filters over packed keys: exact, sorted and compact tables of counts.

A key has two halves of equally many bits. An invertible permutation spreads
keys evenly; its leading bits name the shard, the next ones are the quotient
and all others the remainder. A filter of one shard keeps its keys in order. It
stores how many keys share each quotient as a run of one-bits, and of every key
the full remainder and a small counter. So keys can be restored from a filter,
and filters of the same shard merge like sorted lists.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

FILTER_COLUMNS = ["runs", "remainders", "counters", "overflow"]
FILTER_SCHEMA = ", ".join(f"{name} binary" for name in FILTER_COLUMNS)
# Odd multipliers of the permutation's rounds.
ROUNDS = [np.uint64(n) for n in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]
# A counter of one byte holds smaller counts; this value sends the reader to the overflow list.
FULL_COUNTER = 255


@dataclass(frozen=True)
class Layout:
    """Keys of two halves of ``half_bits`` bits (8 to 40), dealt to ``2 ** shard_bits`` shards."""

    half_bits: int
    shard_bits: int

    @classmethod
    def for_keys(cls, half_bits: int, keys: int, keys_per_shard: int) -> Layout:
        """Shards of about ``keys_per_shard`` keys at most; what is left of a key always fits 64 bits."""
        wanted = (max(keys, 1) // keys_per_shard).bit_length()
        return cls(half_bits, min(max(wanted, 2 * half_bits - 64), half_bits))

    @property
    def rest_bits(self) -> int:
        return 2 * self.half_bits - self.shard_bits

    @property
    def quotient_bits(self) -> int:
        return 8 + self.rest_bits % 8

    @property
    def remainder_bytes(self) -> int:
        return (self.rest_bits - self.quotient_bits) // 8

    def _scrambled(self, half: np.ndarray, factor: np.uint64) -> np.ndarray:
        return ((half + np.uint64(1)) * factor) >> np.uint64(64 - self.half_bits)

    def permute(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Shard and rest of every key."""
        for factor in ROUNDS:
            left, right = right, left ^ self._scrambled(right, factor)
        kept = np.uint64(self.half_bits - self.shard_bits)
        return left >> kept, ((left & ((np.uint64(1) << kept) - np.uint64(1))) << np.uint64(self.half_bits)) | right

    def restore(self, shard: int, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Both halves of the keys that ``permute`` took apart."""
        half, kept = np.uint64(self.half_bits), np.uint64(self.half_bits - self.shard_bits)
        left, right = (np.uint64(shard) << kept) | (rest >> half), rest & ((np.uint64(1) << half) - np.uint64(1))
        for factor in reversed(ROUNDS):
            left, right = right ^ self._scrambled(left, factor), left
        return left, right

    def pack(self, rest: np.ndarray, counts: np.ndarray) -> tuple[bytes, ...]:
        """A filter, as FILTER_COLUMNS, of the distinct ``rest`` of one shard in ascending order."""
        quotients = 1 << self.quotient_bits
        runs = np.bincount((rest >> np.uint64(8 * self.remainder_bytes)).astype(np.int64), minlength=quotients)
        bits = np.ones(len(rest) + quotients, np.uint8)
        bits[np.cumsum(runs) + np.arange(quotients)] = 0
        remainders = rest.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : self.remainder_bytes]
        large = counts >= FULL_COUNTER
        counters = np.where(large, FULL_COUNTER, counts).astype(np.uint8)
        return np.packbits(bits).tobytes(), remainders.tobytes(), counters.tobytes(), counts[large].astype("<u8").tobytes()

    def unpack(self, runs: bytes, remainders: bytes, counters: bytes, overflow: bytes) -> tuple[np.ndarray, np.ndarray]:
        """``rest`` and counts of a filter."""
        counts = np.frombuffer(counters, np.uint8).astype(np.int64)
        bits = np.unpackbits(np.frombuffer(runs, np.uint8), count=len(counts) + (1 << self.quotient_bits))
        quotient = np.cumsum(bits == 0)[bits == 1].astype(np.uint64)
        parts = np.zeros((len(counts), 8), np.uint8)
        parts[:, : self.remainder_bytes] = np.frombuffer(remainders, np.uint8).reshape(len(counts), -1)
        counts[counts == FULL_COUNTER] = np.frombuffer(overflow, "<u8")
        return (quotient << np.uint64(8 * self.remainder_bytes)) | parts.view("<u8").ravel(), counts

    def filters(self, left: np.ndarray, right: np.ndarray) -> Iterator[tuple]:
        """One row ``(shard, runs, remainders, counters, overflow)`` for every shard that the keys fall into."""
        shard, rest = self.permute(left, right)
        order = np.lexsort((rest, shard))
        shard, rest = shard[order], rest[order]
        first = np.flatnonzero(np.r_[True, (shard[1:] != shard[:-1]) | (rest[1:] != rest[:-1])][: len(rest)])
        counts = np.diff(np.r_[first, len(rest)])
        shard, rest = shard[first], rest[first]
        cuts = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]][: len(shard)])
        for a, b in zip(cuts, np.r_[cuts[1:], len(shard)]):
            yield int(shard[a]), *self.pack(rest[a:b], counts[a:b])

    def merge(self, filters: Iterator[tuple[bytes, ...]]) -> tuple[np.ndarray, np.ndarray]:
        """``rest`` in ascending order and counts of several filters of one shard."""
        keys, counts = map(np.concatenate, zip(*[self.unpack(*f) for f in filters]))
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        return keys[first], np.add.reduceat(counts, first)
