"""Search of 64-bit fingerprints by Hamming distance in a hierarchy of Gray-ordered groups.

Neighbours in Gray order differ in few bits, so a run of sorted fingerprints
shares most of its bits. Each node of the hierarchy stores the mask and the
pattern of the bits that its members share and its parent does not. A search
adds up the differences on the way down and leaves a node, with all below it,
as soon as the sum exceeds the distance.
"""

from __future__ import annotations

import numpy as np

FAN_OUT = 16
# Open (query, node) pairs at once; bounds memory whatever the number of fingerprints.
SEARCH_BLOCK = 1 << 14


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each 64-bit word in the reflected Gray code."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Hierarchy over ``fingerprints`` (uint64), which must be sorted by ``groups`` and then by Gray rank.

    Nodes never span two groups, and a search stays within the group of its query.
    """

    def __init__(self, fingerprints: np.ndarray, groups: np.ndarray):
        everything = np.uint64(0xFFFFFFFFFFFFFFFF)
        self.fingerprints = fingerprints
        ones, zeros, owner = fingerprints, ~fingerprints, groups
        shared = [(ones, np.full(len(ones), everything))]
        self.first_child: list[np.ndarray] = []
        while True:
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            if len(starts) == len(owner) and self.first_child:
                break
            place = np.arange(len(owner)) - np.repeat(starts, np.diff(np.r_[starts, len(owner)]))
            first = np.flatnonzero(place % FAN_OUT == 0)
            ones, zeros, owner = np.bitwise_and.reduceat(ones, first), np.bitwise_and.reduceat(zeros, first), owner[first]
            self.first_child.append(np.r_[first, len(place)])
            shared.append((ones, ones | zeros))
        self.roots = np.searchsorted(owner, groups)
        # What a node adds to its parent: the shared bits that the parent does not already fix.
        self.levels = []
        for depth, (pattern, mask) in enumerate(shared):
            if depth < len(self.first_child):
                above = np.repeat(shared[depth + 1][1], np.diff(self.first_child[depth]))
                mask = mask & ~above
            self.levels.append((pattern, mask))

    def pairs(self, distance: int):
        """Yield arrays ``(i, j)``, i < j, that together hold each pair within ``distance`` in one group once."""
        for start in range(0, len(self.fingerprints), SEARCH_BLOCK):
            query = np.arange(start, min(start + SEARCH_BLOCK, len(self.fingerprints)))
            yield from self._descend(query, self.roots[query], np.zeros(len(query), np.uint8), len(self.levels) - 1, distance)

    def _descend(self, query, node, so_far, level, distance):
        pattern, mask = self.levels[level]
        so_far = so_far + np.bitwise_count((self.fingerprints[query] ^ pattern[node]) & mask[node])
        near = so_far <= distance
        query, node, so_far = query[near], node[near], so_far[near]
        if level == 0:
            later = query < node
            yield query[later], node[later]
            return
        first = self.first_child[level - 1]
        for start in range(0, len(query), SEARCH_BLOCK):
            part = slice(start, start + SEARCH_BLOCK)
            children = first[node[part] + 1] - first[node[part]]
            place = np.arange(children.sum()) - np.repeat(np.cumsum(children) - children, children)
            yield from self._descend(
                np.repeat(query[part], children),
                np.repeat(first[node[part]], children) + place,
                np.repeat(so_far[part], children),
                level - 1,
                distance,
            )


def linked_classes(fingerprints: np.ndarray, groups: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint the position of the first one that links of at most ``distance`` bits lead to.

    Input order as for GrayIndex. Links are merged as they are found and never held all at once.
    """
    root = np.arange(len(fingerprints))
    for i, j in GrayIndex(fingerprints, groups).pairs(distance) if len(fingerprints) else ():
        while True:
            a, b = root[i], root[j]
            apart = a != b
            if not apart.any():
                break
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
    return root
