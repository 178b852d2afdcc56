"""A tree of token bitmaps over sets, searched against itself for similar pairs.

A leaf is one set: a bitmap of its hashed members and its size.  An inner node holds
the OR of its children's bitmaps and the ranges of their sizes.  For any sets x and y
below nodes X and Y, a member of x whose bit is missing in Y is missing in y, so

    |x & y|  <=  bits(X & Y) + slack(X),   slack = largest (size - bits) below X

and the pair of nodes is dropped when even that overlap can't reach the threshold for
the smallest sizes below them.  The search starts from the pair (root, root) and
descends in both nodes at once.
"""

from __future__ import annotations

import numpy as np

#: 64-bit words in a bitmap.
WORDS = 32
#: Node pairs expanded in one step; it bounds the memory of a search.
STEP = 1 << 15
#: Up to this many sets are compared leaf by leaf, where a tree would save nothing.
FEW = 32


def bitmap(members: np.ndarray, words: int = WORDS) -> bytes:
    """The bitmap of a set of 64-bit hashes."""
    bits = np.zeros(words * 64, np.uint8)
    bits[(members >> np.uint64(17)).astype(np.int64) % len(bits)] = 1
    return np.packbits(bits).tobytes()


def _leaves(bits: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    return bits, sizes, sizes, sizes - np.bitwise_count(bits).sum(1, dtype=np.int64)


def _levels(bits: np.ndarray, sizes: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """Node columns (bits, smallest size, largest size, slack) from the root to the leaves."""
    levels = [_leaves(bits, sizes)]
    while len(levels[-1][0]) > 1:
        bits, low, high, slack = levels[-1]
        at = np.arange(0, len(bits), 2)
        levels.append((np.bitwise_or.reduceat(bits, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), np.maximum.reduceat(slack, at)))
    return levels[::-1]


def _possible(x: tuple[np.ndarray, ...], y: tuple[np.ndarray, ...], percent: int) -> np.ndarray:
    """Whether nodes x and y, given row by row, may have similar sets below them."""
    (bits_x, low_x, high_x, slack_x), (bits_y, low_y, high_y, slack_y) = x, y
    shared = np.bitwise_count(bits_x & bits_y).sum(1, dtype=np.int64)
    overlap = np.minimum(shared + np.minimum(slack_x, slack_y), np.minimum(high_x, high_y))
    # overlap / union >= percent / 100 needs overlap >= percent / 100 * the larger set ...
    enough = 100 * overlap >= percent * np.maximum(low_x, low_y)
    # ... and (100 + percent) * overlap >= percent * (both sizes).
    return enough & ((100 + percent) * overlap >= percent * (low_x + low_y))


def may_link(x: np.ndarray, size_x: np.ndarray, y: np.ndarray, size_y: np.ndarray, percent: int) -> np.ndarray:
    """The test of two leaves, for many pairs of bitmaps and sizes."""
    return _possible(_leaves(x, size_x), _leaves(y, size_y), percent)


def outline(members: np.ndarray) -> bytes:
    """A bitmap with 4 to 8 bits for each member, so that it stays sparse for long texts."""
    return bitmap(members, max(WORDS, 1 << (len(members) // 16).bit_length()))


def outlines_may_link(x: np.ndarray, size_x: int, y: np.ndarray, size_y: int, percent: int) -> bool:
    """The test of two outlines; the longer one is folded to the length of the shorter."""
    words = min(len(x), len(y))
    x, y = (np.bitwise_or.reduce(bits.reshape(-1, words), keepdims=True) for bits in (x, y))
    return bool(may_link(x, np.array([size_x]), y, np.array([size_y]), percent)[0])


def similar_pairs(bits: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) of all pairs whose bitmaps allow a Jaccard similarity of ``percent``.

    ``bits`` is (n, WORDS) uint64.  Rows in size order, and similar rows side by side,
    make the tree prune early; any order gives the same pairs.
    """
    levels = _levels(bits, sizes.astype(np.int64))
    found: list[tuple[np.ndarray, np.ndarray]] = []
    todo = [(0, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while todo:
        depth, i, j = todo.pop()
        if len(i) > STEP:
            half = len(i) // 2
            todo += [(depth, i[:half], j[:half]), (depth, i[half:], j[half:])]
            continue
        keep = _possible(tuple(a[i] for a in levels[depth]), tuple(a[j] for a in levels[depth]), percent)
        i, j = i[keep], j[keep]
        if depth == len(levels) - 1:
            apart = i < j
            found.append((i[apart], j[apart]))
        elif len(i):
            n = len(levels[depth + 1][0])
            i, j = np.repeat(2 * i, 4) + np.tile([0, 0, 1, 1], len(i)), np.repeat(2 * j, 4) + np.tile([0, 1, 0, 1], len(j))
            inside = (i <= j) & (j < n)
            todo.append((depth + 1, i[inside], j[inside]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def similar_pairs_in_groups(bits: np.ndarray, sizes: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """:func:`similar_pairs` of each group of rows ``first[g]:first[g + 1]``.

    Small groups, of which there are many, are tested together; every larger one has a tree.
    """
    count = np.diff(first)
    end = np.repeat(first[1:], count)
    later = np.where(np.repeat(count, count) <= FEW, end - np.arange(len(end)) - 1, 0)
    i = np.repeat(np.arange(len(end)), later)
    j = i + 1 + np.arange(len(i)) - np.repeat(np.cumsum(later) - later, later)
    found = []
    for a in range(0, len(i), STEP):
        x, y = i[a : a + STEP], j[a : a + STEP]
        keep = may_link(bits[x], sizes[x], bits[y], sizes[y], percent)
        found.append((x[keep], y[keep]))
    for g in np.flatnonzero(count > FEW):
        a, b = first[g], first[g + 1]
        x, y = similar_pairs(bits[a:b], sizes[a:b], percent)
        found.append((x + a, y + a))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([x for x, _ in found]), np.concatenate([y for _, y in found])
