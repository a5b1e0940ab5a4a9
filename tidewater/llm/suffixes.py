"""Common passages of many byte strings, by interval expansion on a Burrows-Wheeler transform.

The suffixes of all strings stand in sorted order. An interval of that order holds
the suffixes that start with one pattern; putting the symbol that precedes each of
them in front yields the intervals of patterns one longer. Going through the
intervals breadth first finds the places where neighbours share 0, 1, 2 ... symbols.
It stops at the wanted length: neighbours not told apart by then share a passage.
"""

from __future__ import annotations

import numpy as np

#: Stands between strings; never part of UTF-8 text.
GAP = 0xFF


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, sorted by their first ``depth`` bytes at least."""
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    head = np.zeros(n, dtype=np.uint64)
    for i in range(8):
        head = (head << np.uint64(8)) | padded[i : i + n]
    rank = np.unique(head, return_inverse=True)[1]
    known = 8
    while known < depth and rank.max(initial=0) < n - 1:
        after = np.zeros(n, dtype=np.int64)
        after[: max(0, n - known)] = rank[known:] + 1
        rank = np.unique(rank * np.int64(n + 1) + after, return_inverse=True)[1]
        known *= 2
    return np.argsort(rank, kind="stable")


def breaks(data: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each place in the order, whether it shares fewer than ``length`` bytes with the one before."""
    n = len(order)
    place = np.empty(n, dtype=np.int64)
    place[order] = np.arange(n)
    step_back = place[order - 1]
    symbol = data[order]
    found = np.zeros(n + 1, dtype=bool)
    found[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(length):
        size = high - low
        inside = np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())
        to, owner = step_back[inside], np.repeat(np.arange(len(low)), size)
        by_place = np.argsort(to)
        to, owner = to[by_place], owner[by_place]
        cut = np.flatnonzero((np.diff(to) != 1) | (np.diff(owner) != 0) | (np.diff(symbol[to].astype(np.int16)) != 0))
        low, high = to[np.concatenate([[0], cut + 1])], to[np.concatenate([cut, [len(to) - 1]])] + 1
        fresh = ~found[high]
        low, high = low[fresh], high[fresh]
        if not len(low):
            break
        found[high] = True
    return found[:n]


def seen_before(data: np.ndarray, bounds: np.ndarray, rank: np.ndarray, length: int) -> np.ndarray:
    """Starts in ``data`` of passages of ``length`` bytes that also start in a string of smaller rank.

    ``data`` holds the strings one after another, each followed by GAP; ``bounds``
    has their starts and, last, the end of the data.
    """
    order = suffix_order(data, length)
    sizes = np.diff(bounds)
    owner = np.repeat(rank, sizes)
    whole = np.arange(len(data)) + length < np.repeat(bounds[1:], sizes)
    top = np.iinfo(np.int64).max
    groups = np.flatnonzero(breaks(data, order, length))
    least = np.minimum.reduceat(np.where(whole, owner, top)[order], groups)
    first = np.empty(len(data), dtype=np.int64)
    first[order] = np.repeat(least, np.diff(np.append(groups, len(data))))
    return np.flatnonzero(whole & (owner > first))
