"""Enhanced suffix arrays and the maximal repeats that they show."""

from __future__ import annotations

import numpy as np


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of starts[i] .. starts[i] + lengths[i] - 1, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - before, lengths)


def suffix_array(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the suffixes data[s:e], and the common prefix length of each with the one before."""
    width = int((ends - starts).max(initial=1))
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    rows = np.lib.stride_tricks.sliding_window_view(padded, width)[starts]
    rows[np.arange(width) >= (ends - starts)[:, None]] = 0
    order = np.argsort(rows.view(f"S{width}").ravel(), kind="stable")
    rows = rows[order]
    differs = rows[1:] != rows[:-1]
    common = np.where(differs.any(1), differs.argmax(1), width)
    lengths = (ends - starts)[order]
    return order, np.concatenate([[0], np.minimum(common, np.minimum(lengths[1:], lengths[:-1]))])[: len(order)]


def maximal_repeats(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, opens: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Groups of equal strings of `size` bytes or more that can't be extended in all their places.

    Suffixes data[s:e] are compared; `opens` marks those with nothing known to their left, so that they
    count as unlike any other there. Gives order, first, last and length: group i has its places at
    starts[order[first[i]:last[i]]], all of them, and length[i] bytes at each.
    """
    order, common = suffix_array(data, starts, ends)
    left = np.where(opens, -1, data[np.maximum(starts, 1) - 1].astype(int) if len(data) else 0)[order]
    edges = np.flatnonzero(np.concatenate([common < size, [True]]))  # common[0] is 0
    first, last = edges[:-1], edges[1:]
    if not len(first):
        return order, first, last, first
    low, high = np.minimum.reduceat(left, first), np.maximum.reduceat(left, first)
    diverse = (last - first > 1) & ((low != high) | (low < 0))
    first, last = first[diverse], last[diverse]
    pair = last - first == 2
    found = [(first[pair], last[pair], common[first[pair] + 1])]
    more = [x for a, b in zip(first[~pair].tolist(), last[~pair].tolist(), strict=True) for x in _intervals(common[a + 1 : b].tolist(), left[a:b].tolist(), a)]
    if more:
        found.append(tuple(np.array(more).T))
    return order, *(np.concatenate(x) for x in zip(*found, strict=True))


def _intervals(common: list[int], left: list[int], at: int) -> list[tuple[int, int, int]]:
    """Common-prefix intervals of a stretch of suffixes whose places have unlike bytes to their left.

    Scans the stretch once with a stack of open intervals (length, first, left byte; None if unlike).
    """
    found, stack = [], []
    for i, length in enumerate([*common, 0]):
        first, byte = i, left[i] if left[i] >= 0 else None
        while stack and stack[-1][0] > length:
            deep, first, other = stack.pop()
            byte = byte if byte == other else None
            if byte is None:
                found.append((at + first, at + i + 1, deep))
        if stack and stack[-1][0] == length:
            top = stack[-1]
            stack[-1] = (length, top[1], top[2] if top[2] == byte else None)
        else:
            stack.append((length, first, byte))
    return found
