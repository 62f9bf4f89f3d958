"""Byte-pair merging of one sequence with a heap and a linked list."""

from __future__ import annotations

from collections.abc import Callable
from heapq import heapify, heappop, heappush


def merge_symbols(symbols: list[int], rank: Callable[[int, int], tuple[int, int] | None]) -> list[int]:
    """Merge the pair of least rank, leftmost first, until none is left.

    ``rank`` gives a pair's rank and merged symbol, or None.  The time grows as
    n log n, so single words of any length are fine.
    """
    symbols = list(symbols)
    after = list(range(1, len(symbols) + 1))
    before = list(range(-1, len(symbols) - 1))
    heap = [(*found, i, symbols[i], symbols[i + 1]) for i in range(len(symbols) - 1)
            if (found := rank(symbols[i], symbols[i + 1]))]
    heapify(heap)
    while heap:
        _, merged, i, left, right = heappop(heap)
        j = after[i]
        if symbols[i] != left or j == len(symbols) or symbols[j] != right:
            continue  # one of the two has been merged since
        symbols[i], symbols[j] = merged, -1
        after[i] = after[j]
        if after[j] < len(symbols):
            before[after[j]] = i
            if found := rank(merged, symbols[after[i]]):
                heappush(heap, (*found, i, merged, symbols[after[i]]))
        if (h := before[i]) >= 0 and (found := rank(symbols[h], merged)):
            heappush(heap, (*found, h, symbols[h], merged))
    return [s for s in symbols if s >= 0]
