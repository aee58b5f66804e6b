"""Merging the symbols of one long word pair by pair, in time that grows little faster than its length."""

from __future__ import annotations

import heapq


def merge_by_heap(symbols: list[int], pairs: dict[int, tuple[int, int]]) -> list[int]:
    """Merge ``symbols``, the pair of lowest rank and leftmost first; joined symbols leave -1 behind.

    ``pairs`` maps ``left << 32 | right`` to the rank of the pair and the symbol that it becomes.
    """
    n = len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(pairs[key][0], i, pairs[key][1], key) for i in range(n - 1) if (key := symbols[i] << 32 | symbols[i + 1]) in pairs]
    heapq.heapify(heap)
    while heap:
        _, i, result, key = heapq.heappop(heap)
        j = after[i]
        if symbols[i] < 0 or j >= n or symbols[i] << 32 | symbols[j] != key:
            continue
        symbols[i], symbols[j], after[i] = result, -1, after[j]
        if after[j] < n:
            before[after[j]] = i
        for left in (before[i], i):
            if left >= 0 and after[left] < n and (key := symbols[left] << 32 | symbols[after[left]]) in pairs:
                rank, result = pairs[key]
                heapq.heappush(heap, (rank, left, result, key))
    return symbols
