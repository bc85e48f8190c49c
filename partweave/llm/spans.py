"""Places in a text."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterable


def free_of(spans: Iterable[tuple[int, int]]) -> Callable[[int, int], bool]:
    """A test of whether a (start, end) overlaps none of ``spans``; each call takes a binary search."""
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start < merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    ends = [end for _, end in merged]

    def is_free(start: int, end: int) -> bool:
        at = bisect_right(ends, start)
        return at == len(ends) or merged[at][0] >= end

    return is_free
