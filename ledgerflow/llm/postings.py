"""Set operations on posting lists (ascending arrays of distinct ids).

All operations use galloping search (Bentley and Yao, 1976): starting from a known lower bound, the step
doubles until it overshoots, followed by a binary search of the last interval. Merging m ids into n takes
about m log(n / m) comparisons.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

# Ids sampled at this stride are located first, giving lower bounds for a vectorized search of the rest.
_STRIDE = 32


def galloping_search(postings: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return the left insertion index in `postings` for each of the ascending `ids`."""
    if len(ids) > 1:
        low = np.repeat(galloping_search(postings, ids[::_STRIDE]), _STRIDE)[: len(ids)]
    else:
        low = np.zeros(len(ids), np.int64)
    high, step = low.copy(), 1
    active = np.flatnonzero(high < len(postings))
    while len(active := active[postings[high[active]] < ids[active]]):
        low[active] = high[active] + 1
        high[active] = np.minimum(high[active] + step, len(postings))
        active = active[high[active] < len(postings)]
        step = 2 * step

    active = np.arange(len(ids))
    while len(active := active[low[active] < high[active]]):
        middle = (low[active] + high[active]) // 2
        is_smaller = postings[middle] < ids[active]
        low[active[is_smaller]] = middle[is_smaller] + 1
        high[active[~is_smaller]] = middle[~is_smaller]
    return low


def absent(ids: np.ndarray, postings: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the `ids` that are not in `postings`."""
    return _absent_at(ids, postings, galloping_search(postings, ids))


def union(posting_lists: Iterable[np.ndarray]) -> np.ndarray:
    """Merge any number of posting lists. Ids from shorter lists are located without a linear scan of the longest."""
    merged, *others = sorted(posting_lists, key=len, reverse=True) or [
        np.empty(0, np.int64)
    ]
    for ids in others:
        positions = galloping_search(merged, ids)
        is_new = _absent_at(ids, merged, positions)
        merged = np.insert(merged, positions[is_new], ids[is_new])
    return merged


def _absent_at(
    ids: np.ndarray, postings: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    return (
        postings.take(positions, mode="clip") != ids
        if len(postings)
        else np.ones(len(ids), bool)
    )
