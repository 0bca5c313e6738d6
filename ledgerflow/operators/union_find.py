"""Array-based union-find for a bounded subgraph within a single task.

`parents` starts as `arange(n)` and is modified in place. A set's root is its smallest index.
"""

from __future__ import annotations

import numpy as np


def union_sets(parents: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets containing `a[i]` and `b[i]` for each i."""
    while len(a):
        a = find_roots(parents, a)
        b = find_roots(parents, b)
        a, b = np.minimum(a, b)[a != b], np.maximum(a, b)[a != b]
        np.minimum.at(parents, b, a)


def find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the root of each node, applying path halving during the traversal."""
    roots = parents[nodes]
    while ((ancestors := parents[roots]) != roots).any():
        parents[roots] = parents[ancestors]
        roots = parents[roots]
    parents[nodes] = roots
    return roots
