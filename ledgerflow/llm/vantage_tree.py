"""A vantage-point tree over 64-bit fingerprints, for exact searches within a Hamming distance.

Each node splits its points by their distance to a vantage point. By the triangle inequality, a query
at distance d from it is at least |d - e| from every point at distance e.

Over all 64 bits, that lower bound prunes very little: unrelated fingerprints all lie about 32 bits
from any vantage point, and three in four queries would follow both branches. Each level therefore measures
distance on bits that its ancestors have not used. Lower bounds on disjoint bits are additive, so the search
radius limits their sum along the whole path, and a query reaches a polylogarithmic number of leaves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

ALL_BITS_MASK = (1 << 64) - 1
VANTAGE_TRIALS = 4
MAX_SEGMENT_BITS = 9


class Leaf(NamedTuple):
    """A leaf node. `members` are indices into the tree's points; `free` is the mask of bits no ancestor has used."""

    number: int
    members: np.ndarray
    free: int


class Split(NamedTuple):
    """An internal node. Points within `radius` of `vantage` on the bits of `mask` go to the `inside` child.

    `renews` is true if an ancestor already used these bits, so the accumulated lower bounds must be reset.
    """

    mask: int
    vantage: int
    radius: int
    renews: bool
    inside: Leaf | Split
    outside: Leaf | Split


def distances(
    points: np.ndarray, vantage: int, mask: int = ALL_BITS_MASK
) -> np.ndarray:
    return np.bitwise_count((points ^ np.uint64(vantage)) & np.uint64(mask)).astype(
        np.int8
    )


def build_tree(
    points: np.ndarray,
    leaf_size: int,
    free_bits: int = ALL_BITS_MASK,
    levels_below: float = 0,
) -> Leaf | Split:
    """Build a tree over distinct `points` with at most `leaf_size` points per leaf.

    Bits are reserved for `levels_below` additional levels, for subtrees that will be built from its leaves.
    """
    leaves: list[Leaf] = []

    def build_subtree(members: np.ndarray, free_bits: int) -> Leaf | Split:
        if len(members) <= leaf_size:
            leaves.append(Leaf(len(leaves), members, free_bits))
            return leaves[-1]
        node_points = points[members]
        varying_bits = int(np.bitwise_or.reduce(node_points ^ node_points[0]))
        reuses_bits = not free_bits & varying_bits
        free_bits = ALL_BITS_MASK if reuses_bits else free_bits
        mask = _select_segment_mask(
            free_bits & varying_bits, math.log2(len(members) / leaf_size) + levels_below
        )
        vantage, radius = _find_balanced_split(node_points, mask)
        is_inside = distances(node_points, vantage, mask) <= radius
        children = build_subtree(members[is_inside], free_bits & ~mask), build_subtree(
            members[~is_inside], free_bits & ~mask
        )
        return Split(mask, vantage, radius, reuses_bits, *children)

    return build_subtree(np.arange(len(points)), free_bits)


def get_leaves(node: Leaf | Split) -> list[Leaf]:
    return (
        [node]
        if isinstance(node, Leaf)
        else get_leaves(node.inside) + get_leaves(node.outside)
    )


def reach(
    root: Leaf | Split,
    queries: np.ndarray,
    max_distance: int,
    initial_bounds: np.ndarray | None = None,
) -> Iterator[tuple[Leaf, np.ndarray, np.ndarray]]:
    """Yield (leaf, query indices, distance lower bounds) for each leaf that may hold a match within `max_distance`.

    `initial_bounds` are lower bounds carried over from a parent tree. With a distance of 0, each query
    reaches only its own leaf.
    """
    stack = [
        (
            root,
            np.arange(len(queries)),
            (
                np.zeros(len(queries), np.int8)
                if initial_bounds is None
                else initial_bounds
            ),
        )
    ]
    while stack:
        node, indices, lower_bounds = stack.pop()
        if isinstance(node, Leaf):
            yield node, indices, lower_bounds
            continue
        margin = distances(queries[indices], node.vantage, node.mask) - node.radius
        for child, gap in ((node.inside, margin), (node.outside, 1 - margin)):
            child_bounds = np.maximum(gap, 0) + (0 if node.renews else lower_bounds)
            candidates = np.flatnonzero(child_bounds <= max_distance)
            if len(candidates):
                stack.append((child, indices[candidates], child_bounds[candidates]))


def _select_segment_mask(available_bits: int, levels: float) -> int:
    """Select this level's share of `available_bits`, preferring an odd count as it splits random points evenly."""
    bits = [1 << bit for bit in range(64) if available_bits >> bit & 1]
    width = min(MAX_SEGMENT_BITS, max(1, round(len(bits) / math.ceil(levels))))
    return sum(bits[: width - 1 if width % 2 == 0 and width > 2 else width])


def _find_balanced_split(points: np.ndarray, mask: int) -> tuple[int, int]:
    """Return the most balanced (vantage, radius), trying a few vantage points and all radii leaving no side empty."""
    candidates = []
    for vantage in points[:: -(-len(points) // VANTAGE_TRIALS)].tolist():
        inside_counts = np.cumsum(np.bincount(distances(points, vantage, mask)))[:-1]
        imbalance = np.abs(2 * inside_counts - len(points))
        candidates.append((int(imbalance.min()), vantage, int(imbalance.argmin())))
    return min(candidates)[1:]
