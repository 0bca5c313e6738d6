"""Tests for SimHash fingerprints, vantage-point tree search and duplicate grouping against brute-force references."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from ledgerflow.llm import queries
from ledgerflow.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    find_near_pairs,
    simhash,
)
from ledgerflow.llm.vantage_tree import build_tree, get_leaves, reach
from tests.llm.support import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows, read_table_rows


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_groups(rows: list[tuple]) -> list[dict]:
    doc_hashes = [(row[0], reference_simhash(row[1])) for row in rows]
    ids = np.array([doc_id for doc_id, _ in doc_hashes])
    points = np.array([point for _, point in doc_hashes], np.uint64)
    is_near = np.bitwise_count(points[:, None] ^ points) <= 4
    groups, previous_groups = ids, None
    while not np.array_equal(groups, previous_groups):
        groups, previous_groups = (
            np.where(is_near, groups, ids.max()).min(axis=1),
            groups,
        )
    return [
        {
            "doc_id": doc_id,
            "fingerprint": f"{point:016x}",
            "component_id": group,
            "kept": group == doc_id,
        }
        for (doc_id, point), group in zip(doc_hashes, groups.tolist())
    ]


def clustered_points(n: int, seed: int) -> np.ndarray:
    """Generate random fingerprints, random walks from them, and one dense cluster with about a third of the points."""
    rng = np.random.default_rng(seed)
    points = rng.integers(0, 2**64, n // 6, np.uint64).tolist()
    while len(points) < n:
        flip_mask = sum(
            1 << bit for bit in set(rng.integers(0, 64, rng.integers(1, 7)).tolist())
        )
        points.append(
            points[0 if rng.random() < 0.4 else rng.integers(len(points))] ^ flip_mask
        )
    return np.unique(np.array(points, np.uint64))


@given(st.text("abAZÉé \t\n\x0b\x1c\x85\xa0😀", max_size=40))
def test_simhash_matches_reference(text):
    assert simhash(text.encode()) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize("leaf_size", [1, 8, 64])
@pytest.mark.parametrize("distance", [0, 4, 9])
def test_search_never_prunes_points_within_distance(leaf_size, distance):
    points = clustered_points(1200, leaf_size)
    tree = build_tree(points, leaf_size)
    compared = np.zeros((len(points), len(points)), bool)
    for leaf, query_indices, _ in reach(tree, points, distance):
        compared[np.ix_(query_indices, leaf.members)] = True
    assert compared[np.bitwise_count(points[:, None] ^ points) <= distance].all()
    assert max(len(leaf.members) for leaf in get_leaves(tree)) <= leaf_size


def test_search_cost_is_sublinear():
    def measure_scan_fraction(n: int) -> float:
        points = np.unique(np.random.default_rng(n).integers(0, 2**64, n, np.uint64))
        visits = reach(build_tree(points, 128), points[:: n // 200], 4)
        return (
            sum(
                len(leaf.members) * len(query_indices)
                for leaf, query_indices, _ in visits
            )
            / 200
            / n
        )

    assert measure_scan_fraction(400_000) < min(0.1, measure_scan_fraction(25_000) / 3)


@pytest.mark.parametrize("shard_size", [40, None])
def test_pairs_are_exact_across_shards(spark, shard_size):
    points = clustered_points(1500, 0).view(np.int64)
    fingerprints = spark.createDataFrame(
        pa.table({"fingerprint": [*points.tolist(), int(points[0]), None]})
    )
    is_near = (np.bitwise_count((points[:, None] ^ points).view(np.uint64)) <= 4) & (
        points[:, None] < points
    )
    expected = sorted((points[a], points[b]) for a, b in zip(*np.nonzero(is_near)))
    assert (
        sorted(map(tuple, find_near_pairs(fingerprints, 4, shard_size).collect()))
        == expected
    )


def test_near_duplicates_are_grouped_transitively_across_shards(harsh_spark):
    rows = [row for row in edge_case_rows() if row[0] is not None]
    words = generate_text(9, 400).split()
    for step in range(120):
        words[step * 3] = f"edit{step}"
        rows += [
            (1000 - step, " ".join(words)),
            (2000 + step, generate_text(step % 50, 30).upper()),
        ]
    expected = reference_groups(rows)
    assert (
        len({row["fingerprint"] for row in expected})
        > len({row["component_id"] for row in expected}) + 50
    )
    docs = with_conflicting_columns(documents(harsh_spark, rows))
    assert_same_rows(collect_rows(find_near_duplicates(docs, shard_size=16)), expected)


def test_dedup_keeps_one_document_per_group_and_rows_with_null_id(spark):
    deduped_df = drop_near_duplicates(documents(spark, edge_case_rows()))
    assert Counter(row["doc_id"] for row in collect_rows(deduped_df)) == Counter(
        [1, 4, 5, 6, 7, None, -(2**62), 2**62]
    )


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_simhash_near_dedup_query_on_sample_data(spark, sample_dir):
    expected = reference_groups(
        [
            (row["doc_id"], row["text"])
            for row in read_table_rows(sample_dir, "documents")
        ]
    )
    assert_same_rows(
        collect_rows(queries.simhash_near_dedup(spark, sample_dir)), expected
    )
