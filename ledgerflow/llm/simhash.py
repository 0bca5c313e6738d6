"""Near-duplicate detection using SimHash and an exact search over vantage-point trees.

Identical fingerprints are deduplicated first. The top levels of the tree are built from a sample, and
their leaves define the shards. Each fingerprint belongs to one shard and also queries the shards that its
search radius overlaps. Each task builds the subtree for its shard and streams the queries through it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerflow.llm.texts import chunked_udf, filter_documents, iter_rows, coalesce_text
from ledgerflow.llm.vantage_tree import Leaf, Split, build_tree, get_leaves, reach
from ledgerflow.operators.graphs import connected_components
from ledgerflow.operators.joins import lookup_join
from ledgerflow.operators.union_find import find_roots, union_sets
from ledgerflow.storage import materialize, materialize_with_metrics

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
LEAF_SIZE = 128
# Shard size scales with the square root of the corpus size within these limits: small shards give more
# tasks, large ones fewer cross-shard queries. The largest shard takes 32 MB in a task.
SHARD_SIZES = (1 << 13, 1 << 22)
SAMPLES_PER_SHARD = 32
QUERY_BLOCK = 1 << 17
COMPARISON_BATCH_SIZE = 1 << 20


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased. A text with fewer than `shingle_words` words forms a single shingle,
    and a text with no words returns 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    def hash_chunk(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(value, shingle_words) for value in texts.to_pylist()], pa.int64()
        )

    return chunked_udf(hash_chunk, "long", 1 << 20)(text.cast("binary"))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int | None = None,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (hex), `component_id` and `kept` for each row of `docs`.

    Fingerprints are connected if they differ in at most `max_distance` bits. `component_id` is the
    smallest id in the connected component, and that document is kept. Null texts and texts with no words
    have fingerprint 0 and are matched like any other. Duplicate rows get the same result. Rows with a
    null id are kept and excluded from matching.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprints_df = materialize(
        docs.select("doc_id", fingerprint(coalesce_text(), shingle_words).alias("node"))
    )
    nodes_df, metrics = materialize_with_metrics(
        fingerprints_df.filter("doc_id IS NOT NULL")
        .groupBy("node")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("n")),
        n=F.count("*"),
    )
    edges_df = _search_pairs(
        nodes_df.select("node"), metrics["n"], max_distance, shard_size, spanning=True
    )
    duplicates_df = lookup_join(
        nodes_df, connected_components(edges_df), ["node"], "left"
    ).filter("n > 1 OR component IS NOT NULL")
    duplicates_df = materialize(
        duplicates_df.select(
            "node", "first", F.coalesce("component", "node").alias("component")
        )
    )
    min_ids_df = duplicates_df.groupBy("component").agg(
        F.min("first").alias("smallest")
    )
    labels_df = lookup_join(duplicates_df, min_ids_df, ["component"]).select(
        "node", "smallest"
    )

    component_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("smallest", "doc_id"))
    return lookup_join(fingerprints_df, labels_df, ["node"], "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate `docs`, keeping one document from each group of near duplicates."""
    return filter_documents(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )


def find_near_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int | None = None,
) -> DataFrame:
    """Return the unique pairs `a` < `b` of values in the long column `fingerprint` within `max_distance` bits."""
    nodes_df = (
        fingerprints.select(F.col("fingerprint").alias("node")).dropna().distinct()
    )
    nodes_df, metrics = materialize_with_metrics(nodes_df, n=F.count("*"))
    pairs_df = _search_pairs(
        nodes_df, metrics["n"], max_distance, shard_size, spanning=False
    )
    return pairs_df.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )


def _search_pairs(
    nodes_df: DataFrame,
    n_nodes: int,
    max_distance: int,
    shard_size: int | None,
    spanning: bool,
) -> DataFrame:
    """Return all node pairs `a`, `b` within `max_distance`, or with `spanning` only enough to preserve connectivity."""
    if not 0 <= max_distance <= 64:
        raise ValueError("max_distance must be between 0 and 64")
    shard_size = shard_size or int(np.clip(64 * math.isqrt(n_nodes), *SHARD_SIZES))
    shard_tree = _build_shard_tree(nodes_df, n_nodes, shard_size)
    free_bits = [leaf.free for leaf in get_leaves(shard_tree)]

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points = _concat_points([batch.column(0).to_numpy() for batch in batches])
        for start in range(0, len(points), QUERY_BLOCK):
            yield from _route_to_shards(
                shard_tree, points[start : start + QUERY_BLOCK], max_distance
            )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, shard_rows in groupby(
            iter_rows(batches), lambda row: row["shard"]
        ):
            for a, b in _search_shard(
                shard_rows, free_bits[shard_id], max_distance, spanning
            ):
                yield pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})

    routed_df = nodes_df.mapInArrow(
        route_partition, "shard int, visits boolean, points binary, spent binary"
    )
    partitioned_df = routed_df.repartitionById(
        len(free_bits), "shard"
    ).sortWithinPartitions("shard", "visits")
    return partitioned_df.mapInArrow(search_partition, "a long, b long")


def _build_shard_tree(
    nodes_df: DataFrame, n_nodes: int, shard_size: int
) -> Leaf | Split:
    """Build the top levels of the tree from a sample, which affects shard balance but never which pairs are found."""
    samples_per_shard = min(SAMPLES_PER_SHARD, shard_size)
    sample = np.empty(0, np.uint64)
    if n_nodes > shard_size:
        sample_df = nodes_df.filter(
            F.pmod(F.xxhash64("node"), F.lit(shard_size)) < samples_per_shard
        )
        sample = np.sort(_concat_points([sample_df.toArrow().column(0).to_numpy()]))
    return build_tree(
        sample,
        samples_per_shard,
        levels_below=max(0, math.log2(shard_size / LEAF_SIZE)),
    )


def _route_to_shards(
    shard_tree: Leaf | Split, points: np.ndarray, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield a batch per shard holding its own points and its cross-shard queries with their distance lower bounds."""
    shard_ids = np.empty(len(points), np.int64)
    for leaf, indices, _ in reach(shard_tree, points, 0):
        shard_ids[indices] = leaf.number
    for leaf, indices, lower_bounds in reach(shard_tree, points, max_distance):
        own_shard = shard_ids[indices]
        # For each pair of shards, only one needs to query the other. Choose it by parity to balance the load.
        is_cross_shard = (own_shard != leaf.number) & (
            (own_shard < leaf.number) == ((own_shard + leaf.number) % 2 == 0)
        )
        yield pa.record_batch(
            {
                "shard": pa.array([leaf.number] * 2, pa.int32()),
                "visits": [False, True],
                "points": [
                    points[indices[mask]].tobytes()
                    for mask in (own_shard == leaf.number, is_cross_shard)
                ],
                "spent": [b"", lower_bounds[is_cross_shard].tobytes()],
            }
        )


def _search_shard(
    rows: Iterator[dict], free_bits: int, max_distance: int, spanning: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the matching pairs for one shard. Its own points must precede the cross-shard queries in `rows`."""
    for is_cross_shard, group in groupby(rows, lambda row: row["visits"]):
        if not is_cross_shard:
            members = np.sort(
                _concat_points(
                    [np.frombuffer(row["points"], np.uint64) for row in group]
                )
            )
            tree = build_tree(members, LEAF_SIZE, free_bits)
            parents = np.arange(len(members))
            for query_idx, match_idx in _iter_matches(
                tree, members, members, None, max_distance
            ):
                query_idx, match_idx = (
                    query_idx[query_idx < match_idx],
                    match_idx[query_idx < match_idx],
                )
                if spanning:
                    union_sets(parents, query_idx, match_idx)
                else:
                    yield members[query_idx], members[match_idx]
            parents = find_roots(parents, np.arange(len(members)))
            is_non_root = parents != np.arange(len(members))
            yield members[is_non_root], members[parents[is_non_root]]
            continue
        for queries, lower_bounds in _iter_query_blocks(group):
            edges = np.empty(0, np.int64)
            for query_idx, match_idx in _iter_matches(
                tree, members, queries, lower_bounds, max_distance
            ):
                # A cross-shard query needs only one edge per local component, however many of its members match.
                edges = np.union1d(edges, query_idx * len(members) + parents[match_idx])
                if len(edges) > COMPARISON_BATCH_SIZE:
                    yield queries[edges // len(members)], members[edges % len(members)]
                    edges = edges[:0]
            yield queries[edges // len(members)], members[edges % len(members)]


def _iter_query_blocks(rows: Iterator[dict]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    points, lower_bounds = bytearray(), bytearray()
    for row in rows:
        points += row["points"]
        lower_bounds += row["spent"]
        if len(lower_bounds) >= QUERY_BLOCK:
            yield np.frombuffer(points, np.uint64), np.frombuffer(lower_bounds, np.int8)
            points, lower_bounds = bytearray(), bytearray()
    yield np.frombuffer(points, np.uint64), np.frombuffer(lower_bounds, np.int8)


def _iter_matches(
    tree: Leaf | Split,
    members: np.ndarray,
    queries: np.ndarray,
    lower_bounds: np.ndarray | None,
    max_distance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the query and member indices of pairs within `max_distance`, in batches of bounded size."""
    batch_size = COMPARISON_BATCH_SIZE // LEAF_SIZE
    for leaf, indices, _ in reach(tree, queries, max_distance, lower_bounds):
        for start in range(0, len(indices), batch_size):
            query_idx = indices[start : start + batch_size]
            hits = np.flatnonzero(
                np.bitwise_count(queries[query_idx, None] ^ members[leaf.members])
                <= max_distance
            )
            if len(hits):
                yield query_idx[hits // len(leaf.members)], leaf.members[
                    hits % len(leaf.members)
                ]


def _concat_points(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate(
        [np.empty(0, np.uint64), *(part.view(np.uint64) for part in parts)]
    )
