"""Unsupervised topic clustering using spherical k-means over token sketches.

A sketch is a normalised 64-byte vector: the square roots of a text's token counts, reduced by signed feature
hashing (Weinberger et al., "Feature Hashing for Large Scale Multitask Learning", 2009). The per-language mean
is subtracted, as the topics would otherwise just reproduce the languages. The fit uses every document. Tasks
emit only integer partial sums, so the topics don't depend on the partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.columns import get_unique_column_name
from ledgerflow.operators.joins import lookup_join
from ledgerflow.spec import quoted
from ledgerflow.storage import materialize

WIDTH = 64
# The L2 norm of a sketch, chosen so that each component fits in a signed byte.
SCALE = 127
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sketch_tokens(ids: pa.ListArray) -> pa.Array:
    """Return the sketch of each list of token ids, or null for an empty list."""
    row_indices = pc.list_parent_indices(ids).to_numpy().astype(np.int64)
    pairs, counts = np.unique(
        row_indices << 32 | ids.flatten().to_numpy(), return_counts=True
    )
    hashes = (pairs & 0xFFFFFFFF).astype(np.uint64) * _HASH_MULTIPLIER
    hashes = (
        (hashes ^ hashes >> np.uint64(29)) * _HASH_MULTIPLIER >> np.uint64(32)
    ).astype(np.int64)
    buckets = (pairs >> 32) * WIDTH + (hashes >> 1) % WIDTH
    signs = 2 * (hashes & 1) - 1
    sums = np.bincount(buckets, signs * np.sqrt(counts), len(ids) * WIDTH)
    return _pack(sums.reshape(-1, WIDTH), pc.greater(pc.list_value_length(ids), 0))


def learn_topics(
    rows: DataFrame, n_topics: int, group_by: str = "lang", tolerance: float = 1e-3
) -> DataFrame:
    """Replace each row's `sketch` with a `topic` in [0, `n_topics`).

    Materialize `rows` first, as it is scanned more than once. Sketches are mean-centred per value of the
    `group_by` column, so topics capture variation within each group; null forms its own group. The fit
    converges when an iteration improves the mean cosine similarity to the centroids by at most `tolerance`.
    Ties go to the lower topic id, duplicate rows each count, and a null sketch gets a null topic.
    """
    if n_topics < 1 or tolerance < 0:
        raise ValueError("n_topics must be positive and tolerance not negative")
    group_col = get_unique_column_name(rows, "_group")
    mean_col = get_unique_column_name(rows, "_mean")
    rows = rows.withColumn(group_col, F.xxhash64(quoted(group_by)))
    means = _compute_means_by_key(
        rows.select(F.col(group_col).alias("key"), "sketch"),
        lambda batch, _: batch["key"].to_numpy(),
    )
    joined_df = lookup_join(
        rows,
        means.select(F.col("key").alias(group_col), F.col("mean").alias(mean_col)),
        [group_col],
        "left",
    )
    centred_df = joined_df.withColumn(
        "sketch", F.arrow_udf(_centre_sketches, "binary")("sketch", mean_col)
    ).drop(group_col, mean_col)
    centroids = _fit_centroids(
        materialize(centred_df.select("sketch")), n_topics, tolerance
    )

    def assign_topics(sketches: pa.Array) -> pa.Array:
        return pc.if_else(
            sketches.is_valid(),
            pa.array(_find_nearest_centroids(_unpack(sketches), centroids), pa.int32()),
            None,
        )

    return centred_df.withColumn(
        "topic", F.arrow_udf(assign_topics, "int")("sketch")
    ).drop("sketch")


def _fit_centroids(sketches: DataFrame, n_topics: int, tolerance: float) -> np.ndarray:
    """Run Lloyd's algorithm, seeded with the minimum-hash sketch from each of `n_topics` hash buckets."""
    sketch_hash = F.xxhash64("sketch")
    seeds = (
        sketches.dropna()
        .groupBy(F.pmod(sketch_hash, F.lit(n_topics)))
        .agg(F.min_by("sketch", sketch_hash))
        .collect()
    )
    if not seeds:
        return np.zeros((1, WIDTH))
    centroids = _l2_normalise(
        _unpack(pa.array([bytes(seed) for _, seed in sorted(seeds)]))
    )
    cohesion = 0.0
    while True:
        cluster_stats = _compute_means_by_key(
            sketches, lambda _, vectors: _find_nearest_centroids(vectors, centroids)
        ).collect()
        topics, sizes, means = map(np.array, zip(*sorted(cluster_stats)))
        centroids[topics] = _l2_normalise(means)
        previous_cohesion = cohesion
        cohesion = np.average(np.linalg.norm(means, axis=1), weights=sizes) / SCALE
        if cohesion - previous_cohesion <= tolerance:
            return centroids


def _compute_means_by_key(
    rows: DataFrame, key_func: Callable[[pa.RecordBatch, np.ndarray], np.ndarray]
) -> DataFrame:
    """Return the sketch count `n` and `mean` per `key`. `key_func` derives the keys from a batch and its vectors."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _unpack(batch["sketch"])
            keys = key_func(batch, vectors).astype(np.int64)
            order = np.argsort(keys)
            unique_keys, starts, counts = np.unique(
                keys[order], return_index=True, return_counts=True
            )
            totals = np.add.reduceat(vectors[order], starts, dtype=np.int64)
            yield pa.record_batch(
                {"key": unique_keys, "n": counts, "total": list(totals)}
            )

    partial_sums_df = rows.filter("sketch IS NOT NULL").mapInArrow(
        compute_partial_sums, "key long, n long, total array<long>"
    )
    components_sql = ", ".join(
        f"float(sum(total[{dim}]) / sum(n))" for dim in range(WIDTH)
    )
    return partial_sums_df.groupBy("key").agg(
        F.sum("n").alias("n"), F.expr(f"array({components_sql}) AS mean")
    )


def _centre_sketches(sketches: pa.Array, means: pa.Array) -> pa.Array:
    vectors = _unpack(sketches).astype(np.float64)
    vectors[means.is_valid().to_numpy(zero_copy_only=False)] -= (
        means.flatten().to_numpy().reshape(-1, WIDTH)
    )
    return _pack(vectors, sketches.is_valid())


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.einsum("rw,cw->rc", vectors.astype(np.float64), centroids).argmax(axis=1)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _pack(vectors: np.ndarray, is_valid: pa.Array) -> pa.Array:
    buffer = pa.py_buffer(
        np.rint(SCALE * _l2_normalise(vectors)).astype(np.int8).tobytes()
    )
    packed = pa.Array.from_buffers(pa.binary(WIDTH), len(vectors), [None, buffer])
    return pc.if_else(is_valid, packed.cast(pa.binary()), None)


def _unpack(sketches: pa.Array) -> np.ndarray:
    """Decode sketches into a matrix with one row per sketch. Nulls become zero vectors."""
    return np.frombuffer(
        b"".join(sketches.fill_null(bytes(WIDTH)).to_numpy(False)), np.int8
    ).reshape(-1, WIDTH)
