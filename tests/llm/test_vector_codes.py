"""Tests for product quantization against brute-force k-means that compares every subvector with every centroid."""

import hashlib
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerflow.llm import balls, queries, vector_codes
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, collect_rows, read_table_rows

EMBEDDINGS = pa.schema(
    {"vec_id": "int64", "embedding": pa.list_(pa.float32()), "label": "int32"}
)


def embedding_table(rows):
    return pa.Table.from_pylist(
        [dict(zip(EMBEDDINGS.names, row)) for row in rows], EMBEDDINGS
    )


def pairwise_squared_distances(points, centroids):
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def reference_codes(rows):
    rows = [
        row
        for row in rows
        if all(x is not None and math.isfinite(x) for x in row["embedding"] or [None])
    ]
    rows.sort(key=lambda row: row["vec_id"])
    vectors = np.array(
        [[math.floor(1024 * x) for x in row["embedding"]] for row in rows]
    )
    codes, errors, components = [], 0, []
    for subvectors in np.split(vectors, 4, axis=1):
        centroids = subvectors[:256].copy()
        for _ in range(4):
            nearest = pairwise_squared_distances(subvectors, centroids).argmin(axis=1)
            for cluster in set(nearest):
                centroids[cluster] = (
                    subvectors[nearest == cluster].sum(axis=0)
                    // (nearest == cluster).sum()
                )
        codes.append(
            pairwise_squared_distances(subvectors, centroids).argmin(axis=1).tolist()
        )
        errors += pairwise_squared_distances(subvectors, centroids).min(axis=1)
        components += centroids.ravel().tolist()
    error_by_label = Counter()
    digest = hashlib.sha256(",".join(map(str, components)).encode()).hexdigest()
    for row, error in zip(rows, errors.tolist()):
        error_by_label[row["label"]] += error
    for row, code, error in zip(rows, zip(*codes), errors.tolist()):
        metadata = {
            "error": error,
            "label_error": error_by_label[row["label"]],
            "codebooks_sha256": digest,
        }
        yield {"vec_id": row["vec_id"], "code": bytes(code).hex(), **metadata}


@pytest.mark.parametrize("spread", [2, 1000, 2**27])
@pytest.mark.parametrize("band", [1, balls.RING_BAND])
def test_assigns_lowest_index_nearest_centroid_for_any_previous_assignment(
    monkeypatch, spread, band
):
    monkeypatch.setattr(balls, "RING_BAND", band)
    rng = np.random.default_rng(spread)
    points = rng.integers(-spread, spread, (5000, 3))
    centroids = rng.integers(-spread, spread, (90, 3))
    distances = pairwise_squared_distances(points, centroids)
    highest_index_nearest = 89 - distances[:, ::-1].argmin(axis=1)
    for previous in (None, rng.integers(0, 90, 5000), highest_index_nearest):
        assignment = balls.assign(points, centroids, previous)
        assert np.array_equal(assignment.nearest, distances.argmin(axis=1))
        assert np.array_equal(assignment.distances, distances.min(axis=1))


def test_skips_stable_points_and_compares_ring_points_only_with_neighbour_centroids(
    monkeypatch,
):
    monkeypatch.setattr(balls, "RING_BAND", 1)
    centroids = np.array([[10], [0], [-30], [1000]])
    assignment = balls.assign(
        np.array([[4], [-4], [5], [-16]]), centroids, np.ones(4, int)
    )
    assert (
        assignment.nearest.tolist() == [1, 1, 0, 2]
        and assignment.n_compared == 0 + 0 + 2 + 3
    )


@pytest.mark.parametrize("data", ["sample", "made_up", "few"])
def test_codes_match_brute_force_k_means(
    request, harsh_spark, tmp_path, monkeypatch, data
):
    data_dir = (
        request.getfixturevalue("sample_dir") if data == "sample" else str(tmp_path)
    )
    if data != "sample":
        rng = np.random.default_rng(0)
        n = 5 if data == "few" else 1500
        vectors = (rng.integers(-40, 40, (n, 8)) / 2048).tolist() + [[0.5] * 8] * (
            n // 2
        )
        vectors += [
            None,
            *(
                [invalid_value] + [0.0] * 7
                for invalid_value in (None, math.nan, math.inf, -math.inf)
            ),
        ]
        ids = (rng.permutation(len(vectors)) - 50).tolist()
        rows = [
            (vec_id, vector, [1, 2, None][vec_id % 3])
            for vec_id, vector in zip(ids, vectors)
        ]
        (tmp_path / "embeddings.parquet").mkdir()
        for part in range(3):
            pq.write_table(
                embedding_table(rows[part::3]),
                tmp_path / "embeddings.parquet" / f"{part}.parquet",
            )
    expected = reference_codes(read_table_rows(data_dir, "embeddings"))
    assert_same_rows(
        collect_rows(queries.vector_code_compression(harsh_spark, data_dir)), expected
    )


def test_output_is_independent_of_partitioning_and_block_size(spark, monkeypatch):
    table = embedding_table(
        enumerate(np.random.default_rng(1).normal(0, 90, (600, 6)).tolist())
    )
    baseline = vector_codes.compress(
        spark.createDataFrame(table).coalesce(1), n_parts=2, n_entries=9
    )
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    monkeypatch.setattr(vector_codes, "BLOCK_COMPONENTS", 300)
    partitioned = vector_codes.compress(
        session.createDataFrame(table).repartition(4), n_parts=2, n_entries=9
    )
    assert partitioned.codebooks.sha256 == baseline.codebooks.sha256
    assert_same_rows(collect_rows(partitioned.codes), collect_rows(baseline.codes))
    assert_same_rows(
        collect_rows(
            vector_codes.encode(spark.createDataFrame(table), baseline.codebooks)
        ),
        collect_rows(baseline.codes),
    )


def test_compress_and_decode_edge_case_rows(spark):
    rows = [
        (1, [0.5, -2, 3]),
        (1, [0.5, -2, 3]),
        (None, [7, 0, -0.25]),
        (2, []),
        (3, [1, 2]),
        (4, None),
    ]
    vectors = with_conflicting_columns(
        spark.createDataFrame(embedding_table(rows))
    ).selectExpr("*", "0 AS code")
    codes, codebooks = vector_codes.compress(
        vectors, n_parts=2, n_rounds=1, keep=["row", "a.b`c", "code"]
    )
    assert codes.columns == ["vec_id", "row", "a.b`c", "code", "error"]
    decoded = (
        codes.select("vec_id", "code", "error", codebooks.decode("code"))
        .orderBy("code")
        .collect()
    )
    assert [row[:3] for row in decoded] == [
        (1, b"\0\0", 0),
        (1, b"\0\0", 0),
        (None, b"\2\2", 0),
    ]
    assert np.allclose(
        [row[3] for row in decoded], [row[1] for row in rows[:3]], atol=1 / 1024
    )
    assert spark.sql("SELECT CAST(NULL AS BINARY) AS code").select(
        codebooks.decode("code")
    ).first() == (None,)


def test_empty_input_returns_no_codes_and_overflow_raises(spark):
    codes, codebooks = vector_codes.compress(spark.createDataFrame(embedding_table([])))
    assert codes.collect() == [] and codebooks.entries.size == 0
    with pytest.raises(ValueError, match="overflow"):
        vector_codes.compress(spark.createDataFrame(embedding_table([(1, [1e30] * 4)])))


@pytest.mark.parametrize("n_vectors", [0, 30])
def test_stored_codes_round_trip_and_codebook_checksum_is_verified(
    spark, tmp_path, n_vectors
):
    vectors = spark.createDataFrame(
        embedding_table((n, [n % 7, -n, 0.5]) for n in range(n_vectors))
    )
    compressed = vector_codes.compress(vectors, n_parts=2, n_entries=4, n_rounds=1)
    codes_dir = tmp_path / "codes"
    with pytest.raises(FileNotFoundError):
        vector_codes.CompressedVectors.read(spark, str(codes_dir))
    compressed.write(str(codes_dir))
    codes, codebooks = vector_codes.CompressedVectors.read(
        spark.newSession(), str(codes_dir)
    )
    assert_same_rows(collect_rows(codes), collect_rows(compressed.codes))
    assert_same_rows(
        collect_rows(vector_codes.encode(vectors, codebooks)), collect_rows(codes)
    )

    # Deliberately corrupt the codebook checksum.
    (tmp_path / "_codebooks.json").write_text(
        (codes_dir / "_codebooks.json").read_text().replace(codebooks.sha256, "0")
    )
    with pytest.raises(ValueError, match="damaged"):
        vector_codes.CompressedVectors.read(spark, str(tmp_path))
