"""Compress embeddings to one byte per subvector using product quantization with ball k-means.

Components are converted to fixed-point integers, so sums are independent of row order and codes are deterministic.
Each iteration is one shuffle-free pass over the vectors: tasks assign each subvector to its nearest centroid,
starting from its previous cluster, and compute partial sums per centroid. Only those sums are shuffled, and only
the codebooks are collected. Each iteration is materialized, so losing an executor does not recompute earlier ones.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.llm import balls
from ledgerflow.llm.texts import chunked_udf
from ledgerflow.operators.columns import struct_of
from ledgerflow.spec import quoted
from ledgerflow.storage import IterationMaterializer, Location

MAX_ENTRIES = 256
# Approximate number of components (8 bytes each) per batch, large enough to populate the ball clusters.
BLOCK_COMPONENTS = 2 << 20
_ASSIGNMENT_SCHEMA = "components binary, code binary, error long, totals array<long>"
# Sidecar file stored next to the codes. Parquet readers ignore it.
_CODEBOOKS_FILE = "_codebooks.json"


@dataclass(frozen=True)
class Codebooks:
    """Product quantization codebooks for vectors of dimension `n_components`.

    `entries[subvector, centroid]` is a fixed-point integer vector in units of 1 / `scale`.
    """

    entries: np.ndarray
    n_components: int
    scale: int

    @property
    def sha256(self) -> str:
        """Checksum of the centroids, used to avoid decoding stored codes with the wrong codebooks."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def decode(self, code: Column | str) -> Column:
        """Reconstruct the approximate vector for a code. Null codes decode to null."""
        n_parts = len(self.entries)

        def decode_batch(codes: pa.Array) -> pa.Array:
            indices = _unpack(codes.fill_null(bytes(n_parts)), np.uint8)
            vectors = self.entries[np.arange(n_parts), indices].reshape(len(codes), -1)[
                :, : self.n_components
            ]
            is_null = codes.is_null().to_numpy(zero_copy_only=False)
            # Add half a unit to correct the average bias from flooring.
            return pa.array(
                list((vectors + 0.5) / self.scale), pa.list_(pa.float64()), mask=is_null
            )

        return chunked_udf(decode_batch, "array<double>", 1 << 14)(code)


class CompressedVectors(NamedTuple):
    codes: DataFrame
    codebooks: Codebooks

    def write(self, folder: str) -> None:
        """Write the codes as Parquet to a new folder. The codebooks are written last, as a completion marker."""
        self.codes.write.parquet(folder)
        payload = {
            **vars(self.codebooks),
            "entries": self.codebooks.entries.ravel().tolist(),
        }
        text = json.dumps(
            {
                **payload,
                "shape": self.codebooks.entries.shape,
                "sha256": self.codebooks.sha256,
            }
        )
        (Location(self.codes.sparkSession, folder) / _CODEBOOKS_FILE).create_text(text)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> CompressedVectors:
        """Load the output of `write`, to decode it or `encode` new vectors. Raises on a checksum mismatch."""
        file = Location(spark, folder) / _CODEBOOKS_FILE
        if not file.exists():
            raise FileNotFoundError(f"{folder} holds no finished codes")
        payload = json.loads(file.read_text())
        entries = np.array(payload["entries"], np.int64).reshape(payload["shape"])
        codebooks = Codebooks(entries, payload["n_components"], payload["scale"])
        if codebooks.sha256 != payload["sha256"]:
            raise ValueError(f"the codebooks in {folder} are damaged")
        return cls(spark.read.parquet(folder), codebooks)


def compress(
    vectors: DataFrame,
    n_parts: int = 4,
    n_entries: int = MAX_ENTRIES,
    n_rounds: int = 4,
    scale: int = 1024,
    column: str = "embedding",
    keep: Sequence[str] = (),
) -> CompressedVectors:
    """Train codebooks on all vectors and encode each as a row of `vec_id`, the `keep` columns, `code` and `error`.

    Each component x becomes floor(`scale` * x), and each vector is split into `n_parts` subvectors, zero-padded
    if needed. Centroids are initialized from the first `n_entries` vectors (or all, if there are fewer), ordered
    by id with nulls last and then by vector. Each iteration assigns subvectors to their nearest centroid, breaking
    ties by lowest index, and updates each non-empty cluster's centroid to its floored mean. `code` holds one byte
    per subvector, the index of its nearest final centroid, and `error` is the sum of the squared distances.

    Vectors are dropped if they are null or empty, contain a null or non-finite component, or do not have the
    most common dimension (the smallest, in case of a tie). Duplicate rows are kept in both training and output.
    Empty input yields no codes and empty codebooks. Raises ValueError if the squared distances could overflow.
    """
    if not 0 < n_entries <= MAX_ENTRIES or min(n_parts, scale) < 1 or n_rounds < 0:
        raise ValueError(
            f"1 to {MAX_ENTRIES} entries, and a positive number of parts and scale are needed"
        )
    rows, n_components, max_abs = _select_valid_vectors(vectors, column, keep, scale)
    # Every task sends its own top-k rows, so cap the number of partitions at the number of cores.
    candidates = rows.coalesce(
        rows.sparkSession.sparkContext.defaultParallelism
    ).select("row.vec_id", "vector")
    seeds = (
        candidates.orderBy(F.asc_nulls_last("vec_id"), "vector")
        .limit(n_entries)
        .collect()
    )
    seed_vectors = _to_fixed_point(
        np.array([seed.vector for seed in seeds]).reshape(len(seeds), n_components),
        scale,
    )
    codebooks = Codebooks(_split_subvectors(seed_vectors, n_parts), n_components, scale)

    materializer = IterationMaterializer()
    for _ in range(n_rounds if seeds else 0):
        assigned = materializer.store(_assign_codes(rows, codebooks, max_abs))
        codebooks = _update_codebooks(codebooks, assigned)
        rows = assigned.filter("code IS NOT NULL").drop("error", "totals")
    return CompressedVectors(
        materializer.store(_select_codes(_assign_codes(rows, codebooks, max_abs))),
        codebooks,
    )


def encode(
    vectors: DataFrame,
    codebooks: Codebooks,
    column: str = "embedding",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Encode vectors with existing codebooks, in the format of `compress`. Drops vectors of another dimension."""
    matching = vectors.filter(F.size(quoted(column)) == codebooks.n_components)
    rows, _, max_abs = _select_valid_vectors(matching, column, keep, codebooks.scale)
    return _select_codes(_assign_codes(rows, codebooks, max_abs))


def _select_valid_vectors(
    vectors: DataFrame, column: str, keep: Sequence[str], scale: int
) -> tuple[DataFrame, int, int]:
    """Return the valid vectors (`row`, `vector`), their dimension, and a bound on their absolute fixed-point values."""
    passthrough_cols = [
        name
        for name in dict.fromkeys(["vec_id", *keep])
        if name not in ("code", "error")
    ]
    rows = vectors.select(
        struct_of(passthrough_cols).alias("row"), F.col(quoted(column)).alias("vector")
    )
    # Spark orders NaN above all numbers and the max of an empty array is null, so the filter drops both.
    magnitude = F.greatest(F.array_max("vector"), -F.array_min("vector")).cast("double")
    rows = rows.filter((magnitude < math.inf) & ~F.exists("vector", F.isnull))
    length_stats = rows.groupBy(F.size("vector").alias("length")).agg(
        F.count("*").alias("n"), F.max(magnitude)
    )
    length, _, magnitude = length_stats.orderBy(F.desc("n"), "length").first() or (
        0,
        0,
        0,
    )
    max_abs = math.ceil(magnitude) * scale
    if balls.max_intermediate_value(max_abs, length) >= 1 << 63:
        raise ValueError(
            f"components up to {magnitude} overflow 64-bit distances at scale {scale}"
        )
    return rows.filter(F.size("vector") == length), length, max_abs


def _assign_codes(rows: DataFrame, codebooks: Codebooks, max_abs: int) -> DataFrame:
    """Return each row with its packed `components`, new `code` and `error`, plus a `totals`-only row per partition.

    `rows` must have either a `vector`, or the `components` and `code` from the previous iteration. `totals` is a
    flattened array holding the component sums, followed by the count, for each subvector and centroid.
    """
    n_parts, n_entries, subvector_dim = codebooks.entries.shape
    packed_dtype = np.min_scalar_type(-max_abs - 1)

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((n_parts, n_entries, subvector_dim + 1), np.int64)
        output_batch = None
        for batch in _rebatch(
            batches, BLOCK_COMPONENTS // max(codebooks.n_components, 1)
        ):
            if "vector" in batch.schema.names:
                floats = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
                components = _to_fixed_point(floats, codebooks.scale)
                prev_codes = [None] * n_parts
            else:
                components = _unpack(batch["components"], packed_dtype)
                prev_codes = _unpack(batch["code"], np.uint8).T
            subvectors = _split_subvectors(components, n_parts)
            assignments = list(
                map(balls.assign, subvectors, codebooks.entries, prev_codes)
            )
            for sums, points, assignment in zip(totals, subvectors, assignments):
                np.add.at(
                    sums,
                    assignment.nearest,
                    np.pad(points, [(0, 0), (0, 1)], constant_values=1),
                )
            columns = {
                "row": batch["row"],
                "components": _pack(components.astype(packed_dtype)),
                "code": _pack(
                    np.stack([a.nearest for a in assignments], axis=1).astype(np.uint8)
                ),
                "error": sum(a.distances for a in assignments),
                "totals": pa.nulls(len(batch), pa.list_(pa.int64())),
            }
            yield (output_batch := pa.record_batch(columns))
        if output_batch is not None:
            yield pa.RecordBatch.from_pylist(
                [{"totals": totals.ravel()}], output_batch.schema
            )

    return rows.mapInArrow(
        assign_partition,
        StructType(
            [rows.schema["row"], *StructType.fromDDL(_ASSIGNMENT_SCHEMA)]
        ).toNullable(),
    )


def _update_codebooks(codebooks: Codebooks, assigned: DataFrame) -> Codebooks:
    n_parts, n_entries, subvector_dim = codebooks.entries.shape
    sparse_totals = (
        assigned.select(F.posexplode("totals"))
        .filter("col != 0")
        .groupBy("pos")
        .agg(F.sum("col"))
        .toArrow()
    )
    totals = np.zeros((n_parts, n_entries, subvector_dim + 1), np.int64)
    totals.flat[sparse_totals[0].to_numpy()] = sparse_totals[1].to_numpy()
    sums, counts = totals[..., :-1], totals[..., -1:]
    return replace(
        codebooks,
        entries=np.where(counts > 0, sums // np.maximum(counts, 1), codebooks.entries),
    )


def _select_codes(assigned: DataFrame) -> DataFrame:
    return assigned.filter("code IS NOT NULL").select("row.*", "code", "error")


def _to_fixed_point(floats: np.ndarray, scale: int) -> np.ndarray:
    return np.floor(floats.astype(np.float64) * scale).astype(np.int64)


def _split_subvectors(components: np.ndarray, n_parts: int) -> np.ndarray:
    """Zero-pad and split vectors into an array of shape (n_parts, n_vectors, subvector_dim)."""
    padded = np.pad(
        components.astype(np.int64), [(0, 0), (0, -components.shape[1] % n_parts)]
    )
    return np.stack(np.split(padded, n_parts, axis=1))


def _rebatch(
    batches: Iterable[pa.RecordBatch], n_rows: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= n_rows:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _pack(matrix: np.ndarray) -> pa.Array:
    """Pack each matrix row into one binary value."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    ).cast(pa.binary())


def _unpack(rows: pa.Array, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(rows.to_numpy(zero_copy_only=False)), dtype).reshape(
        len(rows), -1
    )
