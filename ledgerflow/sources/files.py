"""Executor-side helpers for processing whole files in shared storage."""

from __future__ import annotations

import hashlib
import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 20
MANIFEST_SCHEMA = pa.schema(
    [
        ("uri", pa.string()),
        ("n_bytes", pa.int64()),
        ("sha256", pa.string()),
        ("error", pa.string()),
    ]
)

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop-style URI."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return arrow_fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


def open_input(uri: str) -> pa.NativeFile:
    filesystem, path = resolve(uri)
    return filesystem.open_input_file(path)


def open_output(uri: str) -> pa.NativeFile:
    filesystem, path = resolve(uri)
    filesystem.create_dir(posixpath.dirname(path))
    return filesystem.open_output_stream(path, compression=None)


def read_chunks(uri: str) -> Iterator[bytes]:
    with open_input(uri) as stream:
        while chunk := stream.read(CHUNK_BYTES):
            yield chunk


def fingerprint(uri: str) -> dict:
    """Return the URI, size and SHA-256 checksum of a stored file."""
    digest, n_bytes = hashlib.sha256(), 0
    for chunk in read_chunks(uri):
        digest.update(chunk)
        n_bytes += len(chunk)
    return {"uri": uri, "n_bytes": n_bytes, "sha256": digest.hexdigest()}


def store_verified(uri: str, chunks: Iterable[bytes]) -> dict:
    """Write a staging file, verify its checksum and move it to `uri`; return the stored file's `fingerprint`.

    Readers never see a partial file, and an interrupted or corrupted write never overwrites an existing one.
    """
    staging_uri = f"{posixpath.dirname(uri)}/.{uuid.uuid4().hex}.draft"
    source_digest = hashlib.sha256()
    filesystem, staging_path = resolve(staging_uri)
    stream = open_output(staging_uri)
    try:
        with stream:
            for chunk in chunks:
                stream.write(chunk)
                source_digest.update(chunk)
        stored_fingerprint = fingerprint(staging_uri)
        if stored_fingerprint["sha256"] != source_digest.hexdigest():
            raise OSError(f"{uri} was damaged while it was stored")
    except Exception:
        filesystem.delete_file(staging_path)
        raise
    filesystem.move(staging_path, resolve(uri)[1])
    return {**stored_fingerprint, "uri": uri}


def map_files(
    files: DataFrame,
    work: Callable[..., dict],
    input_columns: Sequence[str],
    output_schema: pa.Schema,
) -> DataFrame:
    """Call `work` with the `input_columns` of each file and replace those columns with its result."""
    passthrough_fields = [
        column
        for column in files.schema
        if column.name not in (*input_columns, *output_schema.names)
    ]
    passthrough_names = [column.name for column in passthrough_fields]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arguments = zip(*(batch.column(name) for name in input_columns))
            results = [
                work(*(value.as_py() for value in values)) for values in arguments
            ]
            result_batch = pa.RecordBatch.from_pylist(results, schema=output_schema)
            columns = [
                *(batch.column(name) for name in passthrough_names),
                *result_batch.columns,
            ]
            yield pa.RecordBatch.from_arrays(
                columns, [*passthrough_names, *output_schema.names]
            )

    return files.mapInArrow(
        process_partition,
        StructType([*passthrough_fields, *from_arrow_schema(output_schema)]),
    )
