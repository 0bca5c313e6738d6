"""Parallel, resumable downloads of large files using HTTP range requests.

Each completed range is written as a part file, followed by a checksum file. The checksum files track progress:
a part that matches its checksum is not downloaded again, regardless of how the previous run ended. Part names
are derived from the URL and the remote file version, so parts of different versions are never mixed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO, NamedTuple
from urllib.request import Request

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.sources.files import (
    CHUNK_BYTES,
    MANIFEST_SCHEMA,
    fingerprint,
    map_files,
    read_chunks,
    resolve,
    store_verified,
)
from ledgerflow.sources.http import NETWORK_ERRORS, USER_AGENT, Opener
from ledgerflow.storage import materialize, materialize_with_metrics

PART_BYTES = 64 << 20
PARTS_FOLDER = "_parts"
_OPEN_RESULT_SCHEMA = pa.schema(
    [*MANIFEST_SCHEMA, ("version", pa.string()), ("remote_bytes", pa.int64())]
)
_FETCH_RESULT_SCHEMA = pa.schema({"is_new": pa.bool_(), "error": pa.string()})


class DownloadError(Exception):
    """A server or network failure, as opposed to a failure of the destination storage."""


class Part(NamedTuple):
    """The byte range [`start`, `stop`) of a file. `stem` is the path prefix shared by the file's parts."""

    stem: str
    start: int
    stop: int

    @property
    def uri(self) -> str:
        return f"{self.stem}-{self.start}-{self.stop}"

    @property
    def receipt_uri(self) -> str:
        return f"{self.uri}.sha256"

    def is_finished(self) -> bool:
        try:
            return self._receipt() == fingerprint(self.uri)["sha256"].encode()
        except FileNotFoundError:
            return False

    def store(self, chunks: Iterator[bytes]) -> None:
        store_verified(
            self.receipt_uri, [store_verified(self.uri, chunks)["sha256"].encode()]
        )

    def read(self) -> Iterator[bytes]:
        digest = hashlib.sha256()
        for chunk in read_chunks(self.uri):
            digest.update(chunk)
            yield chunk
        if digest.hexdigest().encode() != self._receipt():
            raise OSError(f"{self.uri} no longer matches its receipt")

    def _receipt(self) -> bytes:
        return b"".join(read_chunks(self.receipt_uri))


@dataclass(frozen=True)
class Fetcher:
    """Executor-side download steps. Each takes one row's column values and returns the columns to add."""

    opener: Opener
    part_bytes: int = PART_BYTES

    def begin(self, request: dict) -> dict:
        """Download the whole file, or read only its headers and return the `version` and size for a ranged download."""
        if request["target"] is None:
            return {"error": "unsafe_name"}
        try:
            with self._get(request["url"]) as response:
                headers = getattr(response, "headers", {})
                # A weak ETag guarantees semantic equivalence, not identical bytes.
                etag = headers.get("ETag", "W/")
                content_length = headers.get("Content-Length", "")
                version = (
                    headers.get("Last-Modified") if etag.startswith("W/") else etag
                )
                n_bytes = int(content_length) if content_length.isdecimal() else None
                if (
                    headers.get("Accept-Ranges") == "bytes"
                    and version
                    and (n_bytes or 0) > self.part_bytes
                ):
                    return {"version": version, "remote_bytes": n_bytes}
                return store_verified(request["target"], _body(response, n_bytes))
        except DownloadError as error:
            return {"error": f"download_failed: {error}"}

    def fetch_part(self, request: dict) -> dict:
        part = Part(**request["part"])
        if part.is_finished():
            return {"is_new": False}
        span = f"{part.start}-{part.stop - 1}"
        try:
            with self._get(
                request["url"],
                {"Range": f"bytes={span}", "If-Range": request["version"]},
            ) as response:
                if (
                    response.headers.get("Content-Range")
                    != f"bytes {span}/{request['remote_bytes']}"
                ):
                    raise DownloadError("the file changed during the transfer")
                part.store(_body(response, part.stop - part.start))
        except DownloadError as error:
            return {"is_new": False, "error": f"download_failed: {error}"}
        return {"is_new": True}

    def join_parts(self, whole: dict, error: str | None) -> dict:
        if error is not None:
            return {"error": error}
        stem, size = whole["stem"], whole["remote_bytes"]
        parts = (
            Part(stem, start, min(start + self.part_bytes, size))
            for start in range(0, size, self.part_bytes)
        )
        return store_verified(
            whole["target"], (chunk for part in parts for chunk in part.read())
        )

    def _get(self, url: str, headers: dict[str, str] | None = None) -> BinaryIO:
        try:
            return self.opener(
                Request(url, headers={"User-Agent": USER_AGENT, **(headers or {})})
            )
        except NETWORK_ERRORS as error:
            raise DownloadError(str(error)) from error


def fetch_files(
    files: DataFrame, folder: str, fetcher: Fetcher, n_connections: int
) -> DataFrame:
    """Store each `url` at its `target`, and return the other columns with those of `MANIFEST`.

    Unfinished files wait in the `PARTS_FOLDER` of `folder`. A file of one part, or from a server that offers
    no ranges or names no version, takes a single request.
    """
    requests = files.withColumn("request", F.struct("url", "target")).repartition(
        n_connections
    )
    started, metrics = materialize_with_metrics(
        map_files(requests, fetcher.begin, ["request"], _OPEN_RESULT_SCHEMA),
        n_ranged=F.count("version"),
    )
    manifest = started.filter("version IS NULL")
    if metrics["n_ranged"]:
        manifest = manifest.unionByName(
            _download_in_ranges(
                started.filter("version IS NOT NULL"), folder, fetcher, n_connections
            )
        )
    return manifest.drop("url", "target", "version", "remote_bytes")


def _download_in_ranges(
    files: DataFrame, folder: str, fetcher: Fetcher, n_connections: int
) -> DataFrame:
    remote_file = F.struct("url", "version", "remote_bytes")
    stem = F.concat(
        F.lit(f"{folder}/{PARTS_FOLDER}/"), F.sha2(F.to_json(remote_file), 256)
    )
    files = files.drop(*MANIFEST_SCHEMA.names).withColumn("stem", stem)
    starts = F.expr(
        f"explode(sequence(0L, remote_bytes - 1, {fetcher.part_bytes})) AS start"
    )
    stop = F.least(F.col("start") + fetcher.part_bytes, "remote.remote_bytes").alias(
        "stop"
    )
    ranges = files.select("stem", remote_file.alias("remote"), starts).distinct()
    ranges = ranges.withColumn("part", F.struct("stem", "start", stop))
    requests = ranges.select(
        "stem", "part", F.struct("part", "remote.*").alias("request")
    ).repartition(n_connections)
    parts = materialize(
        map_files(requests, fetcher.fetch_part, ["request"], _FETCH_RESULT_SCHEMA)
    )

    statuses = files.join(
        parts.groupBy("stem").agg(F.min("error").alias("error")), "stem"
    )
    merge_inputs = statuses.withColumn(
        "whole", F.struct("target", "stem", "remote_bytes")
    ).repartition(n_connections)
    manifest = materialize(
        map_files(merge_inputs, fetcher.join_parts, ["whole", "error"], MANIFEST_SCHEMA)
    )
    # Delete parts only after materializing the result, as task retries may need them. Keep parts from earlier runs.
    merged = (
        parts.filter("is_new")
        .join(manifest.filter("error IS NOT NULL"), "stem", "left_anti")
        .select("part")
    )
    merged.foreach(lambda row: _delete_part_files(Part(*row.part)))
    return manifest.drop("stem")


def _body(response: BinaryIO, expected_bytes: int | None) -> Iterator[bytes]:
    n_bytes = 0
    try:
        while chunk := response.read(CHUNK_BYTES):
            n_bytes += len(chunk)
            yield chunk
    except NETWORK_ERRORS as error:
        raise DownloadError(str(error)) from error
    if expected_bytes not in (None, n_bytes):
        raise DownloadError("the connection closed early")


def _delete_part_files(part: Part) -> None:
    for filesystem, path in map(resolve, (part.receipt_uri, part.uri)):
        if filesystem.get_file_info(path).is_file:
            filesystem.delete_file(path)
