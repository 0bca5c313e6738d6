"""Shared storage paths and scratch space for intermediate tables.

Intermediate results are written under `spark.checkpoint.dir`, so losing an executor reruns a few
tasks but never recomputes earlier steps. The session's warehouse directory is the fallback.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Observation, SparkSession

_scratch_roots: dict[tuple[str, str], str] = {}
_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


class Location:
    """A file or folder on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        sc = spark.sparkContext
        hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of this folder's entries."""
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_bytes(self) -> bytes:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file. Raise `FileExistsError` if it already exists."""
        temp_file = Location(self._spark, f"{self.uri}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.rename_to(self)

    def rename_to(self, target: Location) -> None:
        """Rename to `target` without overwriting an existing path."""
        if target.exists():
            raise FileExistsError(target.uri)
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self.uri} to {target.uri}")


def to_safe_folder_name(text: str) -> str:
    """Encode `text` as a single, collision-free path segment with no glob characters."""
    return quote(text, safe="").replace(".", "%2E").replace("%", "+")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in this application's scratch folder, which is deleted on JVM exit."""
    cache_key = (spark.sparkContext.applicationId, _get_shared_folder(spark))
    if cache_key not in _scratch_roots:
        root = Location(spark, cache_key[1]) / f"ledgerflow-{uuid.uuid4().hex}"
        root.make_folder()
        root._fs.deleteOnExit(root._path)
        _scratch_roots[cache_key] = root.uri
    return f"{_scratch_scope.get() or _scratch_roots[cache_key]}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in this context on exit. Streaming jobs need this after each micro-batch."""
    folder = Location(spark, scratch_path(spark, "scope"))
    token = _scratch_scope.set(folder.uri)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        folder._fs.delete(folder._path, True)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse_dir.startswith(("file:", "/")) and not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return warehouse_dir


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **metrics: Column
) -> dict[str, Any]:
    """Write `rows` as Parquet to a new folder and return the `metrics` observed in the same pass."""
    observation = Observation()
    if metrics:
        rows = rows.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        )
    # No `_SUCCESS` marker is needed: readers only receive the path after the write completes.
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(path, partitionBy=partition_by)
    return observation.get if metrics else {}


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also return the aggregate `metrics` observed during the write."""
    path = scratch_path(rows.sparkSession, "rows")
    metric_values = write_parquet(rows, path, **metrics)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), metric_values


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch Parquet and read them back to truncate their lineage."""
    return materialize_with_metrics(rows)[0]


class IterationMaterializer:
    """Materializes each iteration's result and deletes the previous one, so at most two exist at a time."""

    def __init__(self) -> None:
        self._latest: Location | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        spark = rows.sparkSession
        folder = Location(spark, scratch_path(spark, "generation"))
        write_parquet(rows, folder.uri)
        if self._latest:
            self._latest._fs.delete(self._latest._path, True)
        self._latest = folder
        return spark.read.schema(rows.schema).parquet(folder.uri)
