"""I/O helpers for large flat files in shared storage: one output file per task, and parallel block reads."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.files import resolve
from ledgerflow.storage import Location

TASK_BYTES = 256 << 20


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return `uri` and `n_bytes` for each file in a directory or glob, skipping hidden and empty files."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr("path AS uri", "length AS n_bytes")
    )


def split_into_blocks(files: DataFrame, block_bytes: int) -> DataFrame:
    """Split files into byte ranges, returning `uri`, `n_bytes`, `block`, `start` and `stop` for each block."""
    block_index = F.expr(
        f"explode(sequence(0L, (n_bytes - 1) div {block_bytes}))"
    ).alias("block")
    start = F.col("block") * block_bytes
    blocks = files.filter("n_bytes > 0").select("uri", "n_bytes", block_index)
    return blocks.withColumns(
        {"start": start, "stop": F.least(start + block_bytes, "n_bytes")}
    )


def spread(blocks: DataFrame, total_bytes: int) -> DataFrame:
    """Repartition blocks round-robin, regardless of source file, scaling the partition count with `total_bytes`."""
    return blocks.repartition(
        max(
            blocks.sparkSession.sparkContext.defaultParallelism,
            total_bytes // TASK_BYTES,
        )
    )


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = resolve(uri)
    return filesystem.open_input_file(path)


def create_output_dir(spark: SparkSession, path: str) -> str:
    """Create an output directory for `task_file` and return its URI.

    Raises `FileExistsError` if the directory is not empty, to avoid mixing output from different runs.
    """
    folder = Location(spark, path)
    if folder.exists() and folder.names():
        raise FileExistsError(folder.uri)
    folder.make_folder()
    return folder.uri


@contextmanager
def task_file(folder: str, suffix: str) -> Iterator[tuple[str, pa.NativeFile]]:
    """Yield the URI and output stream of this task's part file. The write is atomic, and a retry overwrites it."""
    task_context = TaskContext.get()
    filename = f"part-{task_context.partitionId():05d}{suffix}"
    filesystem, path = resolve(folder)
    temp_path = f"{path}/.{filename}.{task_context.taskAttemptId()}.draft"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield f"{folder}/{filename}", stream
    filesystem.move(temp_path, f"{path}/{filename}")
