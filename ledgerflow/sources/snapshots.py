"""Read gzip CSV snapshots into file-level and record-level DataFrames.

Gzip is not splittable, so a single task decompresses each file once into blocks in shared storage, which
also verifies that it is complete. All later steps operate on blocks, so one large file parallelizes as well
as many small ones. Only block metadata is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.keys import number_rows
from ledgerflow.sources import gzip_csv, quotes
from ledgerflow.sources.downloads import BulkSource, land_each
from ledgerflow.sources.files import MANIFEST_SCHEMA, fingerprint, map_files
from ledgerflow.spec import quoted, text_fields, to_ddl
from ledgerflow.storage import materialize_with_metrics, scratch_path

TASK_BYTES = 128 << 20
GZIP_TASK_BYTES = 32 << 20
BLOCK_BYTES = 4 << 20
_TEXT_LOCATION_COLUMNS = ("text_uri", "stored_at", "n_bytes")


@dataclass(frozen=True)
class Snapshots:
    """Fully validated snapshot files, each of which yields either all of its records or none.

    `files` is the manifest plus the `gzip_csv.DECOMPRESSED_SCHEMA` columns. `error` is null for a
    readable file: a complete gzip file containing UTF-8 CSV with a header.
    """

    files: DataFrame
    total_bytes: int
    most_blocks: int

    @classmethod
    def land(
        cls, downloads: DataFrame, folder: str, source: BulkSource | None = None
    ) -> Snapshots:
        """Land each download under `folder` and validate it."""
        return cls.check(land_each(downloads, folder, source))

    @classmethod
    def at(
        cls, spark: SparkSession, path: str, block_bytes: int = BLOCK_BYTES
    ) -> Snapshots:
        """Validate the existing `.csv.gz` files under `path`, assigning file IDs in path order."""
        reader = spark.read.format("binaryFile").options(
            pathGlobFilter="*.csv.gz", recursiveFileLookup="true"
        )
        files, metrics = materialize_with_metrics(
            reader.load(path).selectExpr("path AS uri", "length"), total=F.sum("length")
        )
        numbered = _repartition_by_size(
            number_rows(files.select("uri"), ["uri"], "file_id"),
            metrics["total"],
            GZIP_TASK_BYTES,
        )
        return cls.check(
            map_files(numbered, fingerprint, ["uri"], MANIFEST_SCHEMA), block_bytes
        )

    @classmethod
    def check(cls, manifest: DataFrame, block_bytes: int = BLOCK_BYTES) -> Snapshots:
        """Validate each file in the manifest by decompressing it into scratch space."""
        manifest, input_metrics = materialize_with_metrics(
            manifest, total=F.sum("n_bytes")
        )
        inflate = partial(
            gzip_csv.inflate,
            folder=scratch_path(manifest.sparkSession, "text"),
            block_bytes=block_bytes,
        )
        repartitioned = _repartition_by_size(
            manifest, input_metrics["total"], GZIP_TASK_BYTES
        )
        inflated = map_files(
            repartitioned, inflate, ["uri", "error"], gzip_csv.DECOMPRESSED_SCHEMA
        )
        files, sizes = materialize_with_metrics(
            inflated, total=F.sum("text_bytes"), most=F.max(F.array_size("blocks"))
        )
        return cls(files, sizes["total"] or 0, sizes["most"] or 0)

    def narrow(self, files: DataFrame) -> Snapshots:
        """Return a copy restricted to the subset `files`. The original sizes are kept as upper bounds."""
        return replace(self, files=files)

    def records(
        self, column_names: Sequence[str], own_fields: bool = False
    ) -> DataFrame:
        """Return the records of all readable files, with the string columns `column_names` matched by header name.

        Also includes `file_id`, `record_no` (1-based), `shape` (`ok`, `short` or `long`) and
        `surplus` (extra fields beyond the header). With `own_fields`, the `own_names` and
        `own_values` arrays hold all of the record's fields in its source file's header order.
        """
        records = _parse(
            _repartition_by_size(self._pieces(), self.total_bytes),
            column_names,
            own_fields,
        )
        shape = "CASE WHEN is_short THEN 'short' WHEN surplus IS NOT NULL THEN 'long' ELSE 'ok' END AS shape"
        return records.selectExpr(
            "file_id", "record_no", shape, *map(quoted, records.columns[3:])
        )

    def _pieces(self) -> DataFrame:
        """Return input splits aligned to record boundaries. Single-block files are already aligned."""
        readable = self.files.filter("error IS NULL")
        blocks = readable.select(
            "file_id", "header", "text_uri", "text_bytes", F.inline("blocks")
        )
        is_whole_file = F.col("n_bytes") == F.col("text_bytes")
        splits = blocks.filter(is_whole_file).selectExpr(
            "*", "0L AS skip", "0L AS first_record"
        )
        if self.most_blocks > 1:
            block_refs = _repartition_by_size(
                blocks.filter(~is_whole_file), self.total_bytes
            ).withColumn("text", F.struct(*_TEXT_LOCATION_COLUMNS))
            summaries = map_files(
                block_refs, _summarize, ["text"], quotes.SUMMARY_SCHEMA
            )
            splits = splits.unionByName(
                quotes.align_to_record_boundaries(summaries, ["file_id", "text_uri"])
            )
        return splits.select(
            "file_id",
            "header",
            "first_record",
            F.struct(*_TEXT_LOCATION_COLUMNS, "skip").alias("text"),
        )


def _repartition_by_size(
    df: DataFrame, n_bytes: int | None, task_bytes: int = TASK_BYTES
) -> DataFrame:
    """Repartition by the size of the referenced data. Spark would only account for the small metadata rows."""
    n_partitions = max(
        math.ceil((n_bytes or 0) / task_bytes),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return df.repartition(n_partitions)


def _summarize(text: dict) -> dict:
    return quotes.summarize_block(gzip_csv.read_text(**text))._asdict()


def _parse(
    splits: DataFrame, column_names: Sequence[str], own_fields: bool
) -> DataFrame:
    column_names = list(column_names)

    def parse_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            text = gzip_csv.read_text(**split["text"])
            header = split["header"]
            for records in gzip_csv.read_records(
                text, len(header), split["first_record"]
            ):
                yield gzip_csv.to_record_batch(
                    records, split["file_id"], header, column_names, own_fields
                )

    ddl_parts = [
        "file_id bigint, record_no bigint, is_short boolean, surplus array<string>"
    ]
    if column_names:
        ddl_parts.append(to_ddl(text_fields(column_names)))
    if own_fields:
        ddl_parts.append("own_names array<string>, own_values array<string>")
    return splits.mapInArrow(
        lambda batches: gzip_csv.coalesce_batches(parse_splits(batches)),
        ", ".join(ddl_parts),
    )


@dataclass(frozen=True)
class StoredSnapshots:
    """Snapshots parsed once into a columnar table for reuse across jobs."""

    files: DataFrame
    stored: DataFrame

    def records(
        self, column_names: Sequence[str], own_fields: bool = False
    ) -> DataFrame:
        own_cols = ["own_names", "own_values"] if own_fields else []
        return self.stored.selectExpr(
            "file_id",
            "record_no",
            "shape",
            "surplus",
            *map(quoted, column_names),
            *own_cols,
        )


AnySnapshots = Snapshots | StoredSnapshots


def unreadable_files(snapshots: AnySnapshots) -> DataFrame:
    """Return `file_id`, `uri` and `reason` for each unreadable file."""
    return snapshots.files.filter("error IS NOT NULL").selectExpr(
        "file_id", "uri", "error AS reason"
    )


def count_records_by_shape(records: DataFrame) -> DataFrame:
    """Return `n_records`, `n_short` and `n_long` for each file that has records."""
    return records.groupBy("file_id").agg(
        F.count("*").alias("n_records"),
        F.count_if(F.col("shape") == "short").alias("n_short"),
        F.count_if(F.col("shape") == "long").alias("n_long"),
    )
