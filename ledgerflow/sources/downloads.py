"""Land downloaded tables in shared storage, with each file written by an executor.

A download is a row with `DOWNLOADS_SCHEMA`. If the rows have no `content` column, a `BulkSource` fetches
the bytes and streams them to storage. Landing returns a manifest: the download's other columns,
plus `uri`, `n_bytes`, `sha256` and `error`, which is null on success. The size and checksum
are computed by reading back the stored file.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.joins import lookup_join
from ledgerflow.sources.files import MANIFEST_SCHEMA, map_files, store_verified
from ledgerflow.sources.http import Opener, open_url, url_quoted
from ledgerflow.sources.transfers import PART_BYTES, Fetcher, fetch_files
from ledgerflow.storage import Location, materialize

DOWNLOADS_SCHEMA = "file_id bigint, dataset string, table_name string, fetched_at timestamp, content binary"
REMOTE_NAME = ("dataset", "table_name")
DOWNLOAD_ORDER = ("fetched_at", "file_id")

_PATH_SEGMENT = r"^(?!\.\.?\z)[^/\x00]+\z"


@dataclass(frozen=True)
class BulkSource:
    """A site that serves `<base_url>/<dataset>/<table_name>.csv.gz`. Requests are unauthenticated.

    Files larger than `part_bytes` are fetched with range requests. Retrying an interrupted download
    into the same folder requests only the missing ranges.
    """

    base_url: str
    connections: int = 16
    opener: Opener = open_url
    part_bytes: int = PART_BYTES

    def url(self) -> Column:
        return F.format_string(
            "%s/%s/%s.csv.gz",
            F.lit(self.base_url.rstrip("/")),
            *map(url_quoted, REMOTE_NAME),
        )


def requested(
    spark: SparkSession, remote_names: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build one pending download per `(dataset, table_name)` for a `BulkSource` to fetch."""
    rows = [(file_id, *name) for file_id, name in enumerate(remote_names, start=1)]
    pending = spark.createDataFrame(
        rows, "file_id bigint, dataset string, table_name string"
    )
    return pending.withColumn("fetched_at", F.lit(datetime.now(UTC)))


def mirror_path() -> Column:
    return F.concat("dataset", F.lit("/"), "table_name", F.lit(".csv.gz"))


def land_each(
    downloads: DataFrame, folder: str, source: BulkSource | None = None
) -> DataFrame:
    """Land every download as `<dataset>/<table_name>/<file_id>.csv.gz`.

    The files are written when the manifest is evaluated, so callers should materialize it immediately.
    """
    path = F.concat_ws(
        "/", *REMOTE_NAME, F.concat(F.col("file_id").cast("string"), F.lit(".csv.gz"))
    )
    return _land(downloads, folder, path, source)


def mirror_latest(
    downloads: DataFrame, folder: str, source: BulkSource | None = None
) -> DataFrame:
    """Store the latest download of each remote table as `<dataset>/<table_name>.csv.gz`.

    Returns the manifest of those files and of the failed downloads, which never overwrite a file.
    `n_downloads` counts the candidates for each table. Older downloads are never written.
    """
    has_content = F.col("content").isNotNull() if source is None else F.lit(True)
    latest = (
        downloads.filter(has_content)
        .groupBy(*REMOTE_NAME)
        .agg(
            F.max(F.struct(*DOWNLOAD_ORDER))["file_id"].alias("file_id"),
            F.count("*").alias("n_downloads"),
        )
    )
    with_counts = lookup_join(downloads, latest.drop(*REMOTE_NAME), ["file_id"], "left")
    latest_or_failed = with_counts.filter(
        F.col("n_downloads").isNotNull() | ~has_content
    )
    return materialize(_land(latest_or_failed, folder, mirror_path(), source))


def _land(
    downloads: DataFrame, folder: str, path: Column, source: BulkSource | None
) -> DataFrame:
    root = Location(downloads.sparkSession, folder).uri
    is_safe_name = F.col("dataset").rlike(_PATH_SEGMENT) & F.col("table_name").rlike(
        _PATH_SEGMENT
    )
    targets = downloads.withColumn(
        "target", F.when(is_safe_name, F.concat(F.lit(f"{root}/"), path))
    )
    if source is None:
        return map_files(targets, _store, ["target", "content"], MANIFEST_SCHEMA)
    fetcher = Fetcher(source.opener, source.part_bytes)
    return fetch_files(
        targets.withColumn("url", source.url()), root, fetcher, source.connections
    )


def _store(target: str | None, content: bytes | None) -> dict:
    if content is None:
        return {"error": "download_failed"}
    return (
        {"error": "unsafe_name"}
        if target is None
        else store_verified(target, [content])
    )
