"""Ingestion jobs for downloads, snapshot files and the paginated API."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.expenses import SOURCE_FIELDS
from ledgerflow.operators.filters import match_filters
from ledgerflow.queries import tables
from ledgerflow.sources.downloads import mirror_latest, mirror_path
from ledgerflow.sources.snapshots import unreadable_files
from ledgerflow.storage import scratch_path


def ingest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the latest download of each remote table and list the files with their sizes and checksums."""
    manifest = mirror_latest(
        tables.downloads(spark, data_dir), scratch_path(spark, "mirror")
    )
    tables.new_rejects(spark).append(manifest.filter("error IS NOT NULL"))
    mirrored_files = manifest.filter("error IS NULL")
    return mirrored_files.select(
        mirror_path().alias("path"), "file_id", "n_bytes", "sha256", "n_downloads"
    )


def scan_csv_gz(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store records from all readable snapshots in columnar format, flagging those with the wrong field count."""
    snapshots = tables.load_snapshots(spark, data_dir)
    records_table = tables.new_table(spark, "records")
    with tables.new_rejects(spark).appending(unreadable_files(snapshots)):
        records_table.append(snapshots.records(SOURCE_FIELDS))
    return records_table.read().drop("surplus")


def scan_rest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records from every finished API scan, with their page and position."""
    traversal = tables.traverse_recorded_api(spark, data_dir)
    with tables.new_rejects(spark).appending(traversal.failures()):
        return traversal.records(SOURCE_FIELDS)


def filter_at_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each scan's filters to the stored export without calling the API."""
    requests = tables.read_table(spark, data_dir, "api_scans").select(
        "scan_id", "filters"
    )
    output_cols = ["row_no", "idedocumento", "txtfornecedor", "vlrliquido"]
    return match_filters(
        tables.export(spark, data_dir), requests, SOURCE_FIELDS, output_cols
    )
