"""Readers for the tables in a data directory, and temporary sinks for the jobs that run on them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.expenses import CURATED, RAW
from ledgerflow.sinks import (
    CatalogKeyedTable,
    CatalogTable,
    FolderTopic,
    KeyedTable,
    Table,
)
from ledgerflow.sources.pages import ScanTraversal, traverse_scans
from ledgerflow.sources.snapshots import Snapshots
from ledgerflow.spec import TableSpec
from ledgerflow.storage import scratch_path

# Base URL that the recorded API responses were requested from.
RECORDED_API = "https://api.example.invalid/v1/"


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition `df` if it has fewer partitions than cores. Use for work that costs more than a shuffle.

    The number of tasks that publish to a `FolderTopic` also determines its consumer parallelism.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read this month's export: `row_no` and the source fields as strings."""
    return read_table(spark, data_dir, "expense_rows")


def prior_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prior_expense_rows")


def curated(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "curated_expenses")


def downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "snapshot_files")


def load_snapshots(spark: SparkSession, data_dir: str) -> Snapshots:
    """Write the downloads to a landing directory and validate them."""
    return Snapshots.land(downloads(spark, data_dir), scratch_path(spark, "landing"))


def traverse_recorded_api(spark: SparkSession, data_dir: str) -> ScanTraversal:
    scans, responses = (
        read_table(spark, data_dir, name) for name in ("api_scans", "api_responses")
    )
    return traverse_scans(scans, responses, RECORDED_API)


def topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    return FolderTopic(spark, table_path(data_dir, "topic_messages"))


def seed_curated_table(spark: SparkSession, data_dir: str) -> Table:
    """Create a curated table seeded from `data_dir`."""
    return new_table(spark, "curated", CURATED).adopt(
        table_path(data_dir, "curated_expenses")
    )


def seed_raw_table(spark: SparkSession, data_dir: str) -> KeyedTable:
    """Create a raw table seeded from `data_dir`."""
    return new_keyed_table(spark, RAW).adopt(table_path(data_dir, "raw_expenses"))


def seed_curated_catalog_table(spark: SparkSession, data_dir: str) -> CatalogTable:
    """Create a curated catalog table seeded from `data_dir`."""
    table = new_catalog_table(spark, CURATED).create()
    table.append(curated(spark, data_dir))
    return table


def seed_raw_catalog_table(spark: SparkSession, data_dir: str) -> CatalogKeyedTable:
    """Create a raw catalog table seeded from `data_dir`."""
    table = new_catalog_keyed_table(spark, RAW).create()
    table.upsert(read_table(spark, data_dir, "raw_expenses"))
    return table


def new_namespace() -> str:
    return f"expenses_{uuid.uuid4().hex}"


def new_catalog_table(spark: SparkSession, spec: TableSpec) -> CatalogTable:
    return CatalogTable(
        spark, new_namespace(), "typed_claims", spec, scratch_path(spark, "namespace")
    )


def new_catalog_keyed_table(spark: SparkSession, spec: TableSpec) -> CatalogKeyedTable:
    return CatalogKeyedTable(
        spark, new_namespace(), "raw_claims", spec, scratch_path(spark, "namespace")
    )


def new_table(
    spark: SparkSession, purpose: str, spec: TableSpec | None = None
) -> Table:
    return Table(spark, scratch_path(spark, purpose), spec)


def new_rejects(spark: SparkSession) -> Table:
    return new_table(spark, "rejects")


def new_keyed_table(spark: SparkSession, spec: TableSpec) -> KeyedTable:
    return KeyedTable(spark, f"{scratch_path(spark, 'namespace')}/keyed", spec)


def new_topic(spark: SparkSession) -> FolderTopic:
    return FolderTopic(spark, scratch_path(spark, "topic"))
