"""Export profiling, source feed audits and reconciliation between data stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.expenses import SOURCE_FIELDS
from ledgerflow.quality import dependencies, exports, feeds, reconciliation
from ledgerflow.queries import tables


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source field, including its null count, maximum length and most frequent value."""
    return exports.profile_columns(tables.export(spark, data_dir))


def discover_field_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure functional dependency strength for each ordered pair of source fields."""
    return dependencies.field_dependencies(
        tables.export(spark, data_dir), SOURCE_FIELDS, "row_no"
    )


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which values of the typed fields a load would default or reject, and why."""
    return exports.validation_report(tables.export(spark, data_dir))


def amount_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims whose net amount differs from the gross amount minus the disallowed amount."""
    return exports.amount_mismatches(tables.export(spark, data_dir))


def check_tax_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status, claim count and net total for each tax id."""
    return exports.check_tax_ids(tables.export(spark, data_dir))


def snapshot_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each download for schema drift and records with too few or too many fields."""
    return feeds.schema_drift(tables.load_snapshots(spark, data_dir))


def api_scan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each API scan's final status, throttling and resume point."""
    return tables.traverse_recorded_api(spark, data_dir).audit()


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing offsets and late messages for each topic partition."""
    return feeds.offset_audit(tables.topic(spark, data_dir).read())


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents added, removed or changed since last month's export."""
    return reconciliation.diff_exports(
        tables.prior_export(spark, data_dir), tables.export(spark, data_dir)
    )


def reconcile_snapshot_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and surplus rows in the curated table relative to the export."""
    return reconciliation.reconcile_export_with_curated(
        tables.export(spark, data_dir), tables.curated(spark, data_dir)
    )


def reconcile_topic_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw table with the topic by id."""
    raw = tables.read_table(spark, data_dir, "raw_expenses")
    return reconciliation.reconcile_topic_with_raw(
        tables.topic(spark, data_dir).read(), raw
    )


def reconcile_api_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the API and the bulk export return the same records for the same filters."""
    scans = tables.read_table(spark, data_dir, "api_scans")
    return reconciliation.reconcile_api_with_export(
        tables.traverse_recorded_api(spark, data_dir),
        scans,
        tables.export(spark, data_dir),
    )
