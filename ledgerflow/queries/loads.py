"""Batch loads into the curated table, the raw table and the topic. Each job reads back and returns its target."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.expenses import (
    CURATED,
    EXPORT,
    RAW,
    SOURCE_FIELDS,
    TYPED_FIELDS,
    TYPED_NAMES,
    total,
)
from ledgerflow.operators.messages import split_pairs
from ledgerflow.operators.validation import apply_types
from ledgerflow.plans import (
    backfill,
    cleanup,
    curated,
    delivery,
    mart,
    migration,
    monthly,
    publishing,
    raw,
    recovery,
    refresh,
)
from ledgerflow.plans.runs import Run
from ledgerflow.queries import tables
from ledgerflow.sinks import Label
from ledgerflow.sinks.destinations import FolderDestination
from ledgerflow.sinks.exports import FOLDER_COLUMN, CsvExport
from ledgerflow.sources.snapshots import Snapshots
from ledgerflow.spec import Field, TableSpec, text_fields
from ledgerflow.storage import scratch_path
from ledgerflow.streaming.consumers import consume

RAW_BY_DOCUMENT_NUMBER = TableSpec(
    (
        *text_fields(["id", "from_load"]),
        Field("row_no", "bigint"),
        *text_fields(SOURCE_FIELDS),
    ),
    key=("id",),
)


def load_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each snapshot to the curated table atomically, continuing the existing id sequence."""
    table = tables.seed_curated_catalog_table(spark, data_dir)
    curated.load_snapshots(
        tables.load_snapshots(spark, data_dir),
        table,
        tables.new_table(spark, "load_report"),
    )
    return table.read()


def resume_curated_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate crash recovery: load some files, stage the rest without committing, then rerun on all files.

    Returns each file's load status and loaded totals, which match those of an uninterrupted run.
    """
    table = tables.new_catalog_table(
        spark, CURATED.with_fields(Field("file_id", "bigint"))
    )
    snapshots = tables.load_snapshots(spark, data_dir)
    median_file_id = snapshots.files.agg(F.percentile_approx("file_id", 0.5)).first()[0]
    curated.load_new_snapshots(
        snapshots.narrow(snapshots.files.filter(F.col("file_id") <= median_file_id)),
        table,
    )
    # Simulate a killed run, which leaves only staged, uncommitted rows behind.
    curated.stage_new_snapshots(table.begin(), snapshots)
    curated.load_new_snapshots(snapshots, table)

    file_stats = (
        table.read()
        .groupBy("file_id")
        .agg(
            F.count("*").alias("rows_added"),
            total("vlrliquido").alias("net_added"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
    )
    status = F.when(
        F.col("status").isin(curated.LOADED, curated.REPEAT), F.col("status")
    ).otherwise("failed")
    loads = table.read(curated.LOADS).select("file_id", status.alias("status"))
    return loads.join(file_stats, "file_id", "left").fillna(
        0, ["rows_added", "net_added"]
    )


def load_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every snapshot record into the raw table as text, assigning each a new id."""
    table = tables.seed_raw_table(spark, data_dir)
    raw.load_snapshots(
        tables.load_snapshots(spark, data_dir), table, tables.new_rejects(spark)
    )
    return table.read()


def publish_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every snapshot record as `name:value` text and return the topic's messages."""
    topic = tables.new_topic(spark)
    publishing.publish_snapshots(
        tables.load_snapshots(spark, data_dir), topic, tables.new_rejects(spark)
    )
    message_id, body = split_pairs(F.col("msg_value").cast("string"))
    return topic.read().select(message_id.alias("message_id"), body.alias("body"))


def replay_snapshot(spark: SparkSession, data_dir: str, passes: int = 3) -> DataFrame:
    """Backfill a topic by replaying the full export `passes` times, and return the published messages."""
    export = tables.ensure_parallelism(tables.export(spark, data_dir))
    return publishing.replay(
        export, tables.new_topic(spark), SOURCE_FIELDS, ["row_no"], passes
    )


def monthly_run(spark: SparkSession, data_dir: str, run_id: str = "first") -> DataFrame:
    """Load the curated table, the topic and the raw table from the same downloads, and return the run ledger."""
    destinations = monthly.Destinations(
        tables.new_table(spark, "curated", CURATED),
        tables.new_topic(spark),
        tables.new_keyed_table(spark, RAW),
    )
    land_snapshots = partial(Snapshots.land, tables.downloads(spark, data_dir))
    return monthly.run_month(
        Run(spark, scratch_path(spark, "runs"), "monthly-run", run_id),
        land_snapshots,
        destinations,
    )


def upsert_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert last month's export and then this month's into a table keyed by document number."""
    table = tables.new_keyed_table(spark, RAW_BY_DOCUMENT_NUMBER)
    rejects = tables.new_rejects(spark)
    for name, export in (
        ("prior", tables.prior_export(spark, data_dir)),
        ("current", tables.export(spark, data_dir)),
    ):
        rows = export.withColumns(
            {"id": F.col("idedocumento"), "from_load": F.lit(name)}
        )
        raw.upsert_rows(rows, table, rejects, "row_no", Label(name))
    return table.read()


def curate_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the export's rows, loading valid rows into the curated table and quarantining the rest with their errors."""
    table = tables.new_table(spark, "curated", refresh.CURATED_ROWS)
    quarantine = tables.new_rejects(spark)
    refresh.curate(tables.export(spark, data_dir), table, quarantine)
    accepted = table.read().selectExpr(
        "row_no", "true AS accepted", "'' AS bad_fields", *TYPED_NAMES
    )
    rejected = quarantine.read().selectExpr(
        "row_no", "false AS accepted", "substring_index(reason, ':', -1) AS bad_fields"
    )
    return accepted.unionByName(rejected, allowMissingColumns=True)


def readmit_quarantined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess export rows rejected only for locale-specific formats, such as `12,50` or `04/03/2021`."""
    table = tables.new_table(
        spark, "readmitted", refresh.CURATED_ROWS.with_fields(Field("repaired_fields"))
    )
    recovery.reprocess_quarantined_rows(
        apply_types(tables.export(spark, data_dir), TYPED_FIELDS).rejected, table
    )
    return table.read()


def api_to_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated records from the paginated API into an empty curated table."""
    table = tables.new_table(spark, "curated", refresh.CURATED_FROM_API)
    refresh.load_api(
        tables.traverse_recorded_api(spark, data_dir),
        table,
        tables.new_rejects(spark),
        tables.new_table(spark, "failed_scans"),
    )
    return table.read().select("id", "scan_id", *TYPED_NAMES)


def merge_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load last month's documents, then merge this month's export, applying inserts, updates and deletes."""
    table = tables.new_table(spark, "documents", refresh.CURATED_DOCUMENTS)
    rejects = tables.new_rejects(spark)
    refresh.merge_export(tables.prior_export(spark, data_dir), table, rejects)
    refresh.merge_export(tables.export(spark, data_dir), table, rejects)
    return table.read()


def replace_curated_years(
    spark: SparkSession, data_dir: str, years: Sequence[int] = (2023, 2024)
) -> DataFrame:
    """Reload the given accounting years of the curated table from the export."""
    table = tables.seed_curated_table(spark, data_dir)
    refresh.replace_years(
        tables.export(spark, data_dir), table, tables.new_rejects(spark), years
    )
    return table.read()


def raw_to_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote new expenses from the raw table to the curated table and return the appended rows."""
    table = tables.seed_curated_table(spark, data_dir)
    previous_max_id = table.head().last_id or 0
    lineage_df = refresh.promote_raw(
        tables.read_table(spark, data_dir, "raw_expenses"),
        table,
        tables.new_rejects(spark),
    )
    return lineage_df.join(table.read().filter(F.col("id") > previous_max_id), "id")


def dedupe_curated_reloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the curated table to remove duplicates caused by repeated loads."""
    return cleanup.rewrite_without_copies(tables.seed_curated_table(spark, data_dir))


def dedupe_raw_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete duplicate raw rows that differ only by id."""
    return cleanup.delete_copies(tables.seed_raw_table(spark, data_dir))


def export_curated_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the curated table as gzip CSV partitioned by year, and read the files back as text."""
    export = CsvExport(
        spark, scratch_path(spark, "export"), CURATED.fields, folder_by="numano"
    )
    export.write(tables.curated(spark, data_dir))
    return export.read().selectExpr(
        "CAST(id AS BIGINT) AS id", f"{FOLDER_COLUMN} AS folder_year", *TYPED_NAMES
    )


def backfill_curated_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the curated table's document, month, member and supplier columns from unambiguous export matches."""
    table = tables.seed_curated_table(spark, data_dir)
    exports = {
        "current": tables.export(spark, data_dir),
        "prior": tables.prior_export(spark, data_dir),
    }
    backfill.backfill_columns(table, exports)
    return table.read().select(
        "id", "fill_status", *TYPED_NAMES, *backfill.DROPPED_FIELDS
    )


def build_expense_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load last month's export and then this month's into a star schema with stable keys."""
    mart_table = tables.new_table(spark, "mart")
    for export in (
        tables.prior_export(spark, data_dir),
        tables.export(spark, data_dir),
    ):
        mart.load_export(export, mart_table)
    return mart.read_claims(mart_table)


def migrate_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the curated and raw tables to the catalog, load new data into both, and read their view by name."""
    catalog = migration.ClaimsCatalog(
        spark, tables.new_namespace(), scratch_path(spark, "namespace")
    ).create()
    catalog.copy_in(
        tables.curated(spark, data_dir),
        tables.read_table(spark, data_dir, "raw_expenses"),
    )
    curated.load_snapshots(
        tables.load_snapshots(spark, data_dir),
        catalog.typed,
        tables.new_table(spark, "load_report"),
    )
    consume(
        tables.topic(spark, data_dir),
        catalog.raw,
        tables.new_rejects(spark),
        scratch_path(spark, "checkpoint"),
    )
    return spark.table(catalog.view)


def deliver_to_strict_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export to a sink that enforces constraints, recording each rejected row with the sink's reason."""
    destination = FolderDestination(spark, scratch_path(spark, "destination"), EXPORT)
    rejects = tables.new_rejects(spark)
    delivery.deliver(
        tables.ensure_parallelism(tables.export(spark, data_dir)), destination, rejects
    )
    combined_df = destination.read(spark).unionByName(
        rejects.read(), allowMissingColumns=True
    )
    return combined_df.selectExpr(
        "row_no", "reason IS NULL AS stored", "reason", *SOURCE_FIELDS
    )
