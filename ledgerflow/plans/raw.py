"""Batch loads into keyed tables of string columns, skipping rows that can't be stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.identifiers import generate_secret, random_uuid
from ledgerflow.operators.validation import require_key
from ledgerflow.plans.delivery import skipping_refused
from ledgerflow.sinks import KeyedSink, Label, Table
from ledgerflow.sources.snapshots import AnySnapshots, Snapshots, unreadable_files
from ledgerflow.storage import materialize


def load_snapshots(
    snapshots: AnySnapshots,
    table: KeyedSink,
    rejects: Table,
    label: Label | None = None,
    secret: str | None = None,
) -> None:
    """Insert every record unchanged, with a new random `id`.

    Unreadable files, records with more fields than their header and records the table rejects go to
    `rejects`. A restartable run should pass the same `secret` on each attempt, so records get the same ids.
    """
    table.create()
    records_df = snapshots.records([name for name in table.spec.names if name != "id"])
    # Both writes below read the records, so materialize them to parse the files only once.
    records_df = (
        materialize(records_df) if isinstance(snapshots, Snapshots) else records_df
    )
    too_many_fields_df = (
        records_df.filter("shape = 'long'")
        .drop("shape")
        .withColumn("reason", F.lit("too_many_fields"))
    )
    parse_errors_df = too_many_fields_df.unionByName(
        unreadable_files(snapshots), allowMissingColumns=True
    )
    new_id = random_uuid(secret or generate_secret(), "file_id", "record_no")
    valid_df = records_df.filter("shape != 'long'").withColumn("id", new_id)

    def write_rejects(rejected_df: DataFrame, label: Label | None) -> None:
        rejects.append(rejected_df.withColumn("uri", F.lit(None).cast("string")), label)

    with skipping_refused(valid_df, table, write_rejects, label), rejects.appending(
        parse_errors_df, label
    ):
        table.insert(valid_df, label)


def upsert_rows(
    df: DataFrame,
    table: KeyedSink,
    rejects: Table,
    order_column: str,
    label: Label | None = None,
) -> None:
    """Upsert rows by key. This load overwrites earlier ones; within it, the highest `order_column` value wins.

    In a versioned table, the version takes precedence. Rows with a null or empty key go to `rejects`, as
    does any row the table rejects, with the table's error as its reason.
    """
    validation = require_key(df, table.create().spec.key)
    with (
        skipping_refused(
            validation.accepted, table, rejects.append, label, order_column
        ),
        rejects.appending(validation.rejected, label),
    ):
        table.upsert(validation.accepted, label, order_column)
