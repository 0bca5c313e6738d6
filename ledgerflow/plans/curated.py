"""Load snapshot files into a typed table, atomically per file.

All files in a run are parsed and validated together in a fixed number of Spark jobs, and the valid
ones become visible in a single commit. IDs are derived from each file's record count, so records
are never sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.expenses import TYPED_FIELDS
from ledgerflow.operators.joins import lookup_join
from ledgerflow.operators.keys import allocate_id_ranges
from ledgerflow.operators.validation import validate_types, select_typed_values
from ledgerflow.sinks import AppendSink, CatalogTable, Label, Table
from ledgerflow.sinks.catalog import CatalogLoad
from ledgerflow.sinks.tables import Transaction
from ledgerflow.sources.snapshots import AnySnapshots, Snapshots
from ledgerflow.spec import Field
from ledgerflow.storage import materialize

LOADS = "loads"
LOADED = "loaded"
REPEAT = "repeat"


def load_snapshots(
    snapshots: AnySnapshots,
    table: AppendSink,
    report: Table,
    label: Label | None = None,
    fields: Sequence[Field] = TYPED_FIELDS,
) -> None:
    """Append every valid file to `table`, in `file_id` order, and one row per file to `report`.

    A file's `status` is the first that applies: `unreadable`, `missing_column`, `invalid_value`,
    `loaded`; `reason` has the details. Nothing is deduplicated, so a file fetched twice is loaded twice.
    """
    if table.create().has(label):
        return
    typed_df = _type_records(snapshots, fields)
    with table.begin(label) as transaction:
        loads = _with_id_ranges(
            _validate_files(snapshots.files, typed_df, fields), transaction.last_id
        )
        with report.appending(loads, label):
            transaction.append(_assign_row_ids(typed_df, loads))


def load_new_snapshots(
    snapshots: Snapshots,
    table: Table | CatalogTable,
    fields: Sequence[Field] = TYPED_FIELDS,
) -> None:
    """Like `load_snapshots`, but idempotent: the same content is never loaded twice.

    The load history is stored in the table's `LOADS` part and committed atomically with the rows.
    An interrupted run commits neither, and the next run skips files already in the history. A new
    file that is byte-identical to an earlier one gets the status `repeat`.
    """
    with table.create().begin() as transaction:
        stage_new_snapshots(transaction, snapshots, fields)


def stage_new_snapshots(
    transaction: Transaction | CatalogLoad,
    snapshots: Snapshots,
    fields: Sequence[Field] = TYPED_FIELDS,
) -> None:
    """Stage the writes for `load_new_snapshots` without committing them."""
    load_history = transaction.read(LOADS) if transaction.n_folders(LOADS) else None
    if load_history is not None:
        files = snapshots.files
        is_processed = (
            files.file_id == load_history.file_id
        ) & files.sha256.eqNullSafe(load_history.sha256)
        snapshots = snapshots.narrow(
            files.join(load_history, is_processed, "left_anti")
        )
    typed_df = _type_records(snapshots, fields)
    file_statuses = _mark_duplicate_files(
        materialize(_validate_files(snapshots.files, typed_df, fields)), load_history
    )
    loads = transaction.append(
        _with_id_ranges(file_statuses, transaction.last_id), LOADS
    )
    transaction.append(_assign_row_ids(typed_df, loads))


def _type_records(snapshots: AnySnapshots, fields: Sequence[Field]) -> DataFrame:
    records = snapshots.records([field.name for field in fields]).drop(
        "shape", "surplus"
    )
    return materialize(select_typed_values(validate_types(records, fields)))


def _validate_files(
    files: DataFrame, typed_df: DataFrame, fields: Sequence[Field]
) -> DataFrame:
    # Also group by `bad_fields` so that the record-level aggregates stay numeric.
    counts_by_error = typed_df.groupBy("file_id", "bad_fields").agg(
        F.count("*").alias("n"), F.min("record_no").alias("first")
    )
    error = F.when(F.col("bad_fields") != "", F.struct("first", "bad_fields"))
    file_stats = counts_by_error.groupBy("file_id").agg(
        F.sum("n").alias("n_records"), F.min(error).alias("fault")
    )
    missing_columns = F.array_except(F.lit([field.name for field in fields]), "header")
    reasons = {
        "unreadable": F.col("error"),
        "missing_column": F.when(
            F.size(missing_columns) > 0, F.array_join(missing_columns, ",")
        ),
        "invalid_value": F.concat(
            F.lit("record "), "fault.first", F.lit(": "), "fault.bad_fields"
        ),
    }
    status = F.coalesce(
        *[F.when(reason.isNotNull(), name) for name, reason in reasons.items()],
        F.lit(LOADED),
    )
    return files.join(file_stats, "file_id", "left").select(
        "file_id",
        "uri",
        "sha256",
        F.coalesce("n_records", F.lit(0)).alias("n_records"),
        status.alias("status"),
        F.coalesce(*reasons.values()).alias("reason"),
    )


def _mark_duplicate_files(
    file_statuses: DataFrame, load_history: DataFrame | None
) -> DataFrame:
    """Mark valid files as `repeat` if their content is already loaded or appears under a lower `file_id`."""
    is_loaded = F.col("status") == LOADED
    first_occurrences = (
        file_statuses.filter(is_loaded)
        .groupBy("sha256")
        .agg(F.min("file_id").alias("file_id"))
    )
    if load_history is not None:
        first_occurrences = first_occurrences.join(
            load_history.filter(is_loaded), "sha256", "left_anti"
        )
    flagged_df = file_statuses.join(
        first_occurrences.select("file_id", F.lit(True).alias("is_first")),
        "file_id",
        "left",
    )
    status = F.when(is_loaded & F.col("is_first").isNull(), REPEAT).otherwise(
        F.col("status")
    )
    return flagged_df.withColumn("status", status).drop("is_first")


def _with_id_ranges(file_statuses: DataFrame, last_id: int) -> DataFrame:
    """Add `n_added` and `id_before`: a file's rows get the `n_added` IDs that follow `id_before`."""
    batches = file_statuses.withColumn(
        "n_added", F.when(F.col("status") == LOADED, F.col("n_records")).otherwise(0)
    )
    return allocate_id_ranges(batches, ["file_id"], "n_added", "id_before", last_id)


def _assign_row_ids(typed_df: DataFrame, loads: DataFrame) -> DataFrame:
    joined_df = lookup_join(
        typed_df,
        loads.filter("n_added > 0").select("file_id", "id_before"),
        ["file_id"],
    )
    return joined_df.withColumn("id", F.col("id_before") + F.col("record_no"))
