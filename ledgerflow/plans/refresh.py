"""Load strategies that refresh the typed table from raw string rows and quarantine invalid rows.

Every job reads and parses its input once, writes the rejected rows, with their original text and a
`reason`, to `rejects`, and updates the typed table in a single commit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.expenses import (
    CURATED,
    DOCUMENT_KEY,
    SOURCE_FIELDS,
    TYPED_FIELDS,
    TYPED_NAMES,
    has_document_id,
)
from ledgerflow.functions.parsing import parse_integer, text_or_empty
from ledgerflow.operators.columns import flatten, struct_of
from ledgerflow.operators.keys import last_per_key, number_rows
from ledgerflow.operators.validation import (
    validate_types,
    materialize_by_reason,
    select_typed_values,
    apply_types_materialized,
    type_error_reason,
)
from ledgerflow.sinks import AppendSink, Label, Table
from ledgerflow.sources.pages import ScanTraversal
from ledgerflow.spec import Field, TableSpec, text_fields
from ledgerflow.storage import materialize

CURATED_ROWS = TableSpec((Field("row_no", "bigint"), *TYPED_FIELDS))
CURATED_DOCUMENTS = TableSpec(
    (
        Field("id", "bigint"),
        *text_fields([*DOCUMENT_KEY, "merge_action"]),
        *TYPED_FIELDS,
    ),
    identity="id",
)
CURATED_FROM_API = CURATED.with_fields(Field("scan_id", "bigint"))


class InvalidRowError(ValueError):
    """Raised when a row fails type validation in an all-or-nothing load."""


def curate(
    export: DataFrame, table: Table, rejects: Table, label: Label | None = None
) -> None:
    """Append the rows of `export` that pass type validation, and write the rest to `rejects`."""
    if table.create().has(label) and rejects.has(label):
        return
    passthrough_columns = [
        name
        for name in table.read().columns
        if name in export.columns and name not in TYPED_NAMES
    ]
    validation = apply_types_materialized(export, TYPED_FIELDS, passthrough_columns)
    with rejects.appending(validation.rejected, label):
        table.append(validation.accepted, label)


def append_export(
    export: DataFrame, table: AppendSink, label: Label | None = None
) -> None:
    """Append all rows of `export` with new ids in `row_no` order. If any row is invalid, raise and append nothing."""
    if table.create().has(label):
        return
    typed_df = select_typed_values(
        validate_types(export.select("row_no", *TYPED_NAMES), TYPED_FIELDS)
    )
    if (
        first_invalid := typed_df.filter("bad_fields != ''")
        .agg(F.min(F.struct("row_no", "bad_fields")))
        .first()[0]
    ):
        raise InvalidRowError(
            f"row {first_invalid.row_no} has invalid values in {first_invalid.bad_fields}"
        )
    with table.begin(label) as transaction:
        transaction.append(
            number_rows(
                typed_df.drop("bad_fields"), ["row_no"], after=transaction.last_id
            )
        )


def merge_export(export: DataFrame, table: Table, rejects: Table) -> None:
    """Merge a full export into a `CURATED_DOCUMENTS` table, so it contains exactly the export's documents.

    The last valid row per document wins. Existing documents keep their id, new ones get ids in
    export order, and missing ones are deleted. `merge_action` records what this merge did to each row.
    """
    reason = F.when(~has_document_id(), "no_document").otherwise(type_error_reason())
    validated_df = validate_types(export, TYPED_FIELDS).withColumn("reason", reason)
    validation = materialize_by_reason(
        validated_df, [*DOCUMENT_KEY, "row_no", "typed"], export.drop("reason").columns
    )
    keyed_df = validation.accepted.select(
        "idedocumento",
        text_or_empty("numparcela").alias("numparcela"),
        "row_no",
        "typed",
    )
    latest_df = last_per_key(keyed_df, DOCUMENT_KEY, ["row_no"])

    with table.create().begin() as transaction, rejects.appending(validation.rejected):
        if transaction.n_folders():
            existing_df = transaction.read().select(
                *DOCUMENT_KEY, "id", struct_of(TYPED_NAMES).alias("before")
            )
            joined_df = materialize(
                latest_df.join(existing_df, list(DOCUMENT_KEY), "left")
            )
            action = F.when(
                F.col("typed").eqNullSafe(F.col("before")), "kept"
            ).otherwise("updated")
            matched_df = joined_df.filter("id IS NOT NULL").withColumn(
                "merge_action", action
            )
            transaction.overwrite(flatten(matched_df, "typed"))
            latest_df = joined_df.filter("id IS NULL").drop("id", "before")
        new_df = number_rows(latest_df, ["row_no"], after=transaction.last_id)
        transaction.append(
            flatten(new_df, "typed").withColumn("merge_action", F.lit("inserted"))
        )


def replace_years(
    export: DataFrame, table: Table, rejects: Table, years: Sequence[int]
) -> None:
    """Overwrite the given accounting `years` with their rows from `export`, without reusing any ids.

    The first reload partitions the table by year. After that, other partitions are neither read nor rewritten.
    Rows whose year can't be parsed are also rejected.
    """
    years = [int(year) for year in years]
    if not years:
        return
    in_scope_df = export.filter(
        F.coalesce(parse_integer("numano").isin(years), F.lit(True))
    )
    validation = apply_types_materialized(in_scope_df, TYPED_FIELDS, ["row_no"])
    with table.create().begin() as transaction, rejects.appending(validation.rejected):
        retained_df = transaction.take_out("numano", years).filter(
            F.coalesce(~F.col("numano").isin(years), F.lit(True))
        )
        new_df = number_rows(validation.accepted, ["row_no"], after=transaction.last_id)
        transaction.append(retained_df.unionByName(new_df, allowMissingColumns=True))


def promote_raw(raw_df: DataFrame, table: AppendSink, rejects: Table) -> DataFrame:
    """Append each distinct expense from the raw table that isn't in the typed table yet.

    Expenses are deduplicated on their nine typed values. Returns `id` and `raw_id` for the appended rows,
    where `raw_id` is the smallest raw id among the expense's duplicates.
    """
    validation = apply_types_materialized(raw_df, TYPED_FIELDS, ["id"])
    with table.create().begin() as transaction, rejects.appending(validation.rejected):
        # One aggregation over the union finds the new expenses; duplicates are combined map-side before the shuffle.
        incoming_df = validation.accepted.select(
            *TYPED_NAMES, F.col("id").alias("raw_id")
        )
        existing_df = table.read().select(
            *TYPED_NAMES, F.lit(None).cast("string").alias("raw_id")
        )
        expenses_df = (
            incoming_df.union(existing_df)
            .groupBy(*TYPED_NAMES)
            .agg(
                F.min("raw_id").alias("raw_id"),
                F.bool_or(F.col("raw_id").isNull()).alias("is_stored"),
            )
        )
        new_df = number_rows(
            expenses_df.filter("NOT is_stored").drop("is_stored"),
            ["raw_id"],
            after=transaction.last_id,
        )
        transaction.append(new_df)
    return new_df.select("id", "raw_id")


def load_api(
    traversal: ScanTraversal,
    table: AppendSink,
    rejects: Table,
    failed_scans: Table,
    label: Label | None = None,
) -> None:
    """Deduplicate the records of the completed scans and append them in order of first occurrence.

    Pages shift during pagination and scans overlap, so the API returns some records more than once.
    """
    if table.create().has(label):
        return
    position_columns = ["scan_id", "page_no", "item_no"]
    records_df = traversal.records(SOURCE_FIELDS, first_scan_only=True)
    deduplicated_df = records_df.groupBy(*SOURCE_FIELDS).agg(
        F.min(F.struct(*position_columns)).alias("place")
    )
    with failed_scans.appending(traversal.failures(), label):
        validation = apply_types_materialized(
            flatten(deduplicated_df, "place"), TYPED_FIELDS, position_columns
        )
    with table.begin(label) as transaction, rejects.appending(
        validation.rejected, label
    ):
        transaction.append(
            number_rows(
                validation.accepted, position_columns, after=transaction.last_id
            )
        )
