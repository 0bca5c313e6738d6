"""Reconcile pairs of datasets that should contain the same claims.

The two sides are unioned and aggregated instead of joined, so each is shuffled once and partial
aggregation collapses duplicates before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.expenses import (
    DOCUMENT_KEY,
    MESSAGE_ORDER_NAMES,
    SOURCE_FIELDS,
    TYPED_FIELDS,
    TYPED_NAMES,
    has_document_id,
    total,
)
from ledgerflow.functions.parsing import text_or_empty
from ledgerflow.operators.columns import get_changed_fields, struct_of
from ledgerflow.operators.filters import match_filters
from ledgerflow.operators.joins import LookupTable, lookup_join
from ledgerflow.operators.messages import decode_json
from ledgerflow.operators.validation import apply_types
from ledgerflow.sources.pages import ScanTraversal
from ledgerflow.spec import quoted
from ledgerflow.storage import materialize


def compare_multisets(
    left: DataFrame, right: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Count each distinct row of `names` on both sides as `n_left` and `n_right`, with their minimum as `n_matched`."""
    columns = [quoted(name) for name in names]
    combined_df = left.selectExpr(*columns, "true AS is_left").union(
        right.selectExpr(*columns, "false AS is_left")
    )
    counts = combined_df.groupBy(*columns).agg(
        F.count_if("is_left").alias("n_left"),
        F.count_if(~F.col("is_left")).alias("n_right"),
    )
    return counts.withColumn("n_matched", F.least("n_left", "n_right"))


def diff_exports(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the `added`, `removed` and `changed` documents, comparing the last row per document in each export."""

    def select_documents(export: DataFrame, side: str) -> DataFrame:
        return export.filter(has_document_id()).select(
            "idedocumento",
            text_or_empty("numparcela").alias("numparcela"),
            F.lit(side).alias("side"),
            "row_no",
            struct_of(SOURCE_FIELDS).alias("claim"),
        )

    def get_latest_claim(side: str):
        return F.max_by("claim", F.when(F.col("side") == side, F.col("row_no"))).alias(
            side
        )

    pairs = (
        select_documents(old, "old")
        .union(select_documents(new, "new"))
        .groupBy(*DOCUMENT_KEY)
        .agg(get_latest_claim("old"), get_latest_claim("new"))
    )
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .otherwise("changed")
    )
    return pairs.filter("NOT old <=> new").select(
        *DOCUMENT_KEY,
        change_type.alias("change_type"),
        F.when(
            change_type == "changed",
            F.array_join(get_changed_fields("old", "new", SOURCE_FIELDS), ","),
        ).alias("changed_fields"),
        F.col("old.vlrliquido").alias("old_net"),
        F.col("new.vlrliquido").alias("new_net"),
    )


def reconcile_export_with_curated(export: DataFrame, curated: DataFrame) -> DataFrame:
    """Count matched, missing and surplus curated rows against the export's valid rows, per year and member card."""
    row_counts = compare_multisets(
        apply_types(export, TYPED_FIELDS).accepted, curated, TYPED_NAMES
    )
    n_matched = F.col("n_matched")
    net = F.col("vlrliquido")
    return row_counts.groupBy("numano", "nucarteiraparlamentar").agg(
        F.sum(n_matched).alias("n_matched"),
        F.sum(F.col("n_left") - n_matched).alias("n_missing"),
        F.sum(F.col("n_right") - n_matched).alias("n_surplus"),
        total(net * F.col("n_left")).alias("net_source"),
        total(net * F.col("n_right")).alias("net_stored"),
    )


def reconcile_topic_with_raw(messages: DataFrame, raw: DataFrame) -> DataFrame:
    """Compare each id's raw row with its latest valid message: `current`, `stale`, `not_stored` or `not_published`."""
    claim = struct_of(SOURCE_FIELDS).alias("claim")
    valid_messages = decode_json(messages, ["id", *SOURCE_FIELDS]).filter(
        "reason IS NULL"
    )
    published_df = valid_messages.select(
        "id", claim, struct_of(MESSAGE_ORDER_NAMES).alias("turn")
    )
    pairs = (
        published_df.unionByName(raw.select("id", claim), allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.max_by("claim", "turn").alias("latest"),
            F.any_value(F.when(F.col("turn").isNull(), F.col("claim")), True).alias(
                "stored"
            ),
            F.count("turn").alias("n_messages"),
        )
    )
    exists_in_both = F.col("latest").isNotNull() & F.col("stored").isNotNull()
    status = (
        F.when(F.col("stored").isNull(), "not_stored")
        .when(F.col("latest").isNull(), "not_published")
        .when(F.col("latest").eqNullSafe(F.col("stored")), "current")
        .otherwise("stale")
    )
    n_differing = F.when(
        exists_in_both, F.size(get_changed_fields("latest", "stored", SOURCE_FIELDS))
    )
    return pairs.select(
        "id",
        status.alias("status"),
        "n_messages",
        n_differing.alias("n_fields_differing"),
    )


def reconcile_api_with_export(
    traversal: ScanTraversal, scans: DataFrame, export: DataFrame
) -> DataFrame:
    """Compare each finished scan's records with the export rows matching its filters, treating null as empty."""
    request = struct_of(["dataset", "table_name", "filters"]).alias("request")
    finished_scans = materialize(
        scans.select("scan_id", request).join(
            traversal.finished(), "scan_id", "left_semi"
        )
    )
    # Deduplicate scans so that identical requests are compared only once.
    first_scans = LookupTable(
        finished_scans.groupBy("request").agg(F.min("scan_id").alias("first_id")),
        ["request"],
    )
    requests = first_scans.table.selectExpr("first_id AS scan_id", "request.filters")
    # Hash each record to shuffle one digest instead of 29 columns.
    record_hash = F.unhex(
        F.sha2(F.to_json(F.array(*map(text_or_empty, SOURCE_FIELDS))), 256)
    ).alias("record")
    export_hashes = match_filters(
        export.withColumn("record", record_hash), requests, SOURCE_FIELDS, ["record"]
    )
    api_hashes = (
        traversal.only(requests).records(SOURCE_FIELDS).select("scan_id", record_hash)
    )
    row_counts = compare_multisets(api_hashes, export_hashes, ["scan_id", "record"])
    n_matched = F.col("n_matched")
    scan_counts = row_counts.groupBy("scan_id").agg(
        F.sum(n_matched).alias("n_matched"),
        F.sum(F.col("n_left") - n_matched).alias("n_only_api"),
        F.sum(F.col("n_right") - n_matched).alias("n_only_export"),
    )
    scan_results = lookup_join(
        first_scans.join(finished_scans),
        scan_counts.withColumnRenamed("scan_id", "first_id"),
        ["first_id"],
        "left",
    )
    return scan_results.drop("first_id", "request").fillna(0)
