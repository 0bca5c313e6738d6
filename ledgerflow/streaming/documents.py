"""Streaming jobs for resent claims: document deduplication and a change log of corrections.

Messages may arrive arbitrarily late; the results still follow message order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.expenses import (
    DOCUMENT_KEY,
    MESSAGE_ORDER,
    MESSAGE_ORDER_NAMES,
    SOURCE_FIELDS,
    has_document_id,
)
from ledgerflow.functions.parsing import text_or_empty
from ledgerflow.operators.columns import flatten, struct_of
from ledgerflow.operators.joins import lookup_join
from ledgerflow.operators.ordered import previous_max
from ledgerflow.sinks import Label, Table
from ledgerflow.spec import Field, TableSpec, text_fields
from ledgerflow.streaming.runner import AggregatingJob, accepted_messages, commit_state


class FirstDocuments(AggregatingJob):
    """Keep the first message for each document, with counts of its messages and distinct ids."""

    FIRST = (*MESSAGE_ORDER, *text_fields(["id", "vlrliquido"]))
    TABLE = "documents"
    SPEC = TableSpec(
        (
            *text_fields(DOCUMENT_KEY),
            *FIRST,
            Field("n_messages", "bigint"),
            Field("n_ids", "bigint"),
        ),
        key=DOCUMENT_KEY,
    )

    def prepare(self, stream: DataFrame) -> DataFrame:
        claims = accepted_messages(stream, [*DOCUMENT_KEY, "vlrliquido"]).filter(
            has_document_id()
        )
        claims = claims.withColumn("numparcela", text_or_empty("numparcela"))
        messages = claims.select(
            *DOCUMENT_KEY, struct_of(field.name for field in self.FIRST).alias("first")
        )
        # Keep one state row per document and id, so that row size doesn't grow with a document's ids.
        new_ids = claims.select(*DOCUMENT_KEY, "id").dropDuplicates()
        aggregated = (
            messages.unionByName(new_ids, allowMissingColumns=True)
            .groupBy(*DOCUMENT_KEY)
            .agg(
                F.min("first").alias("first"),
                F.count("first").alias("n_messages"),
                F.count("id").alias("n_ids"),
            )
        )
        return flatten(aggregated, "first")

    def result(self) -> DataFrame:
        return self.table.read().select(
            *DOCUMENT_KEY, "id", "msg_time", "vlrliquido", "n_messages", "n_ids"
        )


class Corrections(AggregatingJob):
    """Log the field-level changes between consecutive messages with the same id.

    A late message can fall between any two versions, so all versions are kept in a table; the state store only tracks
    seen offsets. Each batch orders the versions of its resent ids, in blocks distributed across tasks.
    """

    TABLE = "log"
    SPEC = TableSpec(
        (
            *MESSAGE_ORDER[1:],
            Field("id"),
            Field(
                "changes",
                "array<struct<field:string,old_value:string,new_value:string>>",
            ),
        ),
        key=MESSAGE_ORDER_NAMES[1:],
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.versions = Table(spark, f"{folder}/versions")

    def prepare(self, stream: DataFrame) -> DataFrame:
        claims = accepted_messages(stream, SOURCE_FIELDS).select(
            "id", *MESSAGE_ORDER_NAMES, *SOURCE_FIELDS
        )
        return claims.dropDuplicates(list(self.SPEC.key))

    def process(self, batch: DataFrame, label: Label) -> None:
        if self.versions.has(label):
            commit_state(batch)
        self.versions.append(batch.selectExpr("*", f"{label.number}L AS batch"), label)
        if not self.table.has(label):
            self.table.upsert(self._changed_entries(label.number), label)

    def _changed_entries(self, batch_id: int) -> DataFrame:
        """Return the change log rows for a batch's messages and their immediate successors."""
        versions = self.versions.read()
        incoming_ids = (
            versions.filter(F.col("batch") == batch_id).select("id").distinct()
        )
        resent_ids = (
            lookup_join(versions.select("id"), incoming_ids, ["id"])
            .groupBy("id")
            .count()
            .filter("count > 1")
            .select("id")
        )
        version = struct_of([*MESSAGE_ORDER_NAMES, "batch", *SOURCE_FIELDS]).alias(
            "after"
        )
        histories = lookup_join(versions, resent_ids, ["id"]).select(
            "id", *MESSAGE_ORDER_NAMES, version
        )
        version_pairs = previous_max(
            histories, ["id"], MESSAGE_ORDER_NAMES, {"before": F.col("after")}
        )
        version_pairs = version_pairs.filter(
            f"before IS NOT NULL AND {batch_id} IN (before.batch, after.batch)"
        )
        changes_sql = ", ".join(
            f"IF(before.{name} <=> after.{name}, NULL,"
            f" struct('{name}' AS field, before.{name} AS old_value, after.{name} AS new_value))"
            for name in SOURCE_FIELDS
        )
        return version_pairs.selectExpr(
            "after.msg_partition",
            "after.msg_offset",
            "id",
            f"array_compact(array({changes_sql})) AS changes",
        )

    def result(self) -> DataFrame:
        change_log = self.table.read().select(*self.SPEC.key, "id", F.inline("changes"))
        return change_log.select(
            *self.SPEC.key, "field", "id", "old_value", "new_value"
        )
