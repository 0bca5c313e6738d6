"""Change data capture: keep a replica in sync with the monthly exports by publishing only changes to a topic.

The message key is the document key as a JSON pair. The value is the document's fields as a JSON object, or null
(a tombstone) if it was deleted, and the `run` header is the publish run's sequence number. The publisher diffs an
export against the topic's latest messages, so it has no separate state that could drift from the topic. The topic
must therefore retain the latest message per key, as a compacted Kafka topic does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.expenses import SOURCE_FIELDS, has_document_id
from ledgerflow.functions.parsing import text_or_empty
from ledgerflow.operators.keys import last_per_key
from ledgerflow.operators.messages import decode_json, encode_json
from ledgerflow.sinks import CatalogKeyedTable, KeyedTable, Label, Table, Topic
from ledgerflow.spec import Field, TableSpec, text_fields
from ledgerflow.storage import materialize_with_metrics
from ledgerflow.streaming.runner import for_each_batch

KEY = ("doc_number", "doc_part")
REPLICA = TableSpec(
    text_fields([*KEY, *SOURCE_FIELDS]), key=KEY, version=(Field("run", "int"),)
)


def publish_changes(export_df: DataFrame, topic: Topic, rejects: Table) -> None:
    """Publish a message for each document that a full export inserts, updates or deletes; none if it is unchanged.

    The last row per document wins. `rejects` is overwritten with this export's rows that have no document id.
    """
    key = F.to_json(F.array("idedocumento", text_or_empty("numparcela"))).cast("binary")
    encoded_df = export_df.filter(has_document_id()).select(
        "row_no",
        key.alias("msg_key"),
        encode_json(text_fields(SOURCE_FIELDS)).alias("msg_value"),
    )
    digest = F.sha2("msg_value", 256)
    published_df = (
        topic.create()
        .read()
        .filter(_parse_run_header().isNotNull() & F.col("msg_key").isNotNull())
    )
    last_published_df = published_df.groupBy("msg_key").agg(
        F.max(F.struct(_parse_run_header().alias("run"), digest.alias("digest"))).alias(
            "last"
        )
    )
    last_published_df, metrics = materialize_with_metrics(
        last_published_df, run=F.max("last.run")
    )

    joined_df = last_per_key(encoded_df, ["msg_key"], ["row_no"]).join(
        last_published_df, "msg_key", "full"
    )
    header = F.struct(
        F.lit("run").alias("key"),
        F.lit(str((metrics["run"] or 0) + 1)).cast("binary").alias("value"),
    )
    changes_df = joined_df.filter(~digest.eqNullSafe(F.col("last.digest")))
    rejects.overwrite(
        export_df.filter(~has_document_id()).withColumn("reason", F.lit("no_document"))
    )
    topic.publish(
        changes_df.select("msg_key", "msg_value", F.array(header).alias("headers"))
    )


def apply_changes(
    topic: Topic,
    replica: KeyedTable | CatalogKeyedTable,
    rejects: Table,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> None:
    """Apply the topic's upserts and deletes to a `REPLICA` table, from the earliest offset or the checkpoint.

    Messages for a key arrive in run order. The replica tracks which batches it has applied, so a replayed
    batch is a no-op and can't restore a deleted document. Messages that aren't valid changes go to `rejects`.
    """
    replica.create()

    def apply_batch(batch_df: DataFrame, label: Label) -> None:
        is_tombstone = F.col("msg_value").isNull()
        is_change = F.col("run").isNotNull() & F.concat(*KEY).isNotNull()
        reason = F.when(~is_change, "not_a_change").when(~is_tombstone, F.col("reason"))
        validated_df = with_document_and_run(
            decode_json(batch_df, SOURCE_FIELDS, ["idedocumento"])
        ).withColumns(
            {
                "reason": reason,
                "is_withdrawal": is_tombstone,
                "msg_value": F.when(reason.isNotNull(), batch_df.msg_value),
            }
        )
        changes_df = validated_df.persist().filter("reason IS NULL")
        try:
            # count() populates the cache for both writes. Without deletes, the replica deduplicates by version itself.
            deletes_df = None
            if changes_df.filter("is_withdrawal").count():
                latest_df = last_per_key(changes_df, KEY, ["run"])
                changes_df, deletes_df = latest_df.filter(
                    "NOT is_withdrawal"
                ), latest_df.filter("is_withdrawal")
            with rejects.appending(
                validated_df.filter("reason IS NOT NULL").select(
                    *batch_df.columns, "reason"
                ),
                label,
            ):
                replica.upsert(changes_df, label, delete=deletes_df)
        finally:
            validated_df.unpersist()

    for_each_batch(topic.stream(), checkpoint, apply_batch, trigger_interval)


def with_document_and_run(messages_df: DataFrame) -> DataFrame:
    """Add the `KEY` and `run` columns parsed from each message's key and headers, or null where missing."""
    key_parts = F.from_json(F.col("msg_key").cast("string"), "array<string>")
    return messages_df.withColumns(
        {
            **{name: F.get(key_parts, index) for index, name in enumerate(KEY)},
            "run": _parse_run_header(),
        }
    )


def _parse_run_header() -> Column:
    return (
        F.get(F.filter("headers", lambda header: header["key"] == "run"), 0)["value"]
        .cast("string")
        .try_cast("int")
    )
