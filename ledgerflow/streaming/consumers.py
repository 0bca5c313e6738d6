"""Consumers that upsert a topic's messages into a keyed table.

The table's version columns resolve conflicts between messages with the same key, so batch boundaries,
late messages and replayed batches don't change the result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.expenses import MESSAGE_ORDER, TYPED_FIELDS, TYPED_NAMES
from ledgerflow.operators.messages import decode_any, decode_json, restore_types
from ledgerflow.operators.validation import (
    validate_types,
    select_typed_values,
    type_error_reason,
)
from ledgerflow.plans.delivery import skipping_refused
from ledgerflow.sinks import KeyedSink, Label, Table, Topic
from ledgerflow.spec import Field, TableSpec
from ledgerflow.streaming.runner import for_each_batch

Decoder = Callable[[DataFrame, TableSpec], DataFrame]

CURATED_BY_MESSAGE = TableSpec(
    (Field("id"), Field("msg_time", "timestamp"), *TYPED_FIELDS),
    key=("id",),
    version=MESSAGE_ORDER,
)


def json_records(messages: DataFrame, spec: TableSpec) -> DataFrame:
    """Decode JSON messages into the columns and types of `spec`."""
    return restore_types(decode_json(messages, spec.names, spec.key), spec.fields)


def json_or_pair_records(messages: DataFrame, spec: TableSpec) -> DataFrame:
    """Decode JSON or `name:value` messages for a table of string columns keyed by `id`."""
    return decode_any(messages, spec.names)


def typed_claims(
    messages: DataFrame, spec: TableSpec = CURATED_BY_MESSAGE
) -> DataFrame:
    """Decode JSON claims into typed columns, setting a rejection `reason` if a value is invalid."""
    validated = validate_types(
        decode_json(messages, ["id", *TYPED_NAMES]), TYPED_FIELDS
    )
    return select_typed_values(
        validated.withColumn("reason", F.coalesce("reason", type_error_reason())).drop(
            "bad_fields"
        )
    )


def consume(
    topic: Topic,
    table: KeyedSink,
    rejects: Table,
    checkpoint: str,
    decode: Decoder = json_records,
    every: str | None = None,
) -> None:
    """Upsert the topic's messages into `table`, from the earliest offset or from the checkpoint.

    Messages that can't be stored go to `rejects` with their original bytes and a `reason`.
    """
    table.create()

    def process_batch(batch: DataFrame, label: Label) -> None:
        decoded = decode(batch, table.spec)
        # Persist so that both writes share one read of the topic; only rejected rows need their payload.
        decoded = decoded.withColumn(
            "msg_value", F.when(F.col("reason").isNotNull(), F.col("msg_value"))
        ).persist()
        accepted = decoded.filter("reason IS NULL")
        rejected = decoded.filter("reason IS NOT NULL")

        def write_sink_rejects(sink_rejects: DataFrame, label: Label | None) -> None:
            join_keys = ["msg_partition", "msg_offset"]
            rejects.append(
                batch.join(
                    sink_rejects.select(*join_keys, "reason").distinct(), join_keys
                ),
                label,
            )

        try:
            # Populate the cache first, or the concurrent writes would each decode the batch or hold cores while blocked.
            decoded.count()
            with (
                skipping_refused(accepted, table, write_sink_rejects, label),
                rejects.appending(rejected.select(*batch.columns, "reason"), label),
            ):
                table.upsert(accepted, label)
        finally:
            decoded.unpersist()

    for_each_batch(topic.stream(), checkpoint, process_batch, every)
