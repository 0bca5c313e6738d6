"""Jobs that publish records to a topic directly from the executors."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.expenses import SOURCE_FIELDS
from ledgerflow.functions.identifiers import generate_secret, random_uuid
from ledgerflow.operators.messages import (
    encode_json,
    encode_pairs,
    format_pairs_from_arrays,
    format_pairs_from_columns,
)
from ledgerflow.sinks import Label, Table, Topic
from ledgerflow.sources.snapshots import AnySnapshots, unreadable_files
from ledgerflow.spec import TableSpec, text_fields

REPLAY_SECONDS = 60.0


def publish_snapshots(
    snapshots: AnySnapshots,
    topic: Topic,
    rejects: Table,
    label: Label | None = None,
    secret: str | None = None,
) -> None:
    """Publish each record as `name:value` text, with its source file's columns and a new random id.

    Unreadable files go to `rejects`.
    """
    message_id = random_uuid(secret or generate_secret(), "file_id", "record_no")
    payload = encode_pairs(
        message_id, format_pairs_from_arrays("own_names", "own_values")
    )
    with rejects.appending(unreadable_files(snapshots), label):
        topic.publish(
            snapshots.records([], own_fields=True).select(payload.alias("msg_value")),
            label,
        )


def publish_snapshots_as_json(
    snapshots: AnySnapshots,
    topic: Topic,
    rejects: Table,
    label: Label | None = None,
    secret: str | None = None,
) -> None:
    """Like `publish_snapshots`, but serialize the source fields as JSON, which safely encodes any value."""
    with rejects.appending(unreadable_files(snapshots), label):
        publish_json(
            snapshots.records(SOURCE_FIELDS),
            topic,
            SOURCE_FIELDS,
            ["file_id", "record_no"],
            label,
            secret,
        )


def publish_json(
    df: DataFrame,
    topic: Topic,
    columns: Sequence[str],
    key_columns: Sequence[str],
    label: Label | None = None,
    secret: str | None = None,
) -> None:
    """Publish the given string columns as JSON objects, each with a new random `id`.

    `key_columns` uniquely identify a row. Ids are assigned by the producer, never the consumer, so that
    a message delivered twice is stored only once.
    """
    with_id_df = df.withColumn(
        "id", random_uuid(secret or generate_secret(), *key_columns)
    )
    publish_table(with_id_df, topic, TableSpec(text_fields(["id", *columns])), label)


def publish_table(
    df: DataFrame, topic: Topic, spec: TableSpec, label: Label | None = None
) -> None:
    """Publish rows of any table as JSON objects that a consumer can deserialize losslessly."""
    topic.publish(df.select(encode_json(spec.fields).alias("msg_value")), label)


def replay(
    df: DataFrame,
    topic: Topic,
    columns: Sequence[str],
    key_columns: Sequence[str],
    passes: int = 1,
) -> DataFrame:
    """Publish every row `passes` times as `name:value` text, with new ids on each pass.

    Returns `pass_no`, the key columns, `message_id` and `body` for each published message.
    """
    if passes < 1:
        raise ValueError("passes must be at least 1")
    bodies_df = df.select(
        *key_columns, format_pairs_from_columns(columns).alias("body")
    )
    repeated_df = bodies_df.withColumn(
        "pass_no", F.explode(F.sequence(F.lit(1), F.lit(passes)))
    )
    message_id = random_uuid(generate_secret(), "pass_no", *key_columns).alias(
        "message_id"
    )
    messages_df = repeated_df.select("pass_no", *key_columns, message_id, "body")
    topic.publish(
        messages_df.select(encode_pairs("message_id", "body").alias("msg_value"))
    )
    return messages_df


def replay_for(
    df: DataFrame,
    topic: Topic,
    columns: Sequence[str],
    key_columns: Sequence[str],
    seconds: float = REPLAY_SECONDS,
    clock: Callable[[], float] = time.monotonic,
) -> int:
    """Replay full passes until `seconds` have elapsed, and return the number of passes.

    The deadline is only checked between passes, so it never leaves a partial pass in the topic.
    """
    deadline = clock() + seconds
    passes = 0
    while passes == 0 or clock() <= deadline:
        replay(df, topic, columns, key_columns)
        passes += 1
    return passes
