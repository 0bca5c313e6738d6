"""Streaming jobs that append messages to Parquet exactly once using Spark's built-in file sink."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerflow.functions.dates import utc_date
from ledgerflow.operators.messages import decode_json
from ledgerflow.storage import Location
from ledgerflow.streaming.runner import start_stream


def archive_messages(
    messages: DataFrame, folder: str, every: str | None = None
) -> DataFrame:
    """Archive all raw messages, partitioned by the UTC date of `msg_time`, and return the archive."""
    return _append_to_parquet(
        messages.withColumn("msg_day", utc_date("msg_time")), folder, every, "msg_day"
    )


def keep_dead_letters(
    messages: DataFrame, folder: str, every: str | None = None
) -> DataFrame:
    """Write messages that the JSON consumer rejects to a dead-letter table, with their raw payload and a `reason`."""
    return _append_to_parquet(
        decode_json(messages, ["id"]).filter("reason IS NOT NULL").drop("id"),
        folder,
        every,
    )


def _append_to_parquet(
    stream: DataFrame, folder: str, every: str | None, *partition_by: str
) -> DataFrame:
    output = Location(stream.sparkSession, f"{folder}/messages")
    # Rebalance for evenly sized files: coalesce a day's rows from many tasks and split skewed days.
    writer = (
        stream.hint("rebalance", *partition_by)
        .writeStream.format("parquet")
        .partitionBy(*partition_by)
    )
    start_stream(
        writer.option("path", output.uri), f"{folder}/checkpoint", every
    ).awaitTermination()
    return stream.sparkSession.read.schema(stream.schema).parquet(output.uri)
