"""Topics backed by Kafka or by a folder of Parquet files with the same message envelope.

Both accept a DataFrame with a binary `msg_value`, and optionally `msg_key` and `headers`. Reads return
messages with `ENVELOPE_SCHEMA`.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators.ordered import ROW_BITS
from ledgerflow.sinks.tables import Label
from ledgerflow.spec import literal
from ledgerflow.storage import Location, to_safe_folder_name

ENVELOPE_SCHEMA = (
    "msg_offset bigint, msg_partition bigint, topic string, msg_time timestamp, time_type int,"
    " msg_key binary, msg_value binary, headers array<struct<key: string, value: binary>>"
)
KAFKA_TO_ENVELOPE = (
    "offset AS msg_offset",
    "CAST(partition AS BIGINT) AS msg_partition",
    "topic",
    "timestamp AS msg_time",
    "timestampType AS time_type",
    "key AS msg_key",
    "value AS msg_value",
    "headers",
)
# Cap the micro-batch size so that a failure during a large backlog reprocesses only one batch.
KAFKA_READ_OPTIONS = {
    "startingOffsets": "earliest",
    "includeHeaders": "true",
    "maxOffsetsPerTrigger": "500000000",
}
FOLDER_READ_OPTIONS = {"maxBytesPerTrigger": str(512 << 30)}
KAFKA_WRITE_OPTIONS = {"kafka.max.block.ms": "5000", "kafka.acks": "all"}
_PARTITIONS_PER_PUBLISH = 1_000_000


class KafkaTopic:
    """The Kafka topic `name`. `options` are passed to Spark's Kafka connector, which must be on the classpath."""

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        common_options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            **(options or {}),
        }
        self.read_options = {**KAFKA_READ_OPTIONS, "subscribe": name, **common_options}
        self.write_options = {**KAFKA_WRITE_OPTIONS, "topic": name, **common_options}

    def create(self) -> Self:
        """No-op: Kafka topics are created by the brokers or their administrators."""
        return self

    def publish(self, payloads: DataFrame, label: Label | None = None) -> None:
        """Send each payload at least once; the job fails if the brokers don't acknowledge one."""
        messages = _with_key_and_headers(payloads).toDF("key", "value", "headers")
        messages.write.format("kafka").options(**self.write_options).save()

    def read(self) -> DataFrame:
        return (
            self.spark.read.format("kafka")
            .options(**self.read_options)
            .load()
            .selectExpr(*KAFKA_TO_ENVELOPE)
        )

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(**self.read_options)
        return reader.load().selectExpr(*KAFKA_TO_ENVELOPE)


class FolderTopic:
    """A topic stored at `location`, which may also be a single Parquet file of archived messages.

    `options` are passed to Spark's file stream source; `maxBytesPerTrigger` limits the micro-batch size.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        name: str = "expense_claims",
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.location = Location(spark, location)
        self.name = name
        self._options = {"recursiveFileLookup": "true", **(options or {})}

    def create(self) -> Self:
        """Create the topic if it doesn't exist."""
        if not self.location.exists():
            self.location.make_folder()
        return self

    def publish(self, payloads: DataFrame, label: Label | None = None) -> None:
        """Publish all payloads atomically. Publishing again with the same label is a no-op.

        Each write task uses its own topic partition, so offsets need no coordination.
        """
        name = (
            f"{to_safe_folder_name(label.writer)}-{label.number}"
            if label
            else uuid.uuid4().hex
        )
        target = self.location / f"publish-{name}"
        if target.exists():
            return
        self.location.make_folder()
        first_partition = _PARTITIONS_PER_PUBLISH * sum(
            n.startswith("publish-") for n in self.location.names()
        )
        messages = (
            _with_key_and_headers(payloads)
            .selectExpr("*", "monotonically_increasing_id() AS place")
            .selectExpr(
                f"place & {(1 << ROW_BITS) - 1}L AS msg_offset",
                f"{first_partition}L + shiftright(place, {ROW_BITS}) AS msg_partition",
                f"{literal(self.name)} AS topic",
                "current_timestamp() AS msg_time",
                "0 AS time_type",
                "msg_key",
                "msg_value",
                "headers",
            )
        )
        staging = self.location / f"_draft-{uuid.uuid4().hex}"
        messages.write.parquet(staging.uri)
        staging.rename_to(target)

    def read(self) -> DataFrame:
        return (
            self.spark.read.schema(ENVELOPE_SCHEMA)
            .options(**self._options)
            .parquet(self.location.uri)
        )

    def stream(self) -> DataFrame:
        return stream_parquet(
            self.spark, self.location.uri, ENVELOPE_SCHEMA, **self._options
        )


def _with_key_and_headers(payloads: DataFrame) -> DataFrame:
    types = {
        "msg_key": "binary",
        "msg_value": "binary",
        "headers": "array<struct<key: string, value: binary>>",
    }
    input_columns = {"msg_value", *payloads.columns}
    return payloads.selectExpr(
        *[
            f"CAST({name if name in input_columns else 'NULL'} AS {sql_type}) AS {name}"
            for name, sql_type in types.items()
        ]
    )


def stream_parquet(
    spark: SparkSession, location: str, schema: str, **options: str
) -> DataFrame:
    """Stream the Parquet files at `location` as they arrive, oldest first."""
    source = Location(spark, location)
    folder, _, name = source.uri.rpartition("/")
    # The file source requires a folder or a glob, so match a single file with a glob.
    path = f"{folder}/{{{name}}}" if source.is_file() else source.uri
    default_options = {} if "maxFilesPerTrigger" in options else FOLDER_READ_OPTIONS
    return (
        spark.readStream.schema(schema)
        .options(**{**default_options, **options})
        .parquet(path)
    )
