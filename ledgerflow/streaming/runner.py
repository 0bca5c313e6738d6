"""Run streaming queries, either once over the available data or continuously at a fixed trigger interval."""

from __future__ import annotations

import json
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerflow.operators.messages import decode_json
from ledgerflow.sinks import KeyedTable, Label
from ledgerflow.spec import TableSpec
from ledgerflow.storage import Location, scratch_scope

# State that grows with the number of ids is kept on disk, and each batch checkpoints only its changes.
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# By default `conf.set` rejects core settings, such as `spark.checkpoint.dir`, that a builder may set on a session.
_REJECT_CORE_CONFS_KEY = "spark.sql.legacy.setCommandRejectsSparkCoreConfs"


def start_stream(
    writer: DataStreamWriter, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Process the data available since the checkpoint, or keep running at the interval `every`, such as `1 minute`."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def for_each_batch(
    stream: DataFrame,
    checkpoint: str,
    process: Callable[[DataFrame, Label], None],
    every: str | None = None,
    state_settings: Mapping[str, str] | None = None,
) -> None:
    """Call `process` for each micro-batch with a label that is stable across replays.

    The label includes the query id from the checkpoint. A query with a new checkpoint restarts its
    batch ids at 0, and must not be mistaken for a replay of the old one.

    For a streaming aggregation, pass `state_settings`; each batch then contains the updated groups.
    """
    spark = stream.sparkSession
    metadata = Location(spark, checkpoint) / "metadata"

    def process_with_label(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            process(
                batch,
                Label(f"stream {json.loads(metadata.read_text())['id']}", batch_id),
            )

    stream = _with_settings(stream, state_settings) if state_settings else stream
    writer = stream.writeStream.outputMode("update" if state_settings else "append")
    start_stream(
        writer.foreachBatch(process_with_label), checkpoint, every
    ).awaitTermination()


def _with_settings(stream: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Return the stream in an isolated session, so that `settings` don't affect other queries."""
    spark = stream.sparkSession
    view = f"stream_{uuid.uuid4().hex}"
    session = spark.newSession()
    session.conf.set(_REJECT_CORE_CONFS_KEY, "false")
    inherited = session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        if inherited.get(key) != value and key != _REJECT_CORE_CONFS_KEY:
            session.conf.set(key, value)
    stream.createGlobalTempView(view)
    try:
        return session.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)


def commit_state(batch: DataFrame) -> None:
    """Force evaluation of a replayed batch, since Spark only commits state when the batch is computed."""
    batch.write.format("noop").save(mode="append")


def accepted_messages(messages: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the valid JSON messages that have an id, decoding only `id` and the fields in `names`."""
    return decode_json(messages, ["id", *names]).filter("reason IS NULL")


class StreamJob(ABC):
    """Base class for streaming jobs that keep their checkpoint, state and output under one folder."""

    # Set by jobs whose `prepare` aggregates.
    state_settings: Mapping[str, str] | None = None

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.checkpoint = f"{folder}/checkpoint"

    def run(self, stream: DataFrame, every: str | None = None) -> DataFrame:
        """Consume `stream`, resuming from the checkpoint, and return the current result."""
        for_each_batch(
            self.prepare(stream),
            self.checkpoint,
            self.process,
            every,
            self.state_settings,
        )
        return self.result()

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `process`."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, label: Label) -> None:
        """Write one micro-batch. Must be idempotent for a given label."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's stored output."""


class AggregatingJob(StreamJob):
    """Base class for jobs that aggregate in Spark's state store and upsert the groups updated by each batch.

    There is no watermark, so late messages are never dropped. The number of state stores is fixed when the
    checkpoint is created; it is the session's shuffle partitions unless `state_partitions` is set before the first run.
    """

    TABLE: str
    SPEC: TableSpec
    # Set for tables that stay small regardless of message volume.
    N_BUCKETS: int | None = None
    state_partitions: int | None = None
    state_on_disk = True

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = KeyedTable(
            spark, f"{folder}/{self.TABLE}", self.SPEC, self.N_BUCKETS
        ).create()

    @property
    def state_settings(self) -> Mapping[str, str]:
        n_stores = self.state_partitions or self.spark.conf.get(
            "spark.sql.shuffle.partitions"
        )
        return {
            "spark.sql.shuffle.partitions": str(n_stores),
            **(_ROCKSDB_STATE_SETTINGS if self.state_on_disk else {}),
        }

    def process(self, batch: DataFrame, label: Label) -> None:
        if self.table.has(label):
            commit_state(batch)
        else:
            self.table.upsert(batch, label)

    def result(self) -> DataFrame:
        return self.table.read()
