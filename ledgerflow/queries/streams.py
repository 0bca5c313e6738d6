"""Streaming jobs, each run from the start of its source until all available data is processed."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.expenses import RAW, SOURCE_FIELDS
from ledgerflow.operators.messages import decode_pairs
from ledgerflow.plans import publishing, recovery, replication
from ledgerflow.queries import tables
from ledgerflow.sinks import KeyedTable, Topic
from ledgerflow.sinks.topics import stream_parquet
from ledgerflow.sources.downloads import DOWNLOADS_SCHEMA
from ledgerflow.spec import Field, TableSpec
from ledgerflow.storage import scratch_path
from ledgerflow.streaming import (
    archive,
    consumers,
    documents,
    monitors,
    snapshots,
    spending,
)
from ledgerflow.streaming.runner import StreamJob

_EVENT_VALUES = (
    Field("ts", "timestamp_ntz"),
    Field("user_id", "bigint"),
    Field("event_type"),
    Field("value", "double"),
    Field("props"),
)
EVENTS = TableSpec(
    (Field("event_id", "bigint"), *_EVENT_VALUES),
    key=("event_id",),
    version=_EVENT_VALUES,
)


def _consume(
    spark: SparkSession, topic: Topic, table: KeyedTable, decode: consumers.Decoder
) -> DataFrame:
    consumers.consume(
        topic,
        table,
        tables.new_rejects(spark),
        scratch_path(spark, "checkpoint"),
        decode,
    )
    return table.read()


def _run_streaming_job(
    job: type[StreamJob], spark: SparkSession, data_dir: str, *settings
) -> DataFrame:
    return job(spark, scratch_path(spark, "stream"), *settings).run(
        tables.topic(spark, data_dir).stream()
    )


def stream_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic's JSON messages into the raw table, keeping the latest message per id."""
    return _consume(
        spark,
        tables.topic(spark, data_dir),
        tables.seed_raw_table(spark, data_dir),
        consumers.json_records,
    )


def stream_any_format_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `stream_to_raw`, for a topic that mixes JSON with `name:value` text."""
    return _consume(
        spark,
        tables.topic(spark, data_dir),
        tables.seed_raw_table(spark, data_dir),
        consumers.json_or_pair_records,
    )


def stream_to_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest valid message per id into a curated table, and quarantine invalid messages."""
    table = tables.new_keyed_table(spark, consumers.CURATED_BY_MESSAGE)
    return _consume(spark, tables.topic(spark, data_dir), table, consumers.typed_claims)


def snapshot_to_raw_via_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export into the raw table through a JSON topic, in two batches.

    The consumer stops after the first batch and resumes from its checkpoint for the second.
    """
    export = tables.export(spark, data_dir)
    topic = tables.new_topic(spark)
    table = tables.new_keyed_table(spark, RAW)
    rejects = tables.new_rejects(spark)
    checkpoint = scratch_path(spark, "checkpoint")
    in_first_batch = (
        F.col("row_no")
        <= export.agg(F.percentile_approx("row_no", 0.5, 100)).first()[0]
    )
    for batch in (export.filter(in_first_batch), export.filter(~in_first_batch)):
        publishing.publish_json(
            tables.ensure_parallelism(batch), topic, SOURCE_FIELDS, ["row_no"]
        )
        consumers.consume(topic, table, rejects, checkpoint)
    return table.read()


def load_other_table_by_spec(
    spark: SparkSession, data_dir: str, name: str = "events", spec: TableSpec = EVENTS
) -> DataFrame:
    """Publish, consume and upsert any table, given only its `TableSpec`."""
    topic = tables.new_topic(spark)
    publishing.publish_table(
        tables.ensure_parallelism(tables.read_table(spark, data_dir, name)), topic, spec
    )
    return _consume(
        spark, topic, tables.new_keyed_table(spark, spec), consumers.json_records
    )


def replicate_export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate last month's documents, then this month's changes, and return every document ever published."""
    topic = tables.new_topic(spark)
    replica = tables.new_keyed_table(spark, replication.REPLICA)
    row_rejects = tables.new_rejects(spark)
    message_rejects = tables.new_rejects(spark)
    checkpoint = scratch_path(spark, "stream")
    for export in (
        tables.prior_export(spark, data_dir),
        tables.export(spark, data_dir),
    ):
        replication.publish_changes(export, topic, row_rejects)
        replication.apply_changes(topic, replica, message_rejects, checkpoint)
    published = (
        replication.with_document_and_run(topic.read())
        .groupBy(*replication.KEY)
        .agg(F.count("*").alias("n_messages"), F.max("run").alias("last_run"))
    )
    # Use a shuffle hash join built on the narrow side to avoid sorting the replica's wide rows.
    joined = published.hint("shuffle_hash").join(
        replica.read(), list(replication.KEY), "left"
    )
    return joined.selectExpr(
        *published.columns, "idedocumento IS NOT NULL AS in_replica", *SOURCE_FIELDS
    )


def decode_kv_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode `name:value` messages into records."""
    decoded = decode_pairs(tables.topic(spark, data_dir).read(), RAW.names)
    return decoded.selectExpr(
        "msg_partition", "msg_offset", "coalesce(reason, 'ok') AS status", *RAW.names
    )


def scan_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic into daily partitions and return metadata for each archived message."""
    archived = archive.archive_messages(
        tables.topic(spark, data_dir).stream(), scratch_path(spark, "archive")
    )
    return archived.select(
        "msg_partition",
        "msg_offset",
        "msg_time",
        "msg_day",
        F.col("msg_key").isNotNull().alias("has_key"),
        F.length("msg_value").alias("value_bytes"),
        F.sha2("msg_value", 256).alias("value_sha256"),
        F.concat_ws(",", "headers.key").alias("header_keys"),
    )


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that the JSON consumer rejects, each with its rejection reason."""
    dead_letters = archive.keep_dead_letters(
        tables.topic(spark, data_dir).stream(), scratch_path(spark, "dead_letters")
    )
    return dead_letters.select(
        "msg_partition",
        "msg_offset",
        "msg_time",
        "reason",
        F.length("msg_value").alias("value_bytes"),
    )


def readmit_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic as JSON, then reprocess rejects to recover claims in Latin-1 or `name:value` text."""
    table = tables.seed_raw_table(spark, data_dir)
    rejects = tables.new_rejects(spark)
    consumers.consume(
        tables.topic(spark, data_dir), table, rejects, scratch_path(spark, "checkpoint")
    )
    recovery.reprocess_rejected_messages(rejects.read(), table)
    return table.read()


def stream_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest downloads as they arrive and keep the latest readable snapshot of each remote table."""
    download_stream = stream_parquet(
        spark, tables.table_path(data_dir, "snapshot_files"), DOWNLOADS_SCHEMA
    )
    return snapshots.LatestSnapshots(spark, scratch_path(spark, "stream")).run(
        download_stream
    )


def stream_dedupe_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the first message for each."""
    return _run_streaming_job(documents.FirstDocuments, spark, data_dir)


def stream_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field-level changes that later messages make for an existing id."""
    return _run_streaming_job(documents.Corrections, spark, data_dir)


def stream_ingest_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the topic's message volume and rejects in five-minute windows."""
    return _run_streaming_job(monitors.IngestWindows, spark, data_dir)


def stream_publish_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect producer runs by sessionizing the messages in each partition."""
    return _run_streaming_job(monitors.PublishRuns, spark, data_dir)


def stream_frequent_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the suppliers that appear in at least 1% of messages."""
    return _run_streaming_job(monitors.FrequentSuppliers, spark, data_dir)


def stream_spend_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain spend totals per year and party, updating them as corrections arrive."""
    return _run_streaming_job(spending.SpendTotals, spark, data_dir)


def stream_limit_alerts(
    spark: SparkSession, data_dir: str, limit: Decimal = Decimal("5000.00")
) -> DataFrame:
    """Alert on the first message that takes a member's monthly spend above `limit`."""
    return _run_streaming_job(spending.LimitAlerts, spark, data_dir, limit)


def stream_unusual_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incoming claims above the 99th percentile of stored expenses in their category."""
    return _run_streaming_job(
        spending.UnusualClaims, spark, data_dir, tables.curated(spark, data_dir)
    )
