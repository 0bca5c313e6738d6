"""Individual pipeline steps, each run in isolation on a full table to show its effect on the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.expenses import EXPORT, RAW, SOURCE_FIELDS, TYPED_FIELDS, TYPED_NAMES
from ledgerflow.functions import parsing
from ledgerflow.functions.identifiers import generate_secret, random_uuid
from ledgerflow.functions.json import parse_object
from ledgerflow.operators import columns, messages
from ledgerflow.operators.keys import number_rows
from ledgerflow.operators.validation import apply_types, require_key
from ledgerflow.plans import delivery, publishing, refresh
from ledgerflow.queries import tables
from ledgerflow.sinks.destinations import FolderDestination
from ledgerflow.spec import Field, TableSpec, text_fields
from ledgerflow.storage import scratch_path
from ledgerflow.streaming.runner import accepted_messages, for_each_batch

POSITION = ("msg_partition", "msg_offset")
EXPORT_BY_DOCUMENT_NUMBER = TableSpec((Field("id"), *EXPORT.fields), key=("id",))


def _select_per_row(spark: SparkSession, data_dir: str, **values: Column) -> DataFrame:
    return tables.export(spark, data_dir).select(
        "row_no", *[value.alias(name) for name, value in values.items()]
    )


def _parse_fields_of_type(
    spark: SparkSession, data_dir: str, sql_type: str
) -> DataFrame:
    fields = [field for field in TYPED_FIELDS if field.type == sql_type]
    return _select_per_row(
        spark,
        data_dir,
        **{field.name: parsing.parse_field(field.name, field) for field in fields},
    )


def project_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the nine curated fields from the export, still as strings."""
    return columns.conform_columns(
        tables.export(spark, data_dir), TYPED_NAMES, keep=["row_no"]
    )


def conform_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the curated table to the 29 source fields as strings, filling missing columns with null."""
    return columns.conform_columns(
        tables.curated(spark, data_dir), SOURCE_FIELDS, keep=["id"]
    )


def int_or_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse year and member card as integers: 0 if empty, null if invalid."""
    return _parse_fields_of_type(spark, data_dir, "int")


def float_or_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse net amount and refund as unrounded doubles: 0.0 if empty, null if invalid."""
    return _select_per_row(
        spark,
        data_dir,
        **{
            name: parsing.parse_double(name)
            for name in ("vlrliquido", "vlrrestituicao")
        },
    )


def coerce_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse net amount and refund, rounded to cents: 0.00 if empty, null if invalid or out of range."""
    return _parse_fields_of_type(spark, data_dir, parsing.MONEY_TYPE)


def text_or_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace nulls with empty strings in the four string fields, without trimming."""
    names = [field.name for field in TYPED_FIELDS if field.type == "string"]
    return _select_per_row(
        spark, data_dir, **{name: parsing.text_or_empty(name) for name in names}
    )


def check_varchar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enforce length limits on the four string fields: truncate excess spaces, return null if still too long."""
    return _parse_fields_of_type(spark, data_dir, "string")


def empty_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the issue timestamp as a string, or null if empty."""
    return _select_per_row(
        spark, data_dir, datemissao=parsing.empty_to_null("datemissao")
    )


def coerce_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the issue timestamp without its time zone: null if empty or invalid."""
    return _parse_fields_of_type(spark, data_dir, "timestamp_ntz")


def add_uuid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a new random UUID for each export row."""
    return _select_per_row(spark, data_dir, id=random_uuid(generate_secret(), "row_no"))


def add_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential ids to the export rows, continuing from the curated table's last id."""
    last_id = tables.seed_curated_table(spark, data_dir).begin().last_id
    return number_rows(
        tables.export(spark, data_dir).select("row_no"), ["row_no"], after=last_id
    )


def encode_kv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each row of the raw table as a `name:value` message."""
    payload = messages.encode_pairs(
        "id", messages.format_pairs_from_columns(SOURCE_FIELDS)
    )
    return tables.read_table(spark, data_dir, "raw_expenses").select(
        "id", messages.payload_text(payload).alias("message")
    )


def encode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each row of the raw table as a JSON message."""
    payload = messages.encode_json(RAW.fields)
    return tables.read_table(spark, data_dir, "raw_expenses").select(
        "id", messages.payload_text(payload).alias("message")
    )


def decode_utf8(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message payload as UTF-8, returning null if invalid."""
    return (
        tables.topic(spark, data_dir)
        .read()
        .select(*POSITION, messages.payload_text().alias("text"))
    )


def decode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message as a JSON claim, with a rejection reason if it can't be stored."""
    return messages.decode_json(tables.topic(spark, data_dir).read(), RAW.names).select(
        *POSITION, "reason", *RAW.names
    )


def flatten_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each message's id and curated fields into columns; all null if it has no JSON object."""
    names = ["id", *TYPED_NAMES]
    record = parse_object(messages.payload_text(), text_fields(names))
    parsed = columns.with_expensive_column(
        tables.topic(spark, data_dir).read(), "record", record
    )
    return columns.flatten(parsed.select(*POSITION, "record"), "record", names)


def ensure_curated_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate the curated catalog table, then create it again; existing rows are preserved."""
    return tables.seed_curated_catalog_table(spark, data_dir).create().read()


def ensure_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate the raw catalog table twice; the idempotent upsert leaves one row per id."""
    table = tables.seed_raw_catalog_table(spark, data_dir).create()
    table.upsert(tables.read_table(spark, data_dir, "raw_expenses"))
    return table.read()


def append_atomic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the full export in one transaction; if validation fails, append only the valid rows."""
    table = tables.seed_curated_table(spark, data_dir)
    export = tables.export(spark, data_dir)
    try:
        refresh.append_export(export, table)
    except refresh.InvalidRowError:
        invalid = apply_types(export, TYPED_FIELDS).rejected
        refresh.append_export(export.join(invalid, "row_no", "left_anti"), table)
    return table.read()


def skip_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export to a strict table keyed by document number, and return the rejected rows with reasons."""
    validated = require_key(
        tables.export(spark, data_dir).withColumn("id", F.col("idedocumento")), ["id"]
    )
    destination = FolderDestination(
        spark, scratch_path(spark, "destination"), EXPORT_BY_DOCUMENT_NUMBER
    )
    rejects = tables.new_rejects(spark)
    delivery.deliver(
        tables.ensure_parallelism(validated.accepted), destination, rejects
    )
    rejects.append(validated.rejected)
    return rejects.read().select("row_no", "reason")


def publish_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw table as JSON, without keys or headers, and read the topic back."""
    topic = tables.new_topic(spark)
    publishing.publish_table(
        tables.read_table(spark, data_dir, "raw_expenses"), topic, RAW
    )
    has_no_key_or_headers = F.col("msg_key").isNull() & F.col("headers").isNull()
    return topic.read().select(
        "topic",
        has_no_key_or_headers.alias("is_bare"),
        messages.payload_text().alias("message"),
    )


def sink_checkpointed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into an empty keyed table, then restart from the checkpoint, which is a no-op."""
    table = tables.new_catalog_keyed_table(spark, RAW).create()
    checkpoint = scratch_path(spark, "checkpoint")
    for _ in range(2):
        for_each_batch(
            accepted_messages(tables.topic(spark, data_dir).stream(), SOURCE_FIELDS),
            checkpoint,
            table.upsert,
        )
    return table.read()
