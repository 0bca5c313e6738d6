"""Tests for table, topic and export sinks: atomicity, idempotency and concurrent writes."""

import csv
import gzip
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from ledgerflow.queries.tables import new_namespace
from ledgerflow.sinks import (
    CassandraTable,
    FolderTopic,
    JdbcTable,
    KafkaTopic,
    Label,
    Table,
    open_keyed_table,
    open_table,
    open_topic,
)
from ledgerflow.sinks.exports import CsvExport
from ledgerflow.sinks.tables import Commit, ConcurrentWriteError
from ledgerflow.sinks.topics import ENVELOPE_SCHEMA, KAFKA_TO_ENVELOPE
from ledgerflow.spec import Field, TableSpec, to_ddl
from tests.support import create_embedded_database_url

IDENTITY_SPEC = TableSpec(
    (Field("id", "bigint"), Field("state", max_length=2)), identity="id"
)
UNVERSIONED_SPEC = TableSpec((Field("id"), Field("text")), key=("id",))
VERSIONED_SPEC = TableSpec(
    UNVERSIONED_SPEC.fields, key=("id",), version=(Field("turn", "int"),)
)


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))


def make_id_range_df(spark, first_id, last_id, state_expr="'XA'"):
    return spark.range(first_id, last_id + 1, numPartitions=8).selectExpr(
        "id", f"{state_expr} AS state"
    )


def texts(spark, *rows):
    return spark.createDataFrame(list(rows), "id string, text string, turn int")


@pytest.fixture(params=["folder", "catalog", "database"])
def reopen(request, spark, tmp_path):
    """Provide a function that opens a new handle to the same typed table, simulating a separate process."""
    locations = {
        "folder": str(tmp_path / "table"),
        "catalog": f"catalog:{new_namespace()}.claims",
        "database": f"{create_embedded_database_url()}#claims",
    }
    return lambda: open_table(spark, locations[request.param], IDENTITY_SPEC).create()


def test_create_preserves_existing_rows_and_id_sequence(spark, reopen):
    assert reopen().read().count() == 0
    reopen().append(make_id_range_df(spark, 1, 20))
    with reopen().begin() as transaction:
        transaction.append(
            make_id_range_df(spark, transaction.last_id + 1, transaction.last_id + 5)
        )
    assert collect_sorted_rows(reopen().read()) == [
        (row_id, "XA") for row_id in range(1, 26)
    ]


def test_failure_in_last_partition_rolls_back_write(spark, reopen):
    reopen().append(make_id_range_df(spark, 1, 3))
    with pytest.raises(Exception, match="broken row"):
        reopen().append(
            make_id_range_df(
                spark, 4, 104, "IF(id = 104, raise_error('broken row'), 'XB')"
            ),
            Label("load"),
        )
    assert reopen().read().count() == 3 and not reopen().has(Label("load"))


def test_append_is_idempotent_only_with_a_label(spark, reopen):
    for first_id, label in (
        (1, Label("it's one", 2)),
        (11, Label("it's one", 2)),
        (21, Label("it's one", 1)),
        (31, None),
        (41, None),
    ):
        reopen().append(make_id_range_df(spark, first_id, first_id + 1), label)
    assert [row_id for row_id, _ in collect_sorted_rows(reopen().read())] == [
        1,
        2,
        31,
        32,
        41,
        42,
    ]


def test_write_conflict_rejects_later_commit(spark, reopen):
    with pytest.raises(ConcurrentWriteError), reopen().begin() as transaction:
        transaction.append(make_id_range_df(spark, 1, 9, "'XB'"))
        reopen().append(make_id_range_df(spark, 1, 2))
    assert collect_sorted_rows(reopen().read()) == [(1, "XA"), (2, "XA")]


def test_jdbc_round_trips_typed_values_and_deduplicates_staged_rows(harsh_spark):
    spec = IDENTITY_SPEC.with_fields(
        Field("issued", "timestamp_ntz"),
        Field("net", "decimal(8,2)"),
        Field("year", "int"),
    )
    table = JdbcTable(
        harsh_spark, create_embedded_database_url(), "claims", spec
    ).create()
    rows = [
        (1, "", datetime(2019, 3, 4, 0, 30), Decimal("-999999.99"), 0),
        (2, "ÇÃ", None, Decimal("0.01"), 2019),
    ]
    with table.begin() as transaction:
        for _ in range(2):
            transaction.append(harsh_spark.createDataFrame(rows, to_ddl(spec.fields)))
    assert collect_sorted_rows(table.read()) == rows


def test_jdbc_identity_sequence_continues_after_load(spark):
    spec = TableSpec((Field("id", "bigint"), Field("n", "int")), identity="id")
    table = JdbcTable(spark, create_embedded_database_url(), "claims", spec)
    with table.create().begin() as transaction:
        transaction.append(spark.createDataFrame([(1, 0), (2, 0)], "id bigint, n int"))
    with table._connection() as connection:
        connection.createStatement().executeUpdate(
            'INSERT INTO claims ("n") VALUES (7)'
        )
    assert collect_sorted_rows(table.read()) == [(1, 0), (2, 0), (3, 7)]


def test_take_out_deletes_rows_without_reusing_ids(spark, tmp_path):
    make_id_range_df(spark, 1, 9).write.parquet(str(tmp_path / "given"))
    table = (
        Table(spark, str(tmp_path / "table"), IDENTITY_SPEC)
        .adopt(str(tmp_path / "given"))
        .adopt(str(tmp_path / "given"))
    )
    with table.begin() as transaction:
        transaction.append(transaction.take_out("id div 3", []))
    before_df = table.read()
    assert table.unlisted_folders() == []
    with table.begin() as transaction:
        assert transaction.take_out("id div 3", [1, 2, 3]).count() == 7
        transaction.append(
            make_id_range_df(spark, transaction.last_id + 1, transaction.last_id + 1)
        )
    assert [row_id for row_id, _ in collect_sorted_rows(table.read())] == [1, 2, 10]
    assert len(table.unlisted_folders()) == 3 and before_df.count() == 9
    assert len(set(table.read().inputFiles()) - set(before_df.inputFiles())) == 1


def test_commit_with_unapplied_changes_is_rejected():
    for folders in (
        {"changes": [{"path": "data/a"}]},
        {"rows": [{"path": "data/a", "retired": ["id > 2"]}]},
    ):
        with pytest.raises(ValueError, match="maintain"):
            Commit(folders=folders)


def test_begin_rejects_already_committed_label(spark, tmp_path):
    table = Table(spark, str(tmp_path), IDENTITY_SPEC)
    table.begin(Label("load")).commit()
    with pytest.raises(ConcurrentWriteError):
        table.begin(Label("load"))


def test_schema_mismatch_is_rejected(spark, tmp_path):
    table = Table(spark, str(tmp_path), IDENTITY_SPEC).create()
    with pytest.raises(ValueError, match="other columns"):
        Table(spark, str(tmp_path), UNVERSIONED_SPEC).create()
    with pytest.raises(TypeError):
        table.append(make_id_range_df(spark, 1, 2, "1"))


def test_folder_topic_assigns_offsets_and_publishes_atomically(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    payloads_df = spark.range(40, numPartitions=4).selectExpr(
        "CAST(CAST(id AS STRING) AS BINARY) AS msg_value"
    )
    for label in (Label("../run 1"), Label("../run 1"), None):
        topic.publish(payloads_df, label)
    with pytest.raises(Exception, match="undeliverable"):
        topic.publish(
            payloads_df.filter(
                "IF(msg_value = CAST('39' AS BINARY), raise_error('undeliverable'), true)"
            )
        )
    positions = collect_sorted_rows(topic.read().select("msg_partition", "msg_offset"))
    assert len(set(positions)) == len(positions) == 80
    assert {offset for _, offset in positions} == set(range(10))


def test_kafka_reads_from_earliest_offset_with_headers(spark):
    topic = open_topic(
        spark, "kafka://one:9092,two:9092/claims?kafka.security.protocol=SSL"
    )
    common_options = {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "kafka.security.protocol": "SSL",
    }
    assert isinstance(topic, KafkaTopic)
    assert topic.read_options == {
        **common_options,
        "subscribe": "claims",
        "startingOffsets": "earliest",
        "includeHeaders": "true",
        "maxOffsetsPerTrigger": "500000000",
    }
    assert topic.write_options == {
        **common_options,
        "topic": "claims",
        "kafka.max.block.ms": "5000",
        "kafka.acks": "all",
    }
    kafka_df = spark.createDataFrame(
        [(None, b"v", "claims", 1, 2, datetime(2024, 1, 1, tzinfo=UTC), 0, None)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp,"
        " timestampType int, headers array<struct<key: string, value: binary>>",
    )
    assert (
        kafka_df.selectExpr(*KAFKA_TO_ENVELOPE).dtypes
        == spark.createDataFrame([], ENVELOPE_SCHEMA).dtypes
    )


def test_cassandra_upsert_skips_stale_rows(spark, tmp_path, monkeypatch):
    table = open_keyed_table(spark, "cassandra:store.claims.raw", VERSIONED_SPEC)
    assert isinstance(table, CassandraTable)
    assert table.create_statements() == [
        "CREATE NAMESPACE IF NOT EXISTS `store`.`claims`"
        " WITH DBPROPERTIES ('class' = 'SimpleStrategy', 'replication_factor' = '1')",
        "CREATE TABLE IF NOT EXISTS `store`.`claims`.`raw` (`id` string, `text` string, `turn` int)"
        " USING cassandra PARTITIONED BY (`id`)",
    ]
    texts(spark, ("a", "stored", 5), ("b", "stored", 1)).createOrReplaceTempView(
        "stored_claims"
    )
    inserted_rows = []
    monkeypatch.setattr(
        CassandraTable,
        "insert",
        lambda self, df: inserted_rows.extend(collect_sorted_rows(df)),
    )
    CassandraTable(spark, "stored_claims", VERSIONED_SPEC).upsert(
        texts(spark, ("a", "late", 4), ("b", "x", 2), ("b", "y", 3), ("c", "z", 0))
    )
    assert inserted_rows == [("b", "y", 3), ("c", "z", 0)]


def test_export_overwrites_atomically_and_writes_standard_csv(spark, tmp_path):
    fields = [Field("year", "int"), Field("text")]
    export = CsvExport(spark, str(tmp_path), fields, "year")
    export.write(spark.createDataFrame([(2019, "old")], to_ddl(fields)))
    rows = [
        (2020, text)
        for text in (
            "",
            " a ",
            'q"\\',
            "a,b",
            "x\r\ny",
            "x\ry",
            "x\ny",
            "#",
            "\x00",
            "﻿",
        )
    ]
    folder = export.write(spark.createDataFrame(rows, to_ddl(fields)))
    with pytest.raises(Exception, match="broken row"):
        export.write(
            spark.range(1).selectExpr(
                "2021 AS year", "CAST(raise_error('broken row') AS STRING) AS text"
            )
        )
    assert collect_sorted_rows(export.read()) == sorted(
        (str(year), text, year) for year, text in rows
    )
    records = []
    for path in Path(folder.removeprefix("file:")).glob("folder=2020/*.csv.gz"):
        with gzip.open(path, "rt", encoding="utf-8", newline="") as csv_file:
            records += [
                (int(record["year"]), record["text"])
                for record in csv.DictReader(csv_file)
            ]
    assert sorted(records) == sorted(rows)
