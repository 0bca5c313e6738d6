"""Tests for replicating exports through a keyed change data capture (CDC) topic."""

import json

from ledgerflow import storage
from ledgerflow.plans import replication
from ledgerflow.queries import tables
from ledgerflow.sinks import FolderTopic
from tests.test_streaming import uncommit_last_batch
from tests.test_warehouse import make_export_df

FIELDS = "idedocumento numparcela sguf"
MARCH_ROWS = [
    ("1", None, "XA"),
    ("2", "", None),
    ("3", "1", "XC"),
    ('4",', "", "XD"),
    ("0", "", "none"),
]
APRIL_ROWS = [
    ("1", None, "beaten"),
    ("1", None, "XA"),
    ("2", "", ""),
    ('4",', "", "XD"),
    ("5", "", "XE"),
]


def held(replica):
    return sorted(replica.read().select(*replication.KEY, "sguf").collect())


def test_only_changes_are_published_and_deletes_survive_replay(spark, tmp_path):
    topic = tables.new_topic(spark)
    replica = tables.new_keyed_table(spark, replication.REPLICA)
    missing_key_rejects = tables.new_rejects(spark)
    dead_letters = tables.new_rejects(spark)
    replication.publish_changes(
        make_export_df(spark, FIELDS, *MARCH_ROWS), topic, missing_key_rejects
    )
    assert missing_key_rejects.read().select("row_no", "reason").collect() == [
        (5, "no_document")
    ]
    replication.apply_changes(topic, replica, dead_letters, str(tmp_path))
    for _ in range(2):
        replication.publish_changes(
            make_export_df(spark, FIELDS, *APRIL_ROWS), topic, missing_key_rejects
        )
        uncommit_last_batch(str(tmp_path))
        replication.apply_changes(topic, replica, dead_letters, str(tmp_path))

    changes = (
        replication.with_document_and_run(topic.read())
        .filter("run > 1")
        .orderBy("doc_number")
        .collect()
    )
    sent = [
        (
            row.run,
            json.loads(row.msg_key),
            row.msg_value and json.loads(row.msg_value)["sguf"],
        )
        for row in changes
    ]
    assert sent == [(2, ["2", ""], ""), (2, ["3", "1"], None), (2, ["5", ""], "XE")]
    assert held(replica) == [
        ("1", "", "XA"),
        ("2", "", ""),
        ('4",', "", "XD"),
        ("5", "", "XE"),
    ]


def test_deleted_document_can_be_reinserted_regardless_of_batch_size(spark, tmp_path):
    topic = tables.new_topic(spark)
    for export_rows in (MARCH_ROWS, APRIL_ROWS, MARCH_ROWS[2:3]):
        replication.publish_changes(
            make_export_df(spark, FIELDS, *export_rows),
            topic,
            tables.new_rejects(spark),
        )
    topic.publish(spark.sql("SELECT CAST(NULL AS BINARY) AS msg_value"))
    for max_files in ("1", "100"):
        batched_topic = FolderTopic(
            spark, topic.location.uri, options={"maxFilesPerTrigger": max_files}
        )
        replica, dead_letters = tables.new_keyed_table(
            spark, replication.REPLICA
        ), tables.new_rejects(spark)
        replication.apply_changes(
            batched_topic, replica, dead_letters, str(tmp_path / max_files)
        )
        assert held(replica) == [("3", "1", "XC")]
        assert [row.reason for row in dead_letters.read().collect()] == ["not_a_change"]


def test_batch_is_applied_to_empty_replica_without_materialization(
    spark, tmp_path, monkeypatch
):
    topic = tables.new_topic(spark)
    replica = tables.new_keyed_table(spark, replication.REPLICA)
    for state in ("XA", "XB"):
        replication.publish_changes(
            make_export_df(spark, FIELDS, ("1", "", state)),
            topic,
            tables.new_rejects(spark),
        )
    calls, write = [], storage.write_parquet
    monkeypatch.setattr(
        storage,
        "write_parquet",
        lambda *args, **kwargs: calls.append(1) or write(*args, **kwargs),
    )
    replication.apply_changes(topic, replica, tables.new_rejects(spark), str(tmp_path))
    assert (held(replica), calls) == ([("1", "", "XB")], [])
