"""Streaming jobs produce the same results regardless of batching, arrival order and failures."""

import json
import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from fractions import Fraction
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerflow.expenses import RAW
from ledgerflow.queries import streams
from ledgerflow.sinks import FolderTopic, KeyedTable, Table
from ledgerflow.sinks.topics import stream_parquet
from ledgerflow.sources.downloads import DOWNLOADS_SCHEMA
from ledgerflow.streaming import (
    archive,
    consumers,
    documents,
    monitors,
    runner,
    spending,
)
from ledgerflow.streaming.snapshots import LatestSnapshots
from tests import made_up
from tests.support import (
    assert_same_rows,
    assert_same_table,
    collect_rows,
    run_reference_query,
    read_table_rows,
)

JOBS = {
    "stream_dedupe_documents": documents.FirstDocuments,
    "stream_corrections": documents.Corrections,
    "stream_ingest_windows": monitors.IngestWindows,
    "stream_publish_runs": monitors.PublishRuns,
    "stream_spend_totals": spending.SpendTotals,
    "stream_limit_alerts": spending.LimitAlerts,
    "stream_unusual_claims": spending.UnusualClaims,
}
KEYED_JOBS = [
    "stream_spend_totals",
    "stream_limit_alerts",
    "stream_dedupe_documents",
    "stream_corrections",
]


def deliver(folder: Path, table_name: str, rows: list[dict]) -> None:
    folder.mkdir(exist_ok=True)
    pq.write_table(
        made_up.arrow_table(table_name, rows),
        folder / f"{len(list(folder.iterdir()))}.parquet",
    )


def uncommit_last_batch(checkpoint: str) -> None:
    """Simulate a crash after the last batch is written but before it is committed to the checkpoint."""
    last_batch_id = max(
        int(path.name) for path in Path(checkpoint, "commits").glob("[0-9]*")
    )
    for filename in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        Path(checkpoint, "commits", filename).unlink(missing_ok=True)


def run_batches_with_restarts(
    source_dir: Path, table_name: str, rows: list[dict], checkpoint: str, run_job
):
    """Process the rows in three batches, restarting the job for each and replaying the second."""
    for batch_index in range(3):
        deliver(source_dir, table_name, rows[batch_index::3])
        result = run_job()
        if batch_index == 1:
            uncommit_last_batch(checkpoint)
    return result


def fail_once(table, method_name: str) -> None:
    """Make the next call of a write method on this table object fail before it writes."""

    def raise_storage_error(*args, **kwargs):
        delattr(table, method_name)
        raise OSError("storage is away")

    setattr(table, method_name, raise_storage_error)


@pytest.fixture(scope="module")
def given(datasets) -> str:
    return datasets["awkward"].folder


@pytest.fixture(scope="module")
def piecewise(spark, given, tmp_path_factory):
    def run_job(name: str, folder: Path):
        job_args = (
            [spark.read.parquet(f"{given}/curated_expenses.parquet")]
            if name == "stream_unusual_claims"
            else []
        )
        topic = FolderTopic(spark, str(folder / "topic"))
        return run_batches_with_restarts(
            folder / "topic",
            "topic_messages",
            read_table_rows(given, "topic_messages"),
            f"{folder}/job/checkpoint",
            lambda: JOBS[name](spark, f"{folder}/job", *job_args).run(topic.stream()),
        ).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_job, name, tmp_path_factory.mktemp(name))
            for name in JOBS
        }


def test_consumer_writes_messages_and_rejects_exactly_once(spark, given, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    rejects = Table(spark, str(tmp_path / "rejects"))
    table = KeyedTable(spark, str(tmp_path / "raw"), RAW).adopt(
        f"{given}/raw_expenses.parquet"
    )
    rows = read_table_rows(given, "topic_messages")
    checkpoint = str(tmp_path / "checkpoint")
    run_batches_with_restarts(
        tmp_path / "topic",
        "topic_messages",
        rows,
        checkpoint,
        lambda: consumers.consume(topic, table, rejects, checkpoint),
    )
    assert_same_table(
        table.read().toArrow(), run_reference_query(given, "stream_to_raw")
    )
    messages_by_position = {
        (row["msg_partition"], row["msg_offset"]): row for row in rows
    }
    dead_letters = run_reference_query(given, "stream_dead_letters").to_pylist()
    expected = [
        (
            messages_by_position[row["msg_partition"], row["msg_offset"]]["msg_value"],
            row["reason"],
        )
        for row in dead_letters
    ]
    assert Counter(
        (row["msg_value"], row["reason"]) for row in collect_rows(rejects.read())
    ) == Counter(expected)


def test_batches_from_new_checkpoint_are_not_skipped_as_replays(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "raw"), RAW)
    rejects = Table(spark, str(tmp_path / "rejects"))
    for name in ("a", "b"):
        topic = FolderTopic(spark, str(tmp_path / f"topic-{name}"))
        topic.publish(
            spark.createDataFrame(
                [(f'{{"id": "{name}"}}'.encode(),)], "msg_value binary"
            )
        )
        consumers.consume(topic, table, rejects, str(tmp_path / f"checkpoint-{name}"))
    assert sorted(row.id for row in table.read().collect()) == ["a", "b"]


@pytest.mark.parametrize(
    ("keep", "name"),
    [
        (archive.archive_messages, "scan_topic"),
        (archive.keep_dead_letters, "stream_dead_letters"),
    ],
)
def test_archives_store_each_message_exactly_once(spark, given, tmp_path, keep, name):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    folder = str(tmp_path / "job")
    rows = read_table_rows(given, "topic_messages")
    archived_df = run_batches_with_restarts(
        tmp_path / "topic",
        "topic_messages",
        rows,
        f"{folder}/checkpoint",
        lambda: keep(topic.stream(), folder),
    )
    position_cols = ["msg_partition", "msg_offset"]
    assert_same_rows(
        collect_rows(archived_df.select(*position_cols)),
        run_reference_query(given, name).select(position_cols).to_pylist(),
    )
    assert any(Path(folder, "messages").glob("msg_day=2024-04-01")) == (
        name == "scan_topic"
    )


def test_archive_partition_file_count_depends_on_size_not_input_tasks(spark, tmp_path):
    session = spark.newSession()
    rng = random.Random(0)
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set("spark.sql.files.minPartitionNum", "8")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k")
    for base_offset in range(0, 8000, 1000):
        late_messages = [
            message(base_offset + days, "{}", minutes=-days * 24 * 60)
            for days in (1, 2, 3)
        ]
        on_time_messages = [
            message(base_offset + i, rng.randbytes(500).hex()) for i in range(4, 200)
        ]
        deliver(tmp_path / "topic", "topic_messages", late_messages + on_time_messages)
    archived_df = archive.archive_messages(
        FolderTopic(session, str(tmp_path / "topic")).stream(), str(tmp_path / "job")
    )
    partition_dirs = sorted((tmp_path / "job" / "messages").glob("msg_day=*"))
    *n_late_files, n_on_time_files = (
        len(list(path.glob("*.parquet"))) for path in partition_dirs
    )
    assert (
        archived_df.count() == 8 * 199
        and n_late_files == [1, 1, 1]
        and n_on_time_files > 1
    )


def test_latest_snapshots_handles_out_of_order_downloads(spark, given, tmp_path):
    job = LatestSnapshots(spark, str(tmp_path / "job"))
    source_dir = tmp_path / "arrivals"
    rows = read_table_rows(given, "snapshot_files")
    result_df = run_batches_with_restarts(
        source_dir,
        "snapshot_files",
        rows,
        job.checkpoint,
        lambda: job.run(stream_parquet(spark, str(source_dir), DOWNLOADS_SCHEMA)),
    )
    single_run_rows = collect_rows(streams.stream_snapshot_files(spark, given))
    assert_same_rows(collect_rows(result_df), single_run_rows)
    assert job.unreadable.read().count() == 6
    job.drop_replaced()
    assert job.records.read().count() == job.result().count() == len(single_run_rows)


def message(offset: int, value: str, minutes: float = 0) -> dict:
    timestamp = made_up.START + timedelta(minutes=minutes)
    return {
        "msg_offset": offset,
        "msg_partition": 0,
        "topic": "t",
        "msg_time": timestamp,
        "time_type": 0,
        "msg_value": value.encode(),
    }


@pytest.mark.parametrize("name", KEYED_JOBS)
def test_batch_updates_state_only_for_its_keys(spark, tmp_path, monkeypatch, name):
    def make_claim_json(n: int) -> str:
        fields = {
            "idedocumento": n,
            "nudeputadoid": n,
            "numano": 1900 + n,
            "nummes": 1,
            "vlrliquido": 9000,
        }
        return json.dumps({"id": f"claim {n}", **fields})

    queries = []
    original_start_stream = runner.start_stream
    monkeypatch.setattr(
        runner,
        "start_stream",
        lambda *args: queries.append(original_start_stream(*args)) or queries[-1],
    )
    job = JOBS[name](spark, str(tmp_path / "job"))
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    original_partitions, job.state_partitions = (
        spark.conf.get("spark.sql.shuffle.partitions"),
        2,
    )
    for batch in (
        [message(n, make_claim_json(n)) for n in range(1, 150)],
        [message(150, make_claim_json(150))],
    ):
        deliver(tmp_path / "topic", "topic_messages", batch)
        job.run(topic.stream())
    state_operators = queries[-1].lastProgress.stateOperators
    assert {
        (op.numRowsTotal, op.numRowsUpdated, op.numShufflePartitions)
        for op in state_operators
    } == {(150, 1, 2)}
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions


def test_late_credit_retracts_limit_alert(spark, tmp_path):
    def make_claim_json(claim_id, amount):
        return f'{{"id": "{claim_id}", "nudeputadoid": "1", "numano": "2024", "nummes": "3", "vlrliquido": "{amount}"}}'

    job = spending.LimitAlerts(spark, str(tmp_path / "job"))
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    deliver(
        tmp_path / "topic",
        "topic_messages",
        [message(0, make_claim_json("a", 5000.01), minutes=5)],
    )
    assert [row.id for row in job.run(topic.stream()).collect()] == ["a"]
    deliver(
        tmp_path / "topic", "topic_messages", [message(1, make_claim_json("b", -0.01))]
    )
    assert job.run(topic.stream()).collect() == []


def test_supplier_summary_stays_within_size_and_error_bounds(spark, tmp_path):
    tax_ids = ["1"] * 120 + [str(100 + i) for i in range(420)] + ["2"] * 60
    rows = [
        message(offset, f'{{"id": "a", "txtcnpjcpf": "{tax_id}"}}')
        for offset, tax_id in enumerate(tax_ids)
    ]
    job = monitors.FrequentSuppliers(spark, str(tmp_path / "job"), Fraction(1, 10))
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    frequent_suppliers = run_batches_with_restarts(
        tmp_path / "topic",
        "topic_messages",
        rows,
        job.checkpoint,
        lambda: job.run(topic.stream()),
    ).collect()
    assert job.summary.read().count() <= job.n_counters + 1
    assert {row.tax_id for row in frequent_suppliers} == {"1", "2"}
    assert all(
        row.n_total == 600 and 0 < tax_ids.count(row.tax_id) - row.n_estimate <= 15
        for row in frequent_suppliers
    )
