"""Tests for batch job guarantees: reject handling, idempotency and failure recovery."""

from collections import Counter
from functools import partial
from itertools import count

import pytest

from ledgerflow.expenses import CURATED, RAW, SOURCE_FIELDS, TYPED_NAMES
from ledgerflow.operators.columns import conform_columns
from ledgerflow.operators.validation import apply_types
from ledgerflow.plans import cleanup, curated, monthly, publishing, raw, refresh
from ledgerflow.plans.runs import Run
from ledgerflow.queries import tables
from ledgerflow.sinks import FolderTopic, JdbcTable, KeyedTable, Table
from ledgerflow.sinks.exports import CsvExport
from ledgerflow.sinks.tables import Transaction
from ledgerflow.sources.snapshots import Snapshots
from tests import brute_force
from tests.support import (
    assert_same_rows,
    create_embedded_database_url,
    collect_rows,
    read_table_rows,
)


@pytest.fixture(scope="module")
def given(datasets):
    return datasets["awkward"].folder


@pytest.fixture(scope="module")
def snapshots(spark, given):
    return tables.load_snapshots(spark, given)


@pytest.fixture(scope="module")
def export(spark, given):
    return tables.export(spark, given)


@pytest.fixture
def rejects(spark):
    return tables.new_rejects(spark)


def test_load_reports_status_and_reason_for_every_file(spark, given, snapshots):
    table = tables.new_table(spark, "curated", CURATED)
    report = tables.new_table(spark, "report")
    curated.load_snapshots(snapshots, table, report)
    report_by_file = {row["file_id"]: row for row in collect_rows(report.read())}
    files = brute_force.files(given)
    assert {file_id: row["status"] for file_id, row in report_by_file.items()} == {
        file.file_id: file.load()[0] for file in files
    }
    reasons = {row["status"]: row["reason"] for row in report_by_file.values()}
    assert reasons["missing_column"] == "vlrrestituicao" and reasons[
        "invalid_value"
    ].startswith("record ")
    assert sorted(row.id for row in table.read().collect()) == list(
        range(1, sum(len(file.load()[1]) for file in files) + 1)
    )


def test_loads_snapshots_into_jdbc_table(spark, sample_dir):
    # Use the sample dataset: the "awkward" dataset has an emoji that this database counts as two characters.
    folder = sample_dir
    table = JdbcTable(spark, create_embedded_database_url(), "claims", CURATED)
    curated.load_snapshots(
        tables.load_snapshots(spark, folder), table, tables.new_table(spark, "report")
    )
    expected_rows = [
        row for file in brute_force.files(folder) for row in file.load()[1]
    ]
    assert_same_rows(
        collect_rows(table.read()),
        [{"id": row_id, **row} for row_id, row in enumerate(expected_rows, start=1)],
    )


@pytest.mark.parametrize("is_named", [False, True], ids=["folder", "catalog"])
def test_load_new_snapshots_is_idempotent(spark, snapshots, is_named):
    table = (
        tables.new_catalog_table(spark, CURATED)
        if is_named
        else tables.new_table(spark, "curated", CURATED)
    )
    curated.load_new_snapshots(snapshots, table)
    initial_rows = collect_rows(table.read())
    refetched = snapshots.narrow(
        snapshots.files.withColumn("file_id", -snapshots.files.file_id)
    )
    for rerun_snapshots in (snapshots, refetched):
        curated.load_new_snapshots(rerun_snapshots, table)
    assert_same_rows(collect_rows(table.read()), initial_rows)
    assert (
        table.read(curated.LOADS).filter("file_id < 0 AND status = 'loaded'").count()
        == 0
    )


def test_raw_load_quarantines_rejects(spark, snapshots, rejects):
    raw.load_snapshots(snapshots, tables.new_keyed_table(spark, RAW), rejects)
    rejected_rows = collect_rows(rejects.read())
    assert Counter(row["reason"] for row in rejected_rows) == Counter(
        too_many_fields=1,
        download_failed=1,
        cut_off=1,
        not_gzip=1,
        no_header=2,
        not_utf8=1,
    )
    assert [row["surplus"] for row in rejected_rows if row["record_no"]] == [
        ["more", ""]
    ]


def test_restarted_monthly_run_skips_completed_steps(spark, given, tmp_path):
    def make_destinations():
        return monthly.Destinations(
            Table(spark, f"{tmp_path}/curated", CURATED),
            FolderTopic(spark, f"{tmp_path}/topic"),
            KeyedTable(spark, f"{tmp_path}/raw", RAW),
        )

    def fail(*args):
        raise OSError("away")

    make_run = partial(Run, spark, str(tmp_path), "monthly", "2024/04")
    assert make_run().secret == make_run().secret
    land_snapshots = partial(Snapshots.land, tables.downloads(spark, given))
    failing_destinations = make_destinations()
    failing_destinations.raw.insert = fail
    with pytest.raises(OSError, match="away"):
        monthly.run_month(make_run(), land_snapshots, failing_destinations)
    for _ in range(2):
        ledger = collect_rows(monthly.run_month(make_run(), fail, make_destinations()))
    destinations = make_destinations()
    for column, sink in (
        ("curated_rows", destinations.curated),
        ("messages", destinations.topic),
        ("raw_rows", destinations.raw),
    ):
        assert sink.read().count() == sum(row[column] for row in ledger) > 0


def test_quarantine_preserves_raw_values(spark, given, export, rejects):
    table = tables.new_table(spark, "curated", refresh.CURATED_ROWS)
    refresh.curate(export, table, rejects)
    accepted_row_numbers = {row.row_no for row in table.read().collect()}
    assert_same_rows(
        collect_rows(rejects.read().drop("reason")),
        [
            r
            for r in read_table_rows(given, "expense_rows")
            if r["row_no"] not in accepted_row_numbers
        ],
    )


def test_single_invalid_row_aborts_append(spark, export):
    table = tables.new_table(spark, "curated", CURATED)
    with pytest.raises(refresh.InvalidRowError):
        refresh.append_export(export, table)
    assert table.read().count() == 0


def test_merging_same_export_again_keeps_every_row(spark, export, rejects):
    table = tables.new_table(spark, "documents", refresh.CURATED_DOCUMENTS)
    refresh.merge_export(export, table, rejects)
    initial_rows = collect_rows(table.read())
    assert {row.reason.split(":")[0] for row in rejects.read().collect()} == {
        "no_document",
        "invalid_value",
    }
    refresh.merge_export(export, table, rejects)
    assert_same_rows(
        collect_rows(table.read()),
        [{**row, "merge_action": "kept"} for row in initial_rows],
    )


@pytest.mark.parametrize(
    "job",
    [
        lambda export, table, rejects: refresh.replace_years(
            export, table, rejects, [2023]
        ),
        lambda _, table, __: cleanup.rewrite_without_copies(table),
    ],
    ids=["replace_years", "rewrite_without_copies"],
)
def test_failed_rewrite_preserves_existing_rows(
    spark, given, export, rejects, monkeypatch, job
):
    table = tables.seed_curated_table(spark, given)
    original_append = Transaction.append

    def append_then_fail(transaction, rows, *args, **kwargs):
        result = original_append(transaction, rows, *args, **kwargs)
        if "reason" not in rows.columns:
            raise OSError("away")
        return result

    monkeypatch.setattr(Transaction, "append", append_then_fail)
    with pytest.raises(OSError, match="away"):
        job(export, table, rejects)
    assert_same_rows(
        collect_rows(table.read()), read_table_rows(given, "curated_expenses")
    )


def test_second_reload_does_not_rewrite_files_for_other_years(
    spark, given, export, rejects
):
    def get_other_year_files():
        return {
            name
            for (name,) in table.read()
            .filter("numano != 2023")
            .selectExpr("input_file_name()")
            .collect()
        }

    table = tables.seed_curated_table(spark, given)
    refresh.replace_years(export, table, rejects, [2023])
    initial_files = get_other_year_files()
    initial_rows = collect_rows(table.read().drop("id"))
    last_id = table.begin().last_id
    refresh.replace_years(export, table, rejects, [2023])
    assert initial_files and get_other_year_files() == initial_files
    assert_same_rows(collect_rows(table.read().drop("id")), initial_rows)
    assert (
        min(row.id for row in table.read().filter("numano = 2023").collect())
        == last_id + 1
    )


def test_promote_raw_is_idempotent(spark, given, rejects):
    table = tables.seed_curated_table(spark, given)
    raw_df = tables.read_table(spark, given, "raw_expenses")
    assert refresh.promote_raw(raw_df, table, rejects).count() > 0
    assert refresh.promote_raw(raw_df, table, rejects).count() == 0


def test_deduplicated_tables_contain_exactly_the_retained_rows(spark, given):
    curated_table = tables.seed_curated_table(spark, given)
    raw_table = tables.seed_raw_table(spark, given)
    for deduplicate, table in (
        (cleanup.rewrite_without_copies, curated_table),
        (cleanup.delete_copies, raw_table),
    ):
        retained_rows = collect_rows(deduplicate(table).drop("n_copies"))
        assert_same_rows(collect_rows(table.read()), retained_rows)
        assert_same_rows(
            collect_rows(deduplicate(table)),
            [{**row, "n_copies": 1} for row in retained_rows],
        )


def test_csv_export_round_trip_is_lossless(harsh_spark, given, tmp_path):
    folder = CsvExport(harsh_spark, str(tmp_path), CURATED.fields, "numano").write(
        tables.curated(harsh_spark, given)
    )
    records_df = conform_columns(
        Snapshots.at(harsh_spark, folder).records(CURATED.names), CURATED.names
    )
    assert_same_rows(
        collect_rows(apply_types(records_df, CURATED.fields).accepted),
        read_table_rows(given, "curated_expenses"),
    )


def test_topic_contains_exactly_the_replayed_messages(spark, export):
    topic = tables.new_topic(spark)
    published_rows = collect_rows(
        publishing.replay(export, topic, SOURCE_FIELDS, ["row_no"], passes=2)
    )
    expected = [
        {"msg_value": f"id:{row['message_id']}, {row['body']}".encode()}
        for row in published_rows
    ]
    assert_same_rows(collect_rows(topic.read().select("msg_value")), expected)


def test_replay_checks_time_limit_only_between_passes(spark, export):
    topic = tables.new_topic(spark)
    clock_ticks = count(0, 25)
    assert (
        publishing.replay_for(
            export, topic, TYPED_NAMES, ["row_no"], clock=lambda: next(clock_ticks)
        )
        == 3
    )
    assert topic.read().select("msg_value").distinct().count() == 3 * export.count()


@pytest.mark.parametrize(
    ("job", "spec"),
    [
        (refresh.curate, refresh.CURATED_ROWS),
        (refresh.merge_export, refresh.CURATED_DOCUMENTS),
        (partial(refresh.replace_years, years=range(2019, 2025)), CURATED),
    ],
    ids=["curate", "merge", "replace_years"],
)
def test_refresh_scans_export_once(spark, given, tmp_path, job, spec):
    export_df = tables.export(spark, given)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    table = Table(spark, str(tmp_path / "typed"), spec)
    rejects = Table(spark, str(tmp_path / "rejects"))
    job(export_df.mapInArrow(count_rows, export_df.schema), table, rejects)
    assert rows_read.value == export_df.count()
    assert table.read().count() and rejects.read().count()
    assert rejects.read().columns == [*export_df.columns, "reason"]
    assert rejects.read().drop("reason").exceptAll(export_df).isEmpty()
