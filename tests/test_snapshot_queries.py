"""Check queries that decompress files, convert encodings or generate random IDs against brute-force implementations."""

from operator import itemgetter

import pytest

from ledgerflow.expenses import MESSAGE_ORDER_NAMES, SOURCE_FIELDS
from ledgerflow.queries import sql
from tests.brute_force import UUID4, decode_message, files
from tests.support import assert_same_rows, run_sql, read_table_rows

pytestmark = pytest.mark.parametrize("dataset", ["sample", "awkward", "empty"])


def on(query):
    return pytest.mark.parametrize("query", [query])


def drop_generated_ids(rows, id_column):
    ids = [row[id_column] for row in rows]
    assert len(set(ids)) == len(ids)
    assert all(UUID4.fullmatch(value) for value in ids)
    return [
        {name: value for name, value in row.items() if name != id_column}
        for row in rows
    ]


@on("scan_csv_gz")
def test_records_are_read_by_header_name(run):
    expected = [
        {
            "file_id": file.file_id,
            "record_no": record_no,
            "shape": file.shape(record),
            **file.source_fields(record),
        }
        for file in files(run.folder)
        for record_no, record in enumerate(file.records, start=1)
    ]
    assert_same_rows(run.rows, expected)


@on("snapshot_schema_drift")
def test_detects_schema_drift_in_headers_and_field_counts(run):
    def summarize_drift(file):
        header = file.header or []
        shapes = [file.shape(record) for record in file.records]
        known_columns = [
            name for name in dict.fromkeys(header) if name in SOURCE_FIELDS
        ]
        details = {
            "missing_columns": ",".join(sorted(set(SOURCE_FIELDS) - set(header))),
            "extra_columns": ",".join(sorted(set(header) - set(SOURCE_FIELDS))),
            "reordered": known_columns
            != sorted(known_columns, key=SOURCE_FIELDS.index),
            "n_records": len(shapes),
            "n_short": shapes.count("short"),
            "n_long": shapes.count("long"),
        }
        return {
            "file_id": file.file_id,
            "readable": bool(header),
            **(details if header else dict.fromkeys(details)),
        }

    assert_same_rows(run.rows, map(summarize_drift, files(run.folder)))


@on("load_curated")
def test_valid_files_are_appended_with_sequential_ids(run):
    existing = read_table_rows(run.folder, "curated_expenses")
    added = [row for file in files(run.folder) for row in file.load()[1]]
    first_id = max((row["id"] for row in existing), default=0) + 1
    assert_same_rows(
        run.rows,
        existing
        + [{"id": row_id, **row} for row_id, row in enumerate(added, start=first_id)],
    )


@on("resume_curated_loads")
def test_resumed_run_matches_uninterrupted_run(run):
    expected, seen_contents, last_id = [], set(), 0
    for file in files(run.folder):
        status, rows = file.load()
        if status != "loaded":
            status = "failed"
        elif file.download["content"] in seen_contents:
            status, rows = "repeat", []
        seen_contents.add(file.download["content"])
        ids = (
            {"first_id": last_id + 1, "last_id": last_id + len(rows)}
            if rows
            else {"first_id": None, "last_id": None}
        )
        net = sum(row["vlrliquido"] for row in rows)
        expected.append(
            {
                "file_id": file.file_id,
                "status": status,
                "rows_added": len(rows),
                "net_added": net,
                **ids,
            }
        )
        last_id += len(rows)
    assert_same_rows(run.rows, expected)


@on("load_raw")
def test_raw_records_are_stored_as_strings_with_new_ids(run):
    existing = read_table_rows(run.folder, "raw_expenses")
    existing_ids = {row["id"] for row in existing}
    assert_same_rows([row for row in run.rows if row["id"] in existing_ids], existing)
    added = drop_generated_ids(
        [row for row in run.rows if row["id"] not in existing_ids], "id"
    )
    expected = [
        file.source_fields(r)
        for file in files(run.folder)
        for r in file.records
        if file.shape(r) != "long"
    ]
    assert_same_rows(added, expected)


@on("publish_snapshot")
def test_messages_use_source_file_header(run):
    expected = [
        {
            "body": ",".join(
                f"{name}:{value}"
                for name, value in file.named(record).items()
                if name != "id"
            )
        }
        for file in files(run.folder)
        for record in file.records
    ]
    assert_same_rows(drop_generated_ids(run.rows, "message_id"), expected)


@on("monthly_run")
def test_monthly_run_reports_status_and_counts_per_file(run):
    def summarize_file(file):
        (status, rows), n_long = file.load(), sum(
            file.shape(record) == "long" for record in file.records
        )
        n_records = len(file.records)
        return {
            "file_id": file.file_id,
            "records": n_records,
            "curated_status": status,
            "curated_rows": len(rows),
            "messages": n_records,
            "raw_rows": n_records - n_long,
            "raw_rejected": n_long,
        }

    assert_same_rows(run.rows, map(summarize_file, files(run.folder)))


@on("stream_snapshot_files")
def test_keeps_latest_readable_download_per_table(run):
    readable = sorted(
        (f for f in files(run.folder) if f.header),
        key=lambda f: (f.download["fetched_at"], f.file_id),
    )
    latest_by_table = {
        (file.download["dataset"], file.download["table_name"]): file
        for file in readable
    }
    expected = [
        {
            "dataset": dataset,
            "table_name": table_name,
            "record_no": record_no,
            "file_id": file.file_id,
            **file.source_fields(record),
        }
        for (dataset, table_name), file in latest_by_table.items()
        for record_no, record in enumerate(file.records, start=1)
    ]
    assert_same_rows(run.rows, expected)


@on("replay_snapshot")
def test_each_replay_publishes_every_row_with_a_new_id(run):
    expected = [
        {
            "pass_no": pass_no,
            "row_no": row["row_no"],
            "body": ",".join(f"{name}:{row[name]}" for name in SOURCE_FIELDS),
        }
        for row in read_table_rows(run.folder, "expense_rows")
        for pass_no in (1, 2, 3)
    ]
    assert_same_rows(drop_generated_ids(run.rows, "message_id"), expected)


@on("snapshot_to_raw_via_topic")
def test_values_round_trip_through_topic(run):
    expected = [
        {name: row[name] for name in SOURCE_FIELDS}
        for row in read_table_rows(run.folder, "expense_rows")
    ]
    assert_same_rows(drop_generated_ids(run.rows, "id"), expected)


@on("readmit_dead_letters")
def test_reprocessed_dead_letters_respect_message_order(run):
    latest_by_id = {
        row["id"]: row for row in read_table_rows(run.folder, "raw_expenses")
    }
    for message in sorted(
        read_table_rows(run.folder, "topic_messages"),
        key=itemgetter(*MESSAGE_ORDER_NAMES),
    ):
        if record := decode_message(message["msg_value"] or b""):
            latest_by_id[record["id"]] = record
    assert_same_rows(run.rows, latest_by_id.values())


@on("add_uuid")
def test_assigns_unique_uuid_to_each_row(run):
    expected = [
        {"row_no": row["row_no"]} for row in read_table_rows(run.folder, "expense_rows")
    ]
    assert_same_rows(drop_generated_ids(run.rows, "id"), expected)


@on("migrate_to_catalog")
def test_view_unions_curated_and_raw_tables_after_load(run):
    existing = read_table_rows(run.folder, "curated_expenses")
    added = [row for file in files(run.folder) for row in file.load()[1]]
    first_id = max((row["id"] for row in existing), default=0) + 1
    curated_rows = existing + [
        {"id": row_id, **row} for row_id, row in enumerate(added, start=first_id)
    ]
    raw_rows = run_sql(
        run.folder, sql.expand_template("SELECT * FROM raw_claims_typed")
    ).to_pylist()
    expected = [
        {**row, "stored_in": "typed", "id": str(row["id"]), "is_valid": True}
        for row in curated_rows
    ]
    assert_same_rows(
        run.rows, expected + [{**row, "stored_in": "raw"} for row in raw_rows]
    )
