"""Tests that folder-backed and catalog keyed tables store one row per key."""

import random
import re

import pytest

from ledgerflow.queries.tables import new_namespace
from ledgerflow.sinks import CatalogKeyedTable, KeyedTable, Label, open_keyed_table
from ledgerflow.sinks.keyed import Upsert
from ledgerflow.sinks.tables import ConcurrentWriteError
from ledgerflow.spec import Field, TableSpec

UNVERSIONED_SPEC = TableSpec((Field("id"), Field("text")), key=("id",))
VERSIONED_SPEC = TableSpec(
    UNVERSIONED_SPEC.fields, key=("id",), version=(Field("turn", "int"),)
)


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))


def texts(spark, *rows):
    return spark.createDataFrame(list(rows), "id string, text string, turn int")


def make_bulk_df(spark, text):
    return spark.range(200).selectExpr("CAST(id AS STRING) AS id", f"'{text}' AS text")


def get_data_files(table):
    return {path for (path,) in table.read().selectExpr("input_file_name()").collect()}


@pytest.fixture(params=["folder", "catalog"])
def reopen(request, spark, tmp_path):
    """Return a function that opens a new handle to the same table, as another process would."""
    location = (
        str(tmp_path / "space" / "table")
        if request.param == "folder"
        else f"catalog:{new_namespace()}.texts"
    )
    return lambda spec: open_keyed_table(spark, location, spec).create()


def test_upsert_replaces_entire_row(spark, reopen, capsys):
    reopen(UNVERSIONED_SPEC).insert(texts(spark, ("a", "first", 9), ("b", "stays", 9)))
    updates_df = texts(spark, ("a", None, 2), ("a", "beaten", 1), ("c", "new", 1))
    reopen(UNVERSIONED_SPEC).upsert(updates_df, Label("secret url", 3), order="turn")
    reopen(UNVERSIONED_SPEC).upsert(
        texts(spark, ("a", "repeat", 9)), Label("secret url", 3)
    )
    reopen(UNVERSIONED_SPEC).insert(texts(spark, ("d", "fresh", 0)))
    assert collect_sorted_rows(reopen(UNVERSIONED_SPEC).read()) == [
        ("a", None),
        ("b", "stays"),
        ("c", "new"),
        ("d", "fresh"),
    ]
    reopen(UNVERSIONED_SPEC).read().explain()
    assert "Exchange" not in capsys.readouterr().out


def test_highest_version_wins_regardless_of_write_order(spark, reopen):
    table = reopen(VERSIONED_SPEC)
    table.insert(
        texts(spark, ("a", "unversioned", None), ("b", "unversioned", None)).drop(
            "turn"
        )
    )
    table.upsert(texts(spark, ("a", "newest", 5), ("c", "doomed", 5), ("d", "tied", 5)))
    table.upsert(
        texts(spark, ("a", "late", 4), ("b", "versioned", 0), ("d", "later", 5))
    )
    table.delete(texts(spark, ("c", None, None), ("absent", None, None)))
    assert collect_sorted_rows(table.read(with_version=True)) == [
        ("a", "newest", 5),
        ("b", "versioned", 0),
        ("d", "later", 5),
    ]


def test_random_upserts_and_deletes_match_reference_dict(harsh_spark, reopen):
    rng, table, expected = random.Random(0), reopen(VERSIONED_SPEC), {}
    for batch_no in range(3):
        rows = {
            (
                "hot" if n % 3 else str(rng.randrange(12)),
                str(batch_no),
                rng.randrange(6),
            )
            for n in range(30)
        }
        deletes = [(str(rng.randrange(12)), None, None) for _ in range(4)]
        table.upsert(texts(harsh_spark, *rows), delete=texts(harsh_spark, *deletes))
        expected = {
            key: row
            for key, row in expected.items()
            if (key, None, None) not in deletes
        }
        for row in rows:
            expected[row[0]] = max(
                row, expected.get(row[0], row), key=lambda row: row[2]
            )
    assert collect_sorted_rows(table.read(with_version=True)) == sorted(
        expected.values()
    )


@pytest.mark.parametrize("key", [None, ""])
def test_null_or_empty_key_aborts_entire_write(spark, reopen, key):
    table = reopen(UNVERSIONED_SPEC)
    for existing_rows in ([], [("a", "stored")]):
        with pytest.raises(ValueError, match="_key"):
            table.upsert(
                texts(spark, ("a", "good", 1), (key, "keyless", 1)), Label("load")
            )
        assert collect_sorted_rows(table.read()) == existing_rows and not table.has(
            Label("load")
        )
        table.upsert(texts(spark, ("a", "stored", 1)))


def test_upsert_rewrites_only_affected_buckets(spark, reopen):
    table = reopen(UNVERSIONED_SPEC)
    table.upsert(make_bulk_df(spark, "old"))
    files_before = get_data_files(table)
    table.upsert(spark.sql("SELECT 7 AS id, 'new' AS text"))
    assert len(files_before) == 8 and len(files_before - get_data_files(table)) == 1
    (unreferenced_folder,), (replaced_file,) = (
        table.unlisted_folders(),
        files_before - get_data_files(table),
    )
    assert unreferenced_folder.removeprefix("file:") in replaced_file
    assert collect_sorted_rows(table.read().groupBy("text").count()) == [
        ("new", 1),
        ("old", 199),
    ]


def test_folder_table_bucket_count_can_be_increased(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), UNVERSIONED_SPEC, n_buckets=2).create().upsert(
        make_bulk_df(spark, "old")
    )
    table = KeyedTable(spark, str(tmp_path), UNVERSIONED_SPEC, n_buckets=5)
    table.upsert(texts(spark, ("7", "new", 0)))
    KeyedTable(spark, str(tmp_path), UNVERSIONED_SPEC).upsert(
        texts(spark, ("8", "new", 0))
    )
    assert (
        len({file.rpartition("/")[0] for file in get_data_files(table)}) == 5
        and table.read().count() == 200
    )


def test_bucketed_catalog_table_is_not_shuffled_in_upsert_or_join(harsh_spark, capsys):
    table = CatalogKeyedTable(
        harsh_spark,
        new_namespace(),
        "texts",
        UNVERSIONED_SPEC,
        n_buckets=6,
        max_slices=4,
    ).create()
    table.upsert(make_bulk_df(harsh_spark, "old"))
    assert (
        len(get_data_files(table)) == 6
        and harsh_spark.sql(f"SHOW PARTITIONS {table.name}").count() == 3
    )

    Upsert(UNVERSIONED_SPEC, make_bulk_df(harsh_spark, "new")).applied_to(
        table.read(), 6
    ).explain()
    above_scan, scan, below_scan = re.split("(FileScan.*)", capsys.readouterr().out)
    assert (
        "Exchange" not in above_scan
        and "Bucketed: true" in scan
        and re.search(r"row_number\(\), 1, Partial", below_scan)
    )
    joined_df = table.read().join(make_bulk_df(harsh_spark, "new"), "id")
    joined_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1 and joined_df.count() == 200
    assert collect_sorted_rows(table.read().filter("id = '7'")) == [("7", "old")]


def test_keys_stay_unique_when_write_fails_between_partitions(spark, monkeypatch):
    table = CatalogKeyedTable(
        spark, new_namespace(), "texts", UNVERSIONED_SPEC
    ).create()
    table.upsert(make_bulk_df(spark, "old"))
    original_partition_folder = table._partition_folder

    def fail_halfway(folder, key_slice):
        if key_slice == 4:
            raise OSError("away")
        return original_partition_folder(folder, key_slice)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="away"):
        patch.setattr(table, "_partition_folder", fail_halfway)
        table.upsert(make_bulk_df(spark, "new"), Label("load"))
    assert collect_sorted_rows(table.read().select("id")) == collect_sorted_rows(
        make_bulk_df(spark, "").select("id")
    )
    table.upsert(make_bulk_df(spark, "new"), Label("load"))
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        make_bulk_df(spark, "new")
    )


def test_concurrent_catalog_write_rejects_slower_writer(spark, monkeypatch):
    slow_writer, fast_writer = (
        CatalogKeyedTable(spark, "two_writers", "texts", UNVERSIONED_SPEC).create()
        for _ in range(2)
    )
    original_stage = slow_writer._stage

    def stage_after_concurrent_write(*args, **metrics):
        fast_writer.upsert(texts(spark, ("a", "fast", 0)))
        return original_stage(*args, **metrics)

    monkeypatch.setattr(slow_writer, "_stage", stage_after_concurrent_write)
    with pytest.raises(ConcurrentWriteError):
        slow_writer.upsert(texts(spark, ("a", "slow", 0)))
    assert collect_sorted_rows(slow_writer.read()) == [("a", "fast")]
