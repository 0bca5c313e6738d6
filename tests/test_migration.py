"""Tests that loads write to catalog tables and are visible to any session through the view."""

import pytest
from pyspark.sql import functions as F

from ledgerflow.expenses import TYPED_FIELDS
from ledgerflow.functions.parsing import parse_field, parse_field_sql
from ledgerflow.plans import curated
from ledgerflow.plans.migration import ClaimsCatalog
from ledgerflow.queries import tables
from ledgerflow.sinks import Label
from ledgerflow.sinks.catalog import CatalogLoad
from tests import brute_force, made_up


def given(spark, table_name, *rows):
    return spark.createDataFrame(made_up.arrow_table(table_name, list(rows)))


@pytest.fixture
def catalog(spark, tmp_path):
    catalog = ClaimsCatalog(
        spark, tables.new_namespace(), str(tmp_path / "name space")
    ).create()
    for _ in range(2):
        catalog.copy_in(
            given(spark, "curated_expenses", {"id": 40}),
            given(spark, "raw_expenses", {"id": "a"}),
        )
    return catalog


def test_view_reflects_subsequent_loads_in_another_session(spark, catalog):
    def read_view():
        return sorted(
            reader_session.sql(
                f"SELECT stored_in, id, is_valid, numano FROM {catalog.view}"
            ).collect()
        )

    reader_session = spark.newSession()
    assert read_view() == [("raw", "a", True, 0), ("typed", "40", True, None)]
    catalog.create().typed.append(
        given(spark, "curated_expenses", {"id": 41, "numano": 2024})
    )
    updated_row = {"id": "a", "numano": "2020", "vlrliquido": "1,5"}
    new_row = {"id": "b", "numano": " +2021 "}
    catalog.raw.insert(given(spark, "raw_expenses", updated_row, new_row, new_row))
    assert read_view() == [
        ("raw", "a", False, None),
        ("raw", "b", True, 2021),
        ("typed", "40", True, None),
        ("typed", "41", True, 2024),
    ]
    assert (
        len(
            reader_session.sql(
                f"SHOW TABLES IN {catalog.view.partition('.')[0]}"
            ).collect()
        )
        == 3
    )


def test_failed_load_publishes_no_rows_and_consumes_no_ids(
    spark, datasets, catalog, monkeypatch
):
    def fail_publish(load):
        raise OSError("away")

    folder = datasets["awkward"].folder
    load_args = (
        tables.load_snapshots(spark, folder),
        catalog.typed,
        tables.new_rejects(spark),
        Label("april"),
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="away"):
        patch.setattr(CatalogLoad, "_publish", fail_publish)
        curated.load_snapshots(*load_args)
    assert spark.table(catalog.typed.name).count() == 1
    for _ in range(2):
        curated.load_snapshots(*load_args)
    n_added = sum(len(file.load()[1]) for file in brute_force.files(folder))
    assert sorted(row.id for row in spark.table(catalog.typed.name).collect()) == list(
        range(40, 41 + n_added)
    )
    with pytest.raises(ValueError, match="has ids up to"):
        catalog.typed.append(given(spark, "curated_expenses", {"id": 41}))


def test_ledger_and_rows_are_committed_atomically(spark, catalog):
    def stage_rows(load, row_id):
        load.append(spark.range(row_id, row_id + 1), "ledger")
        load.append(given(spark, "curated_expenses", {"id": row_id}))

    table = catalog.typed
    stage_rows(table.begin(), 50)
    with pytest.raises(FileNotFoundError):
        table.read("ledger")
    for row_id in (41, 43):
        with table.begin() as load:
            stage_rows(load, row_id)
        table.append(given(spark, "curated_expenses", {"id": row_id + 1}))
    assert sorted(row.id for row in table.read("ledger").collect()) == [41, 43]
    assert sorted(row.id for row in spark.table(table.name).collect()) == [
        40,
        41,
        42,
        43,
        44,
    ]
    assert len(table.unlisted_folders()) == 2


def test_parse_field_sql_matches_parse_field(spark):
    edge_cases = [
        None,
        "0e50",
        "1e-99999999",
        "2147483648",
        " 12 ",
        "2021.0",
        "2021-02-30",
        "0000-01-01",
        "AB  ",
        "ABC",
    ]
    raw_values = [
        *made_up.NOTES,
        *made_up.AMOUNTS,
        *made_up.BAD_AMOUNTS,
        *made_up.TIMES,
        *edge_cases,
    ]
    df = given(
        spark,
        "expense_rows",
        *[
            {field.name: raw_value for field in TYPED_FIELDS}
            for raw_value in raw_values
        ],
    )
    sql_df = df.select(
        [F.expr(parse_field_sql(field)).alias(field.name) for field in TYPED_FIELDS]
    )
    assert (
        sql_df.collect()
        == df.select(
            [parse_field(field.name, field) for field in TYPED_FIELDS]
        ).collect()
    )
