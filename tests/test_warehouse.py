"""Tests for catalog tables, column backfills and repeated star schema loads."""

from decimal import Decimal

import pytest

from ledgerflow.expenses import CURATED, RAW
from ledgerflow.plans import backfill, mart, refresh
from ledgerflow.sinks import Table
from ledgerflow.sinks.catalog import CatalogTable
from tests import made_up
from tests.support import assert_same_rows, collect_rows


def make_export_df(spark, columns: str, *rows: tuple):
    numbered_rows = [
        {"row_no": row_no, **dict(zip(columns.split(), row))}
        for row_no, row in enumerate(rows, 1)
    ]
    return spark.createDataFrame(made_up.arrow_table("expense_rows", numbered_rows))


def test_catalog_table_preserves_rows_and_enforces_schema(spark, tmp_path):
    def make_claim_df(state_code: str):
        return spark.createDataFrame(
            made_up.arrow_table("curated_expenses", [{"id": 1, "sguf": state_code}])
        )

    table = CatalogTable(
        spark, "test_catalog", "claims", CURATED, str(tmp_path)
    ).create()
    table.append(make_claim_df("SP"))
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        table.append(make_claim_df("SPX"))
    assert [row.sguf for row in table.create().read().collect()] == ["SP"]
    with pytest.raises(ValueError, match="other columns"):
        CatalogTable(spark, "test_catalog", "claims", RAW).create()


def test_backfill_fills_only_unambiguous_matches_and_allows_later_appends(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), CURATED)
    refresh.append_export(
        make_export_df(spark, "vlrliquido", *[(amount,) for amount in "11234"]), table
    )
    columns = "vlrliquido nummes"
    exports = {
        "current": make_export_df(
            spark,
            columns,
            ("1", "5"),
            ("1.00", "5"),
            ("2", ""),
            ("2", None),
            ("3,0", "6"),
        ),
        "prior": make_export_df(spark, columns, ("1", "9"), ("2", "9"), ("3", "7")),
    }
    for _ in range(2):
        backfill.backfill_columns(table, exports, ["nummes"])
    refresh.append_export(make_export_df(spark, "vlrliquido", ("5",)), table)
    assert sorted(
        table.read().select("id", "vlrliquido", "fill_status", "nummes").collect()
    ) == [
        (1, Decimal(1), "current", "5"),
        (2, Decimal(1), "current", "5"),
        (3, Decimal(2), "ambiguous", None),
        (4, Decimal(3), "prior", "7"),
        (5, Decimal(4), "unmatched", None),
        (6, Decimal(5), None, None),
    ]


def test_surrogate_keys_are_stable_across_repeated_and_failed_loads(spark, tmp_path):
    columns = "nudeputadoid txnomeparlamentar vlrliquido"
    mart_table = Table(spark, str(tmp_path))
    mart.load_export(
        make_export_df(spark, columns, ("m", "Old"), ("z", "Gone"), ("k", "Kept")),
        mart_table,
    )
    second_export_df = make_export_df(
        spark,
        columns,
        ("m", "b"),
        ("m", "B"),
        ("k", ""),
        ("a", None),
        ("", "Office"),
        ("b", "Bad", "x"),
    )
    mart.load_export(second_export_df, mart_table)
    claims = collect_rows(mart.read_claims(mart_table))
    mart.load_export(second_export_df, mart_table)
    with pytest.raises(Exception, match="lost"):
        mart.load_export(
            second_export_df.selectExpr("*", "raise_error('lost') AS note"), mart_table
        )

    assert_same_rows(collect_rows(mart.read_claims(mart_table)), claims)
    expected_members = [
        (0, None, None),
        (1, "k", "Kept"),
        (2, "m", "B"),
        (3, "z", "Gone"),
        (4, "a", None),
    ]
    assert sorted(mart_table.read("members").collect()) == expected_members
    assert {row["row_no"]: row["member_key"] for row in claims} == {
        1: 2,
        2: 2,
        3: 1,
        4: 4,
        5: 0,
    }
    assert [
        (row.row_no, row.reason) for row in mart_table.read(mart.REJECTS).collect()
    ] == [(6, "invalid_value:vlrliquido")]
