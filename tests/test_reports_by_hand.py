"""Check reports against hand-calculated results on synthetic rows covering ties, nulls, gaps and boundaries."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from decimal import Decimal
from math import log10

import pytest

from ledgerflow.queries import all_queries
from tests import made_up
from tests.support import assert_same_rows, collect_rows

D = Decimal
JAN, FEB, MAR, MAY, JUN = (date(2021, month, 1) for month in (1, 2, 3, 5, 6))
CASES = {}


def register_case(query: str, expected: list[tuple], **tables: list[dict]) -> None:
    CASES[query] = (expected, tables)


def export(columns: str, *rows: tuple) -> list[dict]:
    return [
        {"row_no": row_no, **dict(zip(columns.split(), row))}
        for row_no, row in enumerate(rows, 1)
    ]


def curated(columns: str, *rows: tuple) -> list[dict]:
    blank_fields = dict.fromkeys(["sgpartido", "sguf", "txtdescricao", "txttrecho"], "")
    defaults = {
        **blank_fields,
        "numano": 2021,
        "nucarteiraparlamentar": 1,
        "vlrliquido": D(0),
        "vlrrestituicao": D(0),
    }
    return [
        {"id": row_id, **defaults, **dict(zip(columns.split(), row))}
        for row_id, row in enumerate(rows, 1)
    ]


def message(partition: int, offset: int, seconds: float, **fields: str | None) -> dict:
    timestamp = made_up.START + timedelta(seconds=seconds)
    payload = json.dumps(fields).encode()
    position = {"topic": "t", "msg_partition": partition, "msg_offset": offset}
    return {**position, "msg_time": timestamp, "time_type": 0, "msg_value": payload}


def chi_square(digits: list[int]) -> float:
    expected = {digit: len(digits) * log10(1 + 1 / digit) for digit in range(1, 10)}
    return sum((digits.count(digit) - n) ** 2 / n for digit, n in expected.items())


register_case(
    "spend_rollup",
    [
        (0, None, None, None, 3, 1, D(40), None),
        (1, 2021, None, None, 1, 1, D(40), 1.0),
        (1, 0, None, None, 2, 1, D(0), 0.0),
        (2, 2021, "SP", None, 1, 1, D(40), 1.0),
        (2, 0, "", None, 2, 1, D(0), None),
        (3, 2021, "SP", "", 1, 1, D(40), 1.0),
        (3, 0, "", "", 2, 1, D(0), None),
    ],
    curated_expenses=curated(
        "numano sguf nucarteiraparlamentar vlrliquido",
        (2021, "SP", 1, D(40)),
        (0, "", 1, D(5)),
        (0, "", 0, D(-5)),
    ),
)
register_case(
    "member_vs_peers",
    [
        (2021, "SP", "", 1, D(10), 2, 25.0, 0.0),
        (2021, "SP", "", 2, D(10), 2, 25.0, 0.0),
        (2021, "SP", "", 3, D(40), 2, 10.0, 1.0),
        (2021, "", "", 1, D(7), 0, None, None),
    ],
    curated_expenses=curated(
        "sguf nucarteiraparlamentar vlrliquido",
        *[("SP", 1, D(5))] * 2,
        ("SP", 2, D(10)),
        ("SP", 3, D(40)),
        ("SP", 0, D(99)),
        ("", 1, D(7)),
    ),
)
register_case(
    "member_party_history",
    [
        ("m", JAN, MAR, "A", 2, False),
        ("m", MAY, MAY, "B", 1, False),
        ("m", JUN, JUN, "A", 1, True),
    ],
    expense_rows=export(
        "nudeputadoid numano nummes sgpartido",
        *[
            ("m", "2021", month, party)
            for month, party in ["1B", "1a", "2 ", "3A", "5B", "5B", "5A", "6A"]
        ],
        ("m", "2021", "13", "C"),
        ("", "2021", "1", "C"),
    ),
)
register_case(
    "supplier_directory",
    [("012", "Bar", 2, 4, 1, JAN, MAR, D(3)), ("9", None, 0, 1, 0, None, None, D(0))],
    expense_rows=export(
        "txtcnpjcpf txtfornecedor nudeputadoid numano nummes vlrliquido",
        ("0.12", " Bar ", "m", "2021", "3", "1"),
        ("012", "bar", "m", "2021", "1", "2"),
        ("012", " ", "", "2021", "13", "1,5"),
        ("01-2", None, None, None, None, None),
        ("9", "", "", "", "", ""),
        ("n/a", "Nobody", "m", "2021", "1", "5"),
    ),
)
register_case(
    "supplier_concentration",
    [("m", D(20), 2, "10", 0.5, 0.5, 0.5), ("n", D(3), 1, "9", 1.0, 1.0, 0.0)],
    expense_rows=export(
        "nudeputadoid txtcnpjcpf vlrliquido",
        ("m", "9", "10"),
        ("m", "10", "10"),
        ("n", "9", "3"),
        ("n", "10", "-3"),
        ("", "10", "3"),
    ),
)
register_case(
    "route_legs",
    [("A", "B", 3, 1, 13.0), ("B", "A", 1, 1, 4.0)],
    curated_expenses=curated(
        "txttrecho nucarteiraparlamentar vlrliquido",
        (" a /B//b/A/B", 1, D(12)),
        ("A/B", 0, D(5)),
        ("A/a", 2, D(9)),
        ("A-B", 2, D(9)),
        ("A/B", 2, D(0)),
    ),
)
register_case(
    "top_suppliers",
    [
        (0, "", 1, "7", D(4), 2, 0.4),
        *[(0, "", rank, str(rank - 1), D(1), 1, 0.1) for rank in range(2, 6)],
    ],
    expense_rows=export(
        "numano txtcnpjcpf vlrliquido",
        *[("", tax_id, "1") for tax_id in "654321"],
        ("0", "7", "5"),
        (None, "7", "-1"),
        ("", "8", "0"),
        ("x", "9", "50"),
    ),
)
register_case(
    "top_members_by_year",
    [
        *[(2020, card_no, card_no, D(1), 1, None) for card_no in range(1, 11)],
        (2021, 1, 11, D(3), 2, 11),
        (2023, 1, 1, D(-2), 1, None),
    ],
    curated_expenses=curated(
        "numano nucarteiraparlamentar vlrliquido vlrrestituicao",
        *[(2020, card_no, D(1)) for card_no in range(11, 0, -1)],
        (2021, 11, D(5), D(1)),
        (2021, 11, D(0), D(1)),
        (2021, 0, D(99)),
        (2023, 1, D(-2)),
    ),
)
register_case(
    "duplicate_claims",
    [("1", "A7", D(10), 3, 2, 1, D(20))],
    expense_rows=export(
        "txtcnpjcpf txtnumero vlrdocumento idedocumento nudeputadoid",
        ("1", "a7 ", "10", "5", "m"),
        ("1.", "A7", "10.00", "05", "n"),
        ("1", "A7", "1e1", "6", ""),
        ("1", "A7", "10", "0", "o"),
        *[("2", "B1", "10", "8", "m")] * 2,
        ("3", "S/N", "10", "1", "m"),
        ("3", "S/N", "10", "2", "m"),
    ),
)
register_case(
    "match_ticket_credits",
    [
        (4, D(-1), 2, D(20), 1),
        (5, D(-2), 3, D(30), 0),
        (6, D(-3), None, None, None),
        (7, D(-4), None, None, None),
    ],
    expense_rows=export(
        "nudeputadoid txtcnpjcpf txtnumero datemissao vlrliquido",
        ("m", "1", "t", "2021-01-01 23:00:00", "10"),
        ("m", "1", "t", "2021-01-01 23:00:00", "20"),
        ("m", "1", "t", "2021-01-05", "30"),
        ("m", "1", "t", "2021-01-02 01:00:00", "-1"),
        ("m", "1", "t", "2021-01-05", "-2"),
        ("m", "1", "t", "2020-12-31", "-3"),
        ("m", "1", "t", "", "-4"),
    ),
)
register_case(
    "check_tax_ids",
    [
        ("11222333000181", "firm_ok", 2, D(2)),
        ("11222333000182", "firm_bad", 1, D(1)),
        ("00000000001", "person", 1, D(1)),
        ("123", "bad_length", 1, D(1)),
        ("", "missing", 2, D(1)),
    ],
    expense_rows=export(
        "txtcnpjcpf vlrliquido",
        *[
            (tax_id, "1")
            for tax_id in ("11.222.333/0001-81", "11222333000181", "11222333000182")
        ],
        *[(tax_id, "1") for tax_id in ("00000000001", "123", None)],
        ("none", "1,5"),
    ),
)
register_case(
    "first_digit_test",
    [(1, 3, chi_square([7, 7, 1]), 7), (2, 2, chi_square([1, 9]), 9)],
    curated_expenses=curated(
        "nucarteiraparlamentar vlrliquido",
        *[(1, D(amount)) for amount in ("0.07", "700", "1000", "0", "-3")],
        (2, D("0.10")),
        (2, D("999999.99")),
        (0, D(5)),
    ),
)
register_case(
    "filing_lag",
    [(2021, -1, 1, 0.25), (2021, 1, 2, 0.75), (2021, 24, 1, 1.0)],
    expense_rows=export(
        "numano nummes datemissao",
        *[
            ("2021", "1", issue_date)
            for issue_date in ("2021-02-01", "2020-12-31T23:00:00-03:00", "2020-12-01")
        ],
        *[("2021", "1", issue_date) for issue_date in ("2019-01-31", "")],
        ("2021", "13", "2021-01-01"),
    ),
)
register_case(
    "snapshot_diff",
    [
        ("2", "", "changed", "sguf,vlrliquido", "1", "1.0"),
        ("3", "", "removed", None, "5", None),
        ("3", "1", "added", None, None, "5"),
    ],
    prior_expense_rows=export(
        "idedocumento numparcela vlrliquido sguf",
        ("1", None, "8"),
        ("2", "", "1", None),
        ("3", "", "5"),
        ("0", "", "9"),
    ),
    expense_rows=export(
        "idedocumento numparcela vlrliquido sguf",
        ("1", None, "7"),
        ("1", None, "8"),
        ("2", "", "1.0", ""),
        ("3", "1", "5"),
    ),
)
register_case(
    "topic_offset_audit",
    [(0, 5, 3, 10, 3, 2, 2, 1500), (1, 1, 0, 0, 0, 0, 0, 0)],
    topic_messages=[
        *[
            message(0, offset, seconds)
            for offset, seconds in [(10, 9.5), (3, 10), (4, 10), (7, 8.4991), (8, 10)]
        ],
        message(1, 0, 0),
    ],
)
register_case(
    "reconcile_snapshot_curated",
    [
        (2021, 1, 1, 1, 1, D(10), D(11)),
        (0, 0, 0, 1, 0, D(0), D(0)),
        (2021, 2, 0, 0, 1, D(0), D(3)),
    ],
    expense_rows=export(
        "numano nucarteiraparlamentar vlrliquido",
        *[("2021", "1", amount) for amount in ("5", "5.004", "6,0")],
        ("", "", ""),
    ),
    curated_expenses=curated(
        "nucarteiraparlamentar vlrliquido", (1, D(5)), (1, D(6)), (2, D(3))
    ),
)
register_case(
    "reconcile_topic_raw",
    [
        ("a", "current", 2, 0),
        ("b", "stale", 1, 1),
        ("c", "not_published", 0, None),
        ("C", "not_stored", 1, None),
    ],
    topic_messages=[
        message(0, 1, 5, id="a", sguf="SP"),
        message(0, 2, 4, id="a", sguf="RJ"),
        message(0, 3, 0, id="b", sguf=""),
        message(0, 4, 0, id="C"),
        message(0, 5, 0, id=""),
    ],
    raw_expenses=[{"id": "a", "sguf": "SP"}, {"id": "b"}, {"id": "c"}],
)
FILTERS = [[{"field": "sguf", "wanted": state}] for state in ("SP", "SP", "XX", "RJ")]
PAGES = [
    (200, [{"sguf": "SP", "numano": ""}, {"sguf": "SP", "numano": 7}]),
    (200, []),
    (500, []),
]
register_case(
    "reconcile_api_snapshot",
    [(0, 1, 1, 1), (1, 1, 1, 1), (2, 0, 0, 0)],
    api_scans=[
        {"scan_id": i, "dataset": "d", "table_name": "t", "filters": filters}
        for i, filters in enumerate(FILTERS)
    ],
    api_responses=[
        {
            "response_id": i,
            "url": f"https://api.example.invalid/v1/dataset/d/t/data/?sguf={filters[0]['wanted']}&page=1",
            "status": status,
            "body": json.dumps({"results": results}),
        }
        for i, (filters, (status, results)) in enumerate(zip(FILTERS[1:], PAGES))
    ],
    expense_rows=export("sguf", ("SP",), ("SP",), ("RJ",)),
)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def run_query(query: str, folder):
        return collect_rows(
            all_queries()[query](spark, made_up.write_tables(folder, CASES[query][1]))
        )

    with ThreadPoolExecutor(5) as pool:
        yield {
            query: pool.submit(run_query, query, tmp_path_factory.mktemp(query))
            for query in CASES
        }


@pytest.mark.parametrize("query", CASES)
def test_report_matches_expected_rows(results, query):
    actual = results[query].result()
    assert_same_rows(
        actual, [dict(zip(actual[0], row, strict=True)) for row in CASES[query][0]]
    )
