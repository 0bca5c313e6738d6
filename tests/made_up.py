"""Generators for small test tables. All values are synthetic, and the malformed ones are intentional.

Values are sampled from short lists so that key collisions and ties are common. The data is also skewed: one
member, one supplier, one message id and one group of duplicates each account for about a third of their table.
"""

from __future__ import annotations

import csv
import gzip
import io
import json
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerflow.expenses import SOURCE_FIELDS
from ledgerflow.queries.tables import RECORDED_API

START = datetime(2024, 4, 1, tzinfo=UTC)
TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
TEXT_FIELDS = [(name, pa.string()) for name in SOURCE_FIELDS]
MONEY_TYPE = pa.decimal128(8, 2)
HEADER_TYPE = pa.struct([("key", pa.string()), ("value", pa.binary())])
FILTER_TYPE = pa.struct([("field", pa.string()), ("wanted", pa.string())])
SCHEMAS = {
    "expense_rows": [("row_no", pa.int64()), *TEXT_FIELDS],
    "prior_expense_rows": [("row_no", pa.int64()), *TEXT_FIELDS],
    "raw_expenses": [("id", pa.string()), *TEXT_FIELDS],
    "curated_expenses": [
        ("id", pa.int64()),
        ("numano", pa.int32()),
        ("datemissao", pa.timestamp("us")),
        ("sgpartido", pa.string()),
        ("sguf", pa.string()),
        ("txtdescricao", pa.string()),
        ("vlrliquido", MONEY_TYPE),
        ("vlrrestituicao", MONEY_TYPE),
        ("nucarteiraparlamentar", pa.int32()),
        ("txttrecho", pa.string()),
    ],
    "snapshot_files": [
        ("file_id", pa.int64()),
        ("dataset", pa.string()),
        ("table_name", pa.string()),
        ("fetched_at", TIMESTAMP_TYPE),
        ("content", pa.binary()),
    ],
    "topic_messages": [
        ("msg_offset", pa.int64()),
        ("msg_partition", pa.int64()),
        ("topic", pa.string()),
        ("msg_time", TIMESTAMP_TYPE),
        ("time_type", pa.int32()),
        ("msg_key", pa.binary()),
        ("msg_value", pa.binary()),
        ("headers", pa.list_(HEADER_TYPE)),
    ],
    "api_scans": [
        ("scan_id", pa.int64()),
        ("dataset", pa.string()),
        ("table_name", pa.string()),
        ("filters", pa.list_(FILTER_TYPE)),
    ],
    "api_responses": [
        ("response_id", pa.int64()),
        ("url", pa.string()),
        ("requested_at", TIMESTAMP_TYPE),
        ("status", pa.int32()),
        ("body", pa.string()),
    ],
    "events": [
        ("event_id", pa.int64()),
        ("ts", pa.timestamp("us")),
        ("user_id", pa.int64()),
        ("event_type", pa.string()),
        ("value", pa.float64()),
        ("props", pa.string()),
    ],
}

NOTES = [
    "None",
    'say "hi", twice',
    "back\\",
    "two\nlines",
    "cr\r\nlf",
    " padded ",
    "🙂",
    "a,sguf:b",
    "é" * 200,
]
ROUTES = ["", "A/B", " a / b /A/B", "A/A", "A//C/", "C", 'Q"/\\', "line\r\nbreak/B"]
AMOUNTS = [
    "10",
    "10.00",
    "0.07",
    "1.005",
    "2500",
    "5000",
    "5000.005",
    "-10",
    "-2500",
    "0",
    "",
    " 4e3 ",
    ".5",
    "5.",
]
BAD_AMOUNTS = [
    "12,50",
    "NaN",
    " ",
    "999999.995",
    "1e7",
    "R$ 5",
    "1d",
    "R$1.234,5",
    "-1,234",
    "R$ 1.234",
]
TIMES = [
    "2018-11-04",
    "2023-01-31T23:59:59Z",
    "2023-02-01 00:00:00.25",
    "2022-12-05T10:00:00-03:00",
    "0202-03-04",
    "",
]
TYPICAL_VALUES = {
    "numano": ["2021", "2022", "2023", "2023", " 2024 ", "+2022", ""],
    "nummes": ["1", "2", "2", "02", "12", "13"],
    "datemissao": TIMES,
    "idedocumento": ["7"] * 40 + [str(number) for number in range(60)] + ["", " 7"] * 3,
    "numparcela": ["0", "0", "", "1"],
    "nudeputadoid": ["1"] * 4 + ["2", "3", "4", "5", "6", "10", "é", ""],
    "nucarteiraparlamentar": ["1", "1", "2", "3", "", "-4"],
    "sgpartido": ["AB", "AB", " ab ", "Ç", "", "AB" + " " * 20],
    "sguf": ["XA", "XB", "XA  ", "", "🙂É"],
    "txtdescricao": ["VOO", "VOO", "TÁXI, PEDÁGIO", "voo", "", "a: b & c*~+"],
    "txtcnpjcpf": ["11222333000181"] * 20
    + ["11.222.333/0001-81", "11222333000182", "00000000191", "n/a", ""]
    + [f"{number:03d}" for number in range(45)],
    "txtnumero": ["n1", " N1 ", "n1", "2", "s/n", ""],
    "txttrecho": ROUTES,
    "txtpassageiro": ["", "", *NOTES],
    "vlrliquido": AMOUNTS,
    "vlrdocumento": AMOUNTS,
    "vlrglosa": ["0", "", "0", "0.5"],
    "vlrrestituicao": ["", "", "0.505"],
}
MALFORMED_VALUES = {
    "numano": ["2021.0", "2147483648", "1_000", "٢٠٢١"],
    "datemissao": [
        "2019",
        "2019-02-30",
        "04/03/2021",
        "31/02/2021",
        "2021-03-04T24:00:00",
        "2021-03-04Z",
        "2021-03-04\n",
    ],
    "sguf": ["XAX", " XA"],
    "txttrecho": ["x" * 128],
    "vlrliquido": BAD_AMOUNTS,
    "vlrglosa": BAD_AMOUNTS,
}
SUPPLIER_NAMES = [
    "Padaria Ação",
    "PADARIA ACAO.",
    "PADARIA ACA0",
    "PADARIAS ACAO",
    "PADRAIA ACAO",
    "ADARIA ACAO",
    "CURTO",
    "--",
]


def claim(rng: random.Random, corruption_rate: float = 0.03) -> dict:
    row = {name: rng.choice(TYPICAL_VALUES.get(name, ["0"])) for name in SOURCE_FIELDS}
    # Consecutive short tax ids share a supplier name, which links them transitively.
    tax_id = row["txtcnpjcpf"]
    shared_name = (
        f"ELO NUMERO {int(tax_id) + rng.randrange(2)}"
        if len(tax_id) == 3 and tax_id < "030"
        else None
    )
    row["txtfornecedor"] = shared_name or rng.choice(
        SUPPLIER_NAMES if len(tax_id) != 3 else ["Fornecedor a confirmar", ""]
    )
    for name in SOURCE_FIELDS:
        if rng.random() < corruption_rate:
            row[name] = rng.choice([None, *MALFORMED_VALUES.get(name, [])])
    return row


def claims(rng: random.Random, n: int, corruption_rate: float = 0.03) -> list[dict]:
    duplicate_row = claim(rng, 0)
    return [
        dict(duplicate_row) if rng.random() < 0.3 else claim(rng, corruption_rate)
        for _ in range(n)
    ]


def assign_ids_and_shuffle(
    rng: random.Random, rows: list[dict], id_column: str
) -> list[dict]:
    """Assign ascending, non-contiguous ids that exceed 32 bits, then return the rows shuffled."""
    ids = sorted(rng.sample(range(1, 1 << 40), len(rows)))
    rows = [{**row, id_column: row_id} for row, row_id in zip(rows, ids)]
    rng.shuffle(rows)
    return rows


def gzip_csv(records: list[list[str | None]], line_terminator: str = "\r\n") -> bytes:
    buffer = io.StringIO(newline="")
    csv.writer(buffer, lineterminator=line_terminator).writerows(records)
    return gzip.compress(buffer.getvalue().encode(), mtime=0)


def snapshot_records(
    rows: list[dict], header: tuple[str, ...] = SOURCE_FIELDS
) -> list[list[str | None]]:
    return [list(header), *[[row.get(name, "x") for name in header] for row in rows]]


def downloads(rng: random.Random) -> list[dict]:
    valid_content = gzip_csv(snapshot_records(claims(rng, 150, 0)))
    ragged = snapshot_records(claims(rng, 12, 0))
    ragged[2:5] = [ragged[2][:9], [], ragged[4] + ["more", ""]]
    contents = [
        gzip_csv(snapshot_records(claims(rng, 20, 0), SOURCE_FIELDS[::-1]), "\n"),
        valid_content,
        gzip_csv(snapshot_records(claims(rng, 40, 0.2))),
        gzip_csv([[], *ragged]),
        None,
        valid_content[:-20],
        b"<html>not found</html>",
        b"",
        gzip.compress(b""),
        gzip.compress("numano,txtfornecedor\n2021,AÇÃO\n".encode("latin-1")),
        gzip_csv(snapshot_records([])),
        gzip_csv(
            snapshot_records(
                claims(rng, 5, 0), ("id", *SOURCE_FIELDS[1:], "SGUF", "a,b")
            )
        ),
        gzip_csv(snapshot_records(claims(rng, 5, 0), SOURCE_FIELDS[:-1])),
        gzip_csv(
            [[*SOURCE_FIELDS, "sguf"], ["0"] + [""] * 28 + ["XB"], ["1"] + [""] * 28]
        ),
        valid_content,
        gzip_csv(snapshot_records(claims(rng, 3, 0)))
        + gzip_csv(snapshot_records(claims(rng, 3, 0))[1:]),
        valid_content,
    ]
    rows = [
        {
            "dataset": rng.choice(["set a", "_ção%20"]),
            "table_name": rng.choice(["t1", "T1", ".t2"]),
            "fetched_at": START + timedelta(hours=rng.randrange(3)),
            "content": content,
        }
        for content in contents
    ]
    return assign_ids_and_shuffle(rng, rows, "file_id")


def payload(rng: random.Random) -> bytes | None:
    message_id = rng.choice(["hot"] * 40 + [f"m{number}" for number in range(100)])
    record = {"id": message_id, **claim(rng)}
    pairs = ",".join(
        f"{name}:{value}" for name, value in record.items() if name != "id"
    )
    format_selector = rng.random()
    if format_selector < 0.65:
        record.update(
            rng.choice(
                [
                    {},
                    {},
                    {"nummes": 2},
                    {"SGUF": "ZZ", "extra": {"sguf": 1}},
                    {"numlote": True},
                ]
            )
        )
        return json.dumps(record, ensure_ascii=rng.random() < 0.5).encode()
    if format_selector < 0.85:
        return f"id:{message_id}, {pairs}".encode()
    malformed = [
        None,
        b"",
        b"[1]",
        b'"x"',
        b"null",
        b'{"id": "a"',
        b'{"id": "a"} x',
        b'{"id": ""}',
        b'{"ID": "a"}',
        b"{}",
    ]
    edge_cases = [
        b"id:, sguf:X",
        b"id:a",
        b"id:a, other:1",
        b"id:a,b, sguf:None",
        b"id:a, ",
        '{"id": "é"}'.encode("latin-1"),
    ]
    return rng.choice(malformed + edge_cases)


def messages(rng: random.Random, n: int = 500) -> list[dict]:
    offsets = {0: 0, 1: (1 << 33) - 70_000, 7: 65_500}
    rows = []
    for step in range(n):
        partition = rng.choice([0, 0, 1, 7])
        offsets[partition] += rng.choice([1, 1, 1, 2, 40_000])
        delay = timedelta(
            minutes=rng.choice([0, 0, 0, 10, 30 * 60]),
            microseconds=rng.choice([0, 0, 1, 1500]),
        )
        rows.append(
            {
                "msg_offset": offsets[partition],
                "msg_partition": partition,
                "topic": "claims",
                "msg_time": START + timedelta(minutes=10 * (step // 4)) - delay,
                "time_type": 0,
                "msg_key": rng.choice([None, None, b""]),
                "msg_value": payload(rng),
                "headers": rng.choice(
                    [
                        None,
                        [],
                        [
                            {"key": "b", "value": None},
                            {"key": None, "value": b"x"},
                            {"key": "a"},
                        ],
                    ]
                ),
            }
        )
    rng.shuffle(rows)
    return rows


def scan_url(filters: list[dict] | None) -> str:
    query_string = "".join(
        f"{pair['field']}={quote(pair['wanted'] or '', safe='')}&"
        for pair in filters or []
    )
    return f"{RECORDED_API}dataset/set/table/data/?{query_string}page=1"


def generate_api_scans(
    rng: random.Random, expense_rows: list[dict]
) -> tuple[list[dict], list[dict]]:
    """Generate API scans covering every pagination outcome, along with their recorded responses."""
    conditions = [
        None,
        [],
        [("sguf", "")],
        [("sguf", None)],
        [("unknown", "1")],
        [("numano", "2021"), ("numano", "2021")],
        [("numano", "2021"), ("numano", "2022")],
        [("sguf", "XA"), ("numano", "2023")],
        [("numano", "2023"), ("sguf", "XA")],
        *[
            [("txtdescricao", value), ("nummes", "1")]
            for value in TYPICAL_VALUES["txtdescricao"]
        ],
        *[[("nudeputadoid", value)] for value in TYPICAL_VALUES["nudeputadoid"]],
    ]
    filter_lists = [
        pairs and [{"field": field, "wanted": value} for field, value in pairs]
        for pairs in conditions
    ]
    outcomes = [
        "end",
        "loop",
        "absent",
        "missing",
        "throttled",
        "error",
        "empty",
        "cut",
        "shapeless",
        "end",
        "self",
    ]
    responses = []
    for index, (url, filters) in enumerate(
        {scan_url(filters): filters for filters in filter_lists}.items()
    ):
        outcome = outcomes[index % len(outcomes)]
        rows = [
            row
            for row in expense_rows
            if all(row.get(f["field"]) == f["wanted"] for f in filters or [])
        ]
        urls = [url] + [
            f"https://mirror.example.invalid/{index}/{page}"
            for page in range(rng.choice([0, 1, 3, 16]))
        ]
        last_link = {
            "end": None,
            "empty": "",
            "loop": urls[len(urls) // 2],
            "self": urls[-1],
        }.get(outcome, f"{url}&last")
        for page_url, next_url in zip(urls, [*urls[1:], last_link]):
            page = {
                "next": next_url,
                "results": rng.sample(rows, min(len(rows), rng.randrange(4))),
            }
            if outcome == "absent" and page_url == urls[-1]:
                del page["next"]
            responses += [(page_url, 429, None)] * rng.randrange(3) + [
                (page_url, 200, json.dumps(page))
            ]
            responses += rng.choice(
                [[], [(page_url, 429, None), (page_url, 500, "late")]]
            )
        failures = {
            "throttled": (429, ""),
            "error": (500, '{"results": []}'),
            "cut": (200, '{"results": ['),
        }
        failures["shapeless"] = (200, '{"results": {}}')
        responses += (
            [(last_link, *failures[outcome])] * 2 if outcome in failures else []
        )
    scans = [
        {"dataset": "set", "table_name": "table", "filters": filters}
        for filters in filter_lists
    ]
    response_log = [
        {"url": url, "requested_at": START, "status": status, "body": body}
        for url, status, body in responses
    ]
    return assign_ids_and_shuffle(rng, scans, "scan_id"), assign_ids_and_shuffle(
        rng, response_log, "response_id"
    )


def curated(rng: random.Random, n: int = 600) -> list[dict]:
    def make_row() -> dict:
        cents = rng.choice(
            [
                1000,
                1000,
                7,
                0,
                -25050,
                250_000,
                rng.randrange(200_000),
                rng.randrange(3000),
            ]
        )
        cents = 99_999_999 if rng.random() < 0.01 else cents
        return {
            "numano": rng.choice([0, 2021, 2022, 2023, 2023, 2024, -5]),
            "datemissao": rng.choice(
                [None, datetime(2018, 11, 4), datetime(2023, 2, 1, 0, 0, 0, 250_000)]
            ),
            "sgpartido": rng.choice(["AB", " ab ", "", '"', "#"]),
            "sguf": rng.choice(["XA", "XA", ""]),
            "txtdescricao": rng.choice(["VOO", "VOO", "TÁXI, PEDÁGIO", "", "None"]),
            "vlrliquido": Decimal(cents).scaleb(-2),
            "vlrrestituicao": Decimal(rng.choice(["0.00", "0.00", "0.51"])),
            "nucarteiraparlamentar": rng.choice([1] * 6 + list(range(14))),
            "txttrecho": rng.choice([*ROUTES, "lone\rreturn", "two\nlines", "\n\n"]),
        }

    duplicate_row = make_row()
    return assign_ids_and_shuffle(
        rng,
        [duplicate_row if rng.random() < 0.3 else make_row() for _ in range(n)],
        "id",
    )


def events(rng: random.Random, n: int = 300) -> list[dict]:
    return [
        {
            "event_id": rng.choice([1 << 40] * 30 + list(range(60))),
            "ts": rng.choice(
                [None, datetime(2018, 11, 4, 0, 30), datetime(2018, 11, 4, 0, 30, 0, 1)]
            ),
            "user_id": rng.choice([None, -1, 2**63 - 1]),
            "event_type": rng.choice([None, "", "\uffff", "🙂"]),
            "value": rng.choice([None, float("nan"), float("-inf"), 0.1 + 0.2, 5e-324]),
            "props": rng.choice([None, "", '{"k":  1.50}', *NOTES]),
        }
        for _ in range(n)
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    current = claims(rng, 900)
    prior = [
        {**row, "vlrglosa": None} if rng.random() < 0.1 else row
        for row in current[100:]
    ] + claims(rng, 30)
    prior = [row for row in prior if row["idedocumento"] not in ("11", "12")] + [
        {**current[0], "idedocumento": "gone"}
    ]
    scans, responses = generate_api_scans(rng, current)
    return {
        "expense_rows": assign_ids_and_shuffle(rng, current, "row_no"),
        "prior_expense_rows": assign_ids_and_shuffle(rng, prior, "row_no"),
        "raw_expenses": [
            {**row, "id": f"m{number}"}
            for number, row in enumerate(claims(rng, 120), start=50)
        ],
        "curated_expenses": curated(rng),
        "snapshot_files": downloads(rng),
        "topic_messages": messages(rng),
        "api_scans": scans,
        "api_responses": responses,
        "events": events(rng),
    }


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name]))


def write_tables(folder: Path, tables: dict[str, list[dict]], n_files: int = 1) -> str:
    """Write every table as Parquet under `folder` and return its path. Tables not in `tables` are written empty."""
    for name in SCHEMAS:
        rows = tables.get(name, [])
        path = folder / f"{name}.parquet"
        path.mkdir(parents=True)
        for part in range(n_files):
            pq.write_table(
                arrow_table(name, rows[part::n_files]), path / f"part-{part}.parquet"
            )
    return str(folder)
