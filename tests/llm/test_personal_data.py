"""Test PII detection against reference regular expressions. All addresses, numbers and keys are synthetic."""

import hashlib
import ipaddress
import random
import re

import pyarrow.parquet as pq
import pytest

from ledgerflow.llm import check_digits, personal_data, queries
from ledgerflow.llm.personal_data import (
    Recognizer,
    find_personal_data,
    mask_personal_data,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    document_table,
    documents,
    edge_case_rows,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows


def digits(text):
    return [int(character) for character in text if character.isdigit()]


def is_luhn_valid(text):
    return (
        sum(
            sum(divmod(digit * (position % 2 + 1), 10))
            for position, digit in enumerate(digits(text)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 12 <= len(digits(text)) <= 19 and is_luhn_valid(text),
    ),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda text: 9 <= len(digits(text)) <= 15),
}


def reference_result(row):
    spans = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_DETECTORS.items())
        for match in re.finditer(pattern, row["text"] or "")
        if is_valid(match[0])
    )
    counts = {
        f"n_{kind}": sum(span[1] == rank for span in spans)
        for rank, kind in enumerate(REFERENCE_DETECTORS)
    }
    digest = hashlib.sha256(",".join(span[2] for span in spans).encode()).hexdigest()
    return {"doc_id": row["doc_id"], **counts, "base_sha256": digest}


def detect_pii_spans(spark, texts, **options):
    rows = (
        find_personal_data(documents(spark, enumerate(texts)), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [
        [
            (span.kind, row.text[span.start : span.end], span.score)
            for span in row.findings
        ]
        for row in rows
    ]


@pytest.mark.parametrize("data", ["sample", "tangled"])
def test_base_spans_match_reference_regexes_and_sql(
    request, harsh_spark, spark, tmp_path, data
):
    folder = (
        request.getfixturevalue("sample_dir") if data == "sample" else str(tmp_path)
    )
    if data == "tangled":
        rng = random.Random(0)
        fragments = [
            *"a_@.-+ (0)9é😀\n",
            "x@y.z",
            "1.2.",
            "255",
            "256",
            "0" * 12,
            "4111 1111 1111 1111",
            "+44 20 7946",
        ]
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(1500)
        ]
        texts += [
            None,
            "a@b.c_d@e.f",
            "1.2.3.4.5.6.7.8",
            "999.1.2.3.4",
            "1.2.3." + "0" * 30 + "7",
            "1.2.3." + "9" * 30,
        ]
        pq.write_table(document_table(enumerate(texts)), tmp_path / "documents.parquet")
    input_table = pq.read_table(f"{folder}/documents.parquet")
    expected = [reference_result(row) for row in input_table.to_pylist()]
    assert all(
        any(row[f"n_{kind}"] for row in expected) for kind in REFERENCE_DETECTORS
    )
    assert_same_rows(
        run_sql(personal_data.BASE_SPANS_SQL, documents=input_table), expected
    )
    for session in (spark, harsh_spark):
        rows = collect_rows(queries.personal_data_spans(session, folder).drop("scores"))
        for row in rows:
            base_spans = [
                span
                for span in row.pop("spans").split(",")
                if span.partition(":")[0] in REFERENCE_DETECTORS
            ]
            assert (
                hashlib.sha256(",".join(base_spans).encode()).hexdigest()
                == row["base_sha256"]
            )
        assert_same_rows(rows, expected)


def test_check_digits_accept_valid_numbers_and_reject_typos(spark):
    valid = [
        ("iban", "GB82 WEST 1234 5698 7654 32"),
        ("iban", "DE89370400440532013000"),
        ("iban", "BE68 5390 0754 7034"),
        ("cpf", "111.444.777-35"),
        ("cnpj", "11.222.333/0001-81"),
        ("dni", "12345678Z"),
        ("card", "4111-1111-1111-1111"),
    ]
    mistyped = [
        (kind, f"{number[:index]}{(int(digit) + 1) % 10}{number[index + 1 :]}")
        for kind, number in valid
        for index, digit in enumerate(number)
        if digit.isdigit()
    ]
    cases = [*valid, *mistyped, ("cpf", "111.111.111-11")]
    actual = detect_pii_spans(spark, [f"é {number} BIC" for _, number in cases])
    assert [
        case
        for case, spans in zip(cases, actual)
        if case in [span[:2] for span in spans]
    ] == valid


def test_context_words_adjust_score(spark):
    padding = " " * personal_data.CONTEXT_CHARACTERS
    cases = {
        "10.0.0.1": [("ip", "10.0.0.1", 0.6)],
        "Client 10.0.0.1": [("ip", "10.0.0.1", 0.95)],
        "version 10.0.0.1": [("ip", "10.0.0.1", 0.25)],
        "123-45-6789": [],
        "123-45-6789 is the SSN": [("ssn", "123-45-6789", 0.75)],
        f"SSN{padding}123-45-6789": [],
        "SSN 666-45-6789": [],
        "TÉLÉPHONE : 01 99 00 12 34": [("local_phone", "01 99 00 12 34", 0.6)],
        "hotel 01 99 00 12 34": [],
        "call about order 0199001234": [],
        "tel +1 (202) 555-0100": [("phone", "+1 (202) 555-0100", 1.0)],
        "cpf 11144477735, 1999-01-02": [("cpf", "11144477735", 0.65)],
        'my_own_service_access_key = "made0up0for0the0test0"': [
            ("credential", "made0up0for0the0test0", 0.6)
        ],
        "public key made0up0for0the0test0": [],
        "born 1999-01-02": [("birth_date", "1999-01-02", 0.55)],
    }
    assert dict(zip(cases, detect_pii_spans(spark, cases))) == cases


def test_detects_ipv6_addresses_and_card_numbers_with_adjacent_digits(spark):
    cases = {
        "card 4111 1111 1111 1111 12/29": [
            ("adjoined_card", "4111 1111 1111 1111", 0.65)
        ],
        "1 3782 822463 10005, CVV": [("adjoined_card", "3782 822463 10005", 0.65)],
        "card 4111 1111 1111 1113 12/29": [],
        "sums 4111 1111 1111 1111 12": [],
        "card 4111 1111 1111 1111": [("card", "4111 1111 1111 1111", 0.95)],
        "from [2001:db8::8a2e:7334]:443.": [("ipv6", "2001:db8::8a2e:7334", 0.6)],
        "host:2001:DB8:0:0:0:0:0:1: refused": [("ipv6", "2001:DB8:0:0:0:0:0:1", 0.95)],
        "at 12:30:45, ::1, std::bad::cafe, a[1::2], 00:00:5e:00:53:01": [],
    }
    assert dict(zip(cases, detect_pii_spans(spark, cases))) == cases


def test_ipv6_validation_matches_standard_library(spark):
    def is_valid_ipv6(text):
        try:
            return (
                bool(ipaddress.IPv6Address(text).version)
                and len(re.findall("[^:]+", text)) >= 3
            )
        except ValueError:
            return False

    rng = random.Random(0)
    groups = ["", "0", "db8", "FFFF", "12345"]
    texts = [
        ":".join(rng.choices(groups, [3, 5, 5, 5, 1], k=rng.randint(1, 10)))
        for _ in range(3000)
    ]
    docs = documents(spark, enumerate(texts))
    valid_addresses = {
        row.text
        for row in docs.filter(check_digits.is_ipv6_address(docs.text)).collect()
    }
    assert len(valid_addresses) > 100 and valid_addresses == set(
        filter(is_valid_ipv6, texts)
    )


def test_supports_custom_recognizer(spark):
    recognizer = Recognizer("badge", "№[0-9]+", 0.2, cues=["badge"])
    assert detect_pii_spans(
        spark, ["№1" + " " * 50 + "badge №22"], recognizers=[recognizer]
    ) == [[("badge", "№22", 0.55)]]


def test_masking_merges_overlapping_spans(spark):
    cases = {
        None: None,
        "": "",
        "😀 a@b.example é 10.0.0.1": "😀 <EMAIL> é <IP>",
        "u@10.0.0.1.x.10.0.0.2.example!": "<EMAIL>!",
        "a@b.c_d@e.f": "<EMAIL><EMAIL>",
    }
    masked_df = mask_personal_data(documents(spark, enumerate(cases))).orderBy("doc_id")
    assert [row.text for row in masked_df.collect()] == list(cases.values())


def test_scans_very_long_texts_without_truncation(spark):
    prefixes = [
        "7" * 500_000,
        "1 " * 250_000,
        "a" * 500_000,
        "a." * 250_000,
        "+1" + " " * 500_000,
        "a:" * 250_000,
    ]
    *actual, (long_email_span,) = detect_pii_spans(
        spark,
        [*(f"{prefix}, z@y.example" for prefix in prefixes), "a@b" + ".c" * 200_000],
    )
    assert (
        actual == [[("email", "z@y.example", 0.85)]] * len(prefixes)
        and len(long_email_span[1]) == 400_003
    )
    masked_row = mask_personal_data(
        documents(spark, [(1, "é 10.0.0.1," * 60_000)])
    ).first()
    assert masked_row.text == "é <IP>," * 60_000
    assert [span.start for span in masked_row.findings] == list(range(2, 660_000, 11))


def test_masking_preserves_edge_case_rows_without_python_udf_or_shuffle(spark, capsys):
    docs = with_conflicting_columns(
        spark.createDataFrame(document_table(edge_case_rows()))
    ).selectExpr("*", "1 AS findings")
    masked_df = mask_personal_data(docs)
    assert_same_rows(
        collect_rows(masked_df), [{**row, "findings": []} for row in collect_rows(docs)]
    )
    assert (
        set(CONFLICTING_COLUMNS) < set(masked_df.columns)
        and mask_personal_data(docs.limit(0)).collect() == []
    )
    masked_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
