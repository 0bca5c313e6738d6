"""Tests for message encoding and decoding, using synthetic and often deliberately malformed payloads."""

import json
from datetime import UTC, date, datetime
from itertools import product

import pyarrow as pa
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerflow.expenses import RAW
from ledgerflow.functions.identifiers import random_uuid
from ledgerflow.functions.json import parse_element, parse_object
from ledgerflow.operators import messages
from ledgerflow.plans import recovery
from ledgerflow.sinks import KeyedTable
from ledgerflow.spec import Field, text_fields, to_ddl
from tests.brute_force import UUID4
from tests.support import collect_rows

FIELD_NAMES = ["id", "sguf", "txtdescricao", "txttrecho"]
FEW_EXAMPLES = settings(
    max_examples=6,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def make_payload_df(spark, payloads):
    encoded = [
        payload.encode() if isinstance(payload, str) else payload
        for payload in payloads
    ]
    return spark.createDataFrame(
        pa.table({"msg_value": pa.array(encoded, pa.binary())})
    )


def test_encode_pairs_produces_exact_payload(spark):
    df = spark.createDataFrame(
        [("u1", "", "TÁXI, PEDÁGIO", None)], to_ddl(text_fields(FIELD_NAMES))
    )
    payload = df.select(
        messages.encode_pairs("id", messages.format_pairs_from_columns(FIELD_NAMES[1:]))
    ).first()[0]
    assert payload == "id:u1, sguf:,txtdescricao:TÁXI, PEDÁGIO,txttrecho:None".encode()


def test_decode_json_reports_first_matching_reject_reason(spark):
    cases = {
        None: [' {"id": "a"}\n', '{"id": 0}', '{"id": null, "id": "a"}'],
        "no_payload": [None, b""],
        "not_utf8": [b'{"id": "\xe9"}', b"id:\xff", b'{"id": "\xed\xa0\x80"}'],
        "key_value_text": ["id:a, sguf:X", "id:"],
        "not_json_object": [
            '{"id": "a"',
            '{"id": "a"} x',
            '{"id": "a"}{"id": "b"}',
            '{"id": "a"},{}',
            '{"id": "a"}]',
        ]
        + [
            '[{"id": "a"}]',
            "1",
            "null",
            " ",
            "{'id': 'a'}",
            '{"id": "a",}',
            '{"id": "a", "x": NaN}',
            '{"id": "a\tb"}',
        ],
        "no_id": [
            "{}",
            '{"id": ""}',
            '{"ID": "a"}',
            '{"id": "a", "id": null}',
            '{"x": {"id": "a"}}',
        ],
    }
    payloads = [payload for group in cases.values() for payload in group]
    reasons = [
        row["reason"]
        for row in collect_rows(
            messages.decode_json(make_payload_df(spark, payloads), FIELD_NAMES)
        )
    ]
    assert list(zip(payloads, reasons)) == [
        (payload, reason) for reason, group in cases.items() for payload in group
    ]


def test_decode_json_matches_fields_case_sensitively_and_returns_strings(spark):
    payload = '{"id": "u1", "SGUF": "XA", "txtdescricao": 7, "txttrecho": {"a":[true]}, "other": 1}'
    (row,) = collect_rows(
        messages.decode_json(make_payload_df(spark, [payload]), FIELD_NAMES).select(
            *FIELD_NAMES
        )
    )
    assert row == {
        "id": "u1",
        "sguf": None,
        "txtdescricao": "7",
        "txttrecho": '{"a":[true]}',
    }


def test_decode_pairs_splits_only_on_known_field_names(spark):
    payloads = [
        "id:a,b, txttrecho:x,y:z,\nid:1, sguf:no,sguf:None",
        "id:a, sguf:1,txttrecho:x,sguf:2",
        "id:, sguf:1",
        "id:a,sguf:1",
        "id:a, SGUF:1",
        '{"id": "a"}',
    ]
    decoded = collect_rows(
        messages.decode_pairs(make_payload_df(spark, payloads), FIELD_NAMES).drop(
            "msg_value"
        )
    )
    assert [row["reason"] for row in decoded] == [
        None,
        "ambiguous",
        "malformed",
        "malformed",
        "malformed",
    ]
    assert decoded[0] == {
        "reason": None,
        "id": "a,b",
        "sguf": None,
        "txtdescricao": None,
        "txttrecho": "x,y:z,\nid:1, sguf:no",
    }
    assert all(row[name] is None for row in decoded[1:] for name in FIELD_NAMES)


@FEW_EXAMPLES
@given(
    values=st.lists(
        st.tuples(st.text(min_size=1), *[st.none() | st.text()] * 3),
        min_size=30,
        max_size=60,
    )
)
def test_json_round_trip_preserves_arbitrary_strings(spark, values):
    df = spark.createDataFrame(values, to_ddl(text_fields(FIELD_NAMES)))
    encoded_df = df.select(
        messages.encode_json(text_fields(FIELD_NAMES)).alias("msg_value")
    )
    decoded = collect_rows(messages.decode_json(encoded_df, FIELD_NAMES))
    assert [tuple(row[name] for name in FIELD_NAMES) for row in decoded] == values
    assert [json.loads(row["msg_value"]).get("sguf") for row in decoded] == [
        value[1] for value in values
    ]


@FEW_EXAMPLES
@given(
    values=st.lists(st.text('{}[]",: id1\\', max_size=4), min_size=60, max_size=120),
    cut=st.integers(0, 11),
)
def test_corrupted_json_validation_matches_python_parser(spark, values, cut):
    def is_accepted(payload):
        try:
            return json.loads(payload).get("id") not in (None, "")
        except (ValueError, AttributeError):
            return False

    valid_json = '{"id": "a"}'
    payloads = [valid_json[:cut] + fragment + valid_json[cut:] for fragment in values]
    decoded = collect_rows(
        messages.decode_json(make_payload_df(spark, payloads), FIELD_NAMES)
    )
    assert [
        (payload, row["reason"] is None) for payload, row in zip(payloads, decoded)
    ] == [(payload, is_accepted(payload)) for payload in payloads]


def test_json_round_trip_preserves_typed_values_in_any_timezone(harsh_spark):
    fields = [
        Field("id", "bigint"),
        Field("at", "timestamp"),
        Field("day", "date"),
        Field("blob", "binary"),
        Field("ok", "boolean"),
    ]
    # Both timestamps map to 23:30 in São Paulo because daylight saving time ended that night.
    values = [
        (
            1,
            datetime(2019, 2, 17, hour, 30, tzinfo=UTC),
            date(1999, 1, 2),
            b"\x00\xff",
            True,
        )
        for hour in (1, 2)
    ]
    df = harsh_spark.createDataFrame(
        [*values, (2, None, None, b"", None)], to_ddl(fields)
    )
    encoded_df = df.select(messages.encode_json(fields).alias("msg_value")).union(
        make_payload_df(harsh_spark, ['{"id": "x"}'])
    )
    restored_df = messages.restore_types(
        messages.decode_json(encoded_df, df.columns), fields
    )
    assert collect_rows(
        restored_df.filter("reason IS NULL").select(*df.columns)
    ) == collect_rows(df)
    assert [
        row["reason"] for row in collect_rows(restored_df.filter("reason IS NOT NULL"))
    ] == ["invalid_value:id"]


def test_ids_depend_on_secret_and_row_but_not_on_partitioning(spark):
    def generate_ids(secret, num_partitions):
        return dict(
            spark.range(2000)
            .repartition(num_partitions)
            .select("id", random_uuid(secret, "id", F.lit(1)))
            .collect()
        )

    first_ids = generate_ids("one", 1)
    second_ids = generate_ids("two", 1)
    assert first_ids == generate_ids("one", 7)
    assert len({*first_ids.values(), *second_ids.values()}) == 4000
    assert all(UUID4.fullmatch(value) for value in first_ids.values())


def test_parse_object_rejects_injection_and_malformed_numbers(spark):
    # Payloads that try to close the parser's wrapper array, and numbers that only look valid once quoted.
    payloads = ['{"id":"a"},{"_end_of_document":""}] junk', '{"id":"a"}] junk']
    payloads += ['{"id":01.5}', '{"id":1.5,2.5:1}', '{"id":1.}']
    df = spark.createDataFrame([(payload,) for payload in payloads], "text string")
    assert df.select(parse_object("text", text_fields(["id"]))).collect() == [
        (None,)
    ] * len(payloads)


def test_json_parsing_preserves_numeric_literals(spark):
    fields = text_fields("abcde")
    record = '{"a": 12345678.90, "b":0.00010,"c":"x\\": 1.50 ", "d":{"n":[1e2,-0]}, "e":true}'
    df = spark.createDataFrame(
        [(record, f'{{"results": [{record}]}}')], "record string, page string"
    )
    element = parse_object("page", [Field("results", "array<string>")])["results"][0]
    expected = ("12345678.90", "0.00010", 'x": 1.50 ', '{"n":[1e2,-0]}', "true")
    assert df.select(
        parse_object("record", fields), parse_element(element, fields)
    ).first() == (expected, expected)


def test_parsed_value_is_independent_of_other_fields(spark):
    numbers = [
        "12345678.90",
        "0.00010",
        "-0",
        "-0.0",
        "1E+2",
        "7",
        "9" * 19,
        "1" * 1200,
    ]
    values = [
        template % number
        for number in numbers
        for template in ("%s", "[%s]", "[1,%s]", '[["a",%s]]', '{"n":%s}')
    ]
    extra_fields = ["", ',"b":1.5', ',"b":[2e3]', ',"b":"x\\":1.5"']
    cases = product(values, extra_fields, (",", " ,\n"))
    rows = [
        (f'{{"a":{value.replace(",", separator)}{extra_field}}}',)
        for value, extra_field, separator in cases
    ]
    parsed_df = spark.createDataFrame(rows, "text string").select(
        parse_object("text", text_fields("a"))["a"]
    )
    assert [text for (text,) in parsed_df.collect()] == [
        value for value in values for _ in range(2 * len(extra_fields))
    ]


def test_corrupted_utf8_is_not_recovered_as_latin_1(spark, tmp_path):
    # Synthetic messages: one in Latin-1, and two in UTF-8 with a corrupted byte.
    payloads = [
        '{"id":"a","sguf":"SÃO"}'.encode("latin-1"),
        '{"id":"b","sguf":"é?"}'.encode().replace(b"?", b"\xff"),
    ]
    payloads.append(b'{"id":"c","sguf":"\x83"}')
    rejects_df = spark.createDataFrame(
        [(payload, "not_utf8") for payload in payloads],
        "msg_value binary, reason string",
    )
    table = KeyedTable(spark, str(tmp_path), RAW)
    recovery.reprocess_rejected_messages(rejects_df, table)
    assert table.read().select("id", "sguf").collect() == [("a", "SÃO")]
