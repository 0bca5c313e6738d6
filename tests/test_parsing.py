"""Example-based and property-based tests for the type conversion rules."""

from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerflow.functions.parsing import format_field, outcome, parse_field
from ledgerflow.spec import Field
from tests import brute_force

INTEGER = Field("x", "int")
DOUBLE = Field("x", "double")
MONEY = Field("x", "decimal(8,2)")
TIME = Field("x", "timestamp_ntz")
STATE = Field("x", max_length=2)
SAMPLE_TIMESTAMP = datetime(2019, 3, 4, 10, 20, 30)

CASES = {
    INTEGER: {
        0: ["", None, "0", "-0"],
        12: ["12", " 12 ", "+12", "012", "\t12\n", "0" * 40 + "12"],
        -(2**31): ["-2147483648"],
        None: [
            " ",
            "abc",
            "12.0",
            "2147483648",
            "1_000",
            "1e2",
            "+",
            "١٢",
            "\x0012",
            " 12",
        ],
    },
    DOUBLE: {
        0.0: ["", None],
        1000.0: ["1e3"],
        1.005: ["1.005"],
        None: ["1,50", " ", "NaN", "inf", "1e999", "1d"],
    },
    MONEY: {
        Decimal("0.00"): ["", None, "0e50", "1e-99999999999", "-0.004"],
        Decimal("1.01"): ["1.005", " +1.005\r\n", "100.5e-2"],
        Decimal("-1.01"): ["-1.005"],
        Decimal("1.00"): ["1.004999999999999999999999999999999999999999", "1."],
        Decimal("0.50"): [".5"],
        Decimal("999999.99"): ["999999.994"],
        None: ["999999.995", "1,50", "inf", "NaN", ".", "1e", "1e99999999999", " "],
    },
    TIME: {
        SAMPLE_TIMESTAMP: [
            "2019-03-04T10:20:30",
            "2019-03-04 10:20:30",
            "2019-03-04T10:20:30-03:00",
            "2019-03-04T10:20:30Z",
        ],
        SAMPLE_TIMESTAMP.replace(microsecond=120000): ["2019-03-04T10:20:30.12+14:00"],
        datetime(2018, 11, 4): ["2018-11-04"],
        datetime(1582, 10, 10): ["1582-10-10"],
        None: [
            "",
            None,
            "2019",
            "2019-03",
            "2019-02-30",
            "04/03/2019",
            " 2019-03-04",
            "2019-03-04\n",
            "0000-01-01",
        ]
        + [
            "2019-03-04T10:20",
            "2019-03-04T24:00:00",
            "2019-03-04T10:20:60",
            "2019-03-04T10:20:30.1234567",
        ],
    },
    STATE: {
        "": ["", None],
        "SC": ["SC", "SC  "],
        "ÇÃ": ["ÇÃ"],
        "🙂 ": ["🙂   "],
        None: ["SCX", " SC", "SC\t"],
    },
}


def evaluate(session, inputs, column):
    df = session.createDataFrame(pa.table({"x": pa.array(inputs, pa.string())}))
    return df.select(column.alias("y")).toArrow()["y"].to_pylist()


@pytest.mark.parametrize("session", ["spark", "harsh_spark"])
@pytest.mark.parametrize("field", CASES, ids=lambda field: field.type)
def test_parse_field_returns_expected_values(request, session, field):
    expected = [
        (text, value) for value, inputs in CASES[field].items() for text in inputs
    ]
    inputs = [text for text, _ in expected]
    assert (
        list(
            zip(
                inputs,
                evaluate(
                    request.getfixturevalue(session), inputs, parse_field("x", field)
                ),
            )
        )
        == expected
    )


def test_outcome_reports_reject_reason(spark):
    assert evaluate(spark, ["", "1", "2147483648", "1.0"], outcome("x", INTEGER)) == [
        "defaulted",
        "valid",
        "out_of_range",
        "malformed",
    ]
    assert evaluate(spark, ["1e7", "NaN"], outcome("x", MONEY)) == [
        "out_of_range",
        "malformed",
    ]
    assert evaluate(spark, [None, "2019-02-30"], outcome("x", TIME)) == [
        "defaulted",
        "malformed",
    ]
    assert evaluate(spark, ["AB ", "ABC"], outcome("x", STATE)) == ["valid", "too_long"]


def test_timestamps_round_trip_in_any_timezone(harsh_spark):
    inputs = [
        "2018-11-04 00:00:00",
        "2019-03-04 10:20:30.120000",
        "0202-03-04 00:00:00",
        "",
    ]
    assert (
        evaluate(harsh_spark, inputs, format_field(parse_field("x", TIME), TIME))
        == inputs
    )


ALMOST_VALID_STRINGS = st.one_of(
    st.text(" \t+-.eE0159,", max_size=9),
    st.from_regex(r"\A-?[0-9]{0,7}\.[0-9]{0,4}\Z"),
    st.from_regex(
        r"\A[0-9]{4}-[01][0-9]-[0-3][0-9]([T ][0-2][0-9]:[0-6]0:[0-6]0(\.[0-9]{0,7})?)?(Z|-03:00)?\Z"
    ),
    st.text(max_size=4),
)


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(texts=st.lists(ALMOST_VALID_STRINGS, min_size=60, max_size=120))
def test_parse_field_matches_python_reference(spark, texts):
    for field in (INTEGER, MONEY, TIME, STATE):
        expected = [
            brute_force.parse_or_none(brute_force.typed_value, text, field)
            for text in texts
        ]
        assert list(
            zip(texts, evaluate(spark, texts, parse_field("x", field)))
        ) == list(zip(texts, expected))
