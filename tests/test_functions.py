"""Tests for the payload, JSON, money and time functions. All payloads, including malformed ones, are synthetic."""

import json
from datetime import UTC, date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ladlehouse.functions import times
from ladlehouse.functions.json_text import (
    serialize_rows,
    to_standard_json,
    unwrap_extended_json,
)
from ladlehouse.functions.money import round_to_cents
from ladlehouse.functions.payloads import (
    entries,
    integer,
    number,
    parse_payloads,
    text,
    timestamp,
    wrapped_field,
)
from tests.support import at, make_dataframe


def parse(spark, payloads, **fields):
    df = parse_payloads(
        make_dataframe(spark, "payload string", [(payload,) for payload in payloads]),
        "payload",
        **fields,
    )
    return {row.payload: row for row in df.collect()}


def parse_field_values(spark, field, literals):
    parsed = parse(spark, [f'{{"x": {literal}}}' for literal in literals], value=field)
    return {literal: parsed[f'{{"x": {literal}}}'].value for literal in literals}


def apply_column_function(spark, function, data_type, inputs):
    df = make_dataframe(spark, f"place int, value {data_type}", list(enumerate(inputs)))
    return [row[1] for row in sorted(df.select("place", function("value")).collect())]


def test_payload_is_readable_only_if_single_json_object(spark):
    readable = [
        "{}",
        ' {"a": 1} ',
        "{'a': 'None'}",
        """{'a': "O'Hara"}""",
        r"{'a': 'it\'s'}",
        '{"a": 1, "a": 2}',
    ]
    malformed = ["", " ", '{"a": 1', '{"a": "b', '{"a": 1,}']
    not_single_object = [
        "[]",
        "[{}]",
        "1",
        "null",
        '"a"',
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
    ]
    python_only = [
        "{'a': None}",
        "{'a': True}",
        "{'a': nan}",
        '{"a": NaN}',
        r"{'a': '\xa0'}",
    ]
    parsed = parse(spark, readable + malformed + not_single_object + python_only)
    assert {payload for payload, row in parsed.items() if row.readable} == set(readable)


def test_text_field_preserves_strings_and_rejects_other_types(spark):
    expected = {
        '" Жанна 🍜 "': " Жанна 🍜 ",
        '""': "",
        '"7"': "7",
        '"a", "x": "b"': "b",
    }
    expected |= dict.fromkeys(["7", "1.5", "true", "null", '["a"]', '{"a": 1}'])
    assert parse_field_values(spark, text("x"), expected) == expected


def test_number_field_preserves_precision_of_quoted_and_unquoted_values(spark):
    valid = {
        "0.1": "0.1",
        '"12.50"': "12.5",
        "-3": "-3",
        "1.5e2": "150",
        "1e-05": "0.00001",
    }
    valid["12345678901234.0000000001"] = "12345678901234.0000000001"
    expected = {literal: Decimal(value) for literal, value in valid.items()}
    expected |= dict.fromkeys(
        ['"12,50"', '""', '" 1"', '"+1"', '"NaN"', "true", "[1]", "100000000000000"]
    )
    assert parse_field_values(spark, number("x"), expected) == expected


def test_integer_field_rejects_decimals_exponents_and_overflow(spark):
    expected = {"2": 2, '"2"': 2, "-2147483648": -(2**31)} | dict.fromkeys(
        ["2.0", '"2.0"', "1.5", "1e2", "2147483648"]
    )
    assert parse_field_values(spark, integer("x"), expected) == expected


def test_invalid_array_element_does_not_affect_other_elements(spark):
    array_json = '[{"id": "a", "n": "?"}, 3, null, {"n": 2}]'
    actual = parse_field_values(
        spark, entries("x", key=text("id"), n=integer("n")), [array_json, "[]", "{}"]
    )
    assert list(map(tuple, actual[array_json])) == [
        ("a", None),
        (None, None),
        (None, None),
        (None, 2),
    ]
    assert (actual["[]"], actual["{}"]) == ([], None)


@pytest.mark.parametrize("key", ['"x"', "'x' ", r'"\u0078"'])
@pytest.mark.parametrize("kind", [text, number, integer])
def test_nested_and_top_level_fields_parse_identically(spark, kind, key):
    unquoted = [
        "2",
        "-0",
        "2.0",
        "2.5",
        "2e0",
        "2E+1",
        "1e999",
        "0.00000000005",
        "3000000000",
        "1" * 20,
        "1" * 40,
    ]
    literals = [
        *unquoted,
        *map(repr, [*unquoted, "02", "+2", " 2", "2,0", ""]),
        "true",
        "null",
        "[2]",
        "{}",
        "\n2 ",
    ]
    parsed = parse(
        spark,
        [
            f"{{{key}: {literal}, 'list': [{{{key}: {literal}}}]}}"
            for literal in literals
        ],
        outside=kind("x"),
        inside=entries("list", value=kind("x")),
    )
    assert all(row.inside[0].value == row.outside for row in parsed.values())


def test_wrapped_fields_and_timestamps_require_exact_format(spark):
    ids = {'{"$oid": "a"}': "a"} | dict.fromkeys(
        ['"a"', '{"$oid": 1}', '{"$oid": "a", "b": "c"}']
    )
    assert parse_field_values(spark, wrapped_field("x", "$oid"), ids) == ids
    timestamps = {'"2023-03-14 10:00:00.5"': at("2023-03-14 10:00:00.5")}
    timestamps |= dict.fromkeys(
        ['"2023-03-14"', '"2023-02-30 10:00:00"', '"now"', "1678788000"]
    )
    assert parse_field_values(spark, timestamp(text("x")), timestamps) == timestamps


EDGE_CASE_STRINGS = st.lists(
    st.sampled_from(["'", '"', "\\", "x", "None", "nan", "\xa0", "🍜", " ", "}"])
).map("".join)
TEXTS = EDGE_CASE_STRINGS | st.text(st.characters(codec="utf-8", max_codepoint=0xFFFF))
SCALARS = (
    TEXTS
    | st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
)
VALUES = SCALARS | st.lists(
    SCALARS | st.dictionaries(TEXTS, SCALARS, max_size=2), max_size=3
)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(st.dictionaries(TEXTS, VALUES, max_size=4), min_size=10, max_size=10))
def test_python_literals_round_trip_through_json(spark, documents):
    json_strings = apply_column_function(
        spark,
        lambda name: to_standard_json(F.col(name)),
        "string",
        map(repr, documents),
    )
    assert list(map(json.loads, json_strings)) == documents


def test_unwraps_extended_json_at_any_depth_except_inside_strings(spark):
    embedded_json = '{"$oid": "left alone"}'
    document = {
        "menu": [{"_id": {"$oid": 'p"1'}}],
        "at": {"$date": "2023-03-14T10:00:00.123Z"},
        "note": embedded_json,
    }
    (unwrapped,) = apply_column_function(
        spark,
        lambda name: unwrap_extended_json(F.col(name)),
        "string",
        [json.dumps(document)],
    )
    assert json.loads(unwrapped) == {
        "menu": [{"_id": 'p"1'}],
        "at": "2023-03-14T10:00:00.123",
        "note": embedded_json,
    }


def test_serialize_rows_preserves_microseconds_and_drops_non_finite_numbers(
    strained_spark,
):
    items = [{"price": 1.5}, {"price": float("nan")}, None, {"price": float("inf")}]
    ddl = "items array<struct<price:double>>, ts timestamp_ntz"
    df = make_dataframe(
        strained_spark, ddl, [(items, at("2023-03-12 02:30:00.000001"))]
    )
    document = json.loads(df.select(serialize_rows(df)).first()[0])
    assert document == {
        "items": [{"price": 1.5}, {}, None, {}],
        "ts": "2023-03-12T02:30:00.000001",
    }


def test_round_to_cents_rounds_half_up_and_returns_null_on_overflow(spark):
    amounts = map(Decimal, ["0.005", "-0.005", "0.0049999999", "999999999999.995"])
    rounded = apply_column_function(
        spark, lambda name: round_to_cents(F.col(name)), "decimal(24,10)", amounts
    )
    assert rounded == [Decimal("0.01"), Decimal("-0.01"), Decimal("0"), None]


@pytest.mark.parametrize(
    "written", ["2023-03-12 02:30:00.000001", "1969-12-31 23:59:59.500000"]
)
def test_time_functions_ignore_session_time_zone(strained_spark, written):
    ts = at(written)
    micros = round(ts.replace(tzinfo=UTC).timestamp() * 1e6)
    columns = [
        function("ts")
        for function in (times.epoch_micros, times.epoch_seconds, times.timestamp_text)
    ]
    df = make_dataframe(strained_spark, "ts timestamp_ntz", [(ts,)])
    actual = df.select(
        *columns, times.month_start("ts"), times.from_epoch_micros(micros)
    ).first()
    assert tuple(actual) == (
        micros,
        micros // 10**6,
        written,
        date(ts.year, ts.month, 1),
        ts,
    )
