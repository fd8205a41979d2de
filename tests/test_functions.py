"""Tests for column expressions: strict parsing, UTC arithmetic, exact means and rule-based labels."""

import json
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, from_json

from feedmill.functions import clock, documents, text
from feedmill.functions.aggregates import concat_ordered, rounded_mean
from feedmill.functions.classes import bucketize, dominant_label
from tests.support import parse_utc, make_df, rows


def assert_maps(spark, function, cases, sql_type="string"):
    input_df = make_df(spark, f"given {sql_type}", [(value,) for value in cases])
    assert dict(rows(input_df.select("given", function(col("given"))))) == cases


def test_to_integer_requires_ascii_digits_within_int_range(spark):
    valid = {"7": 7, "+007": 7, "-2147483648": -(2**31)}
    invalid = ["2147483648", "1.0", "1e2", " 1", "1\n", "1_0", "٣", "", "-", None]
    assert_maps(spark, text.to_integer, valid | dict.fromkeys(invalid))


def test_to_number_is_stricter_than_cast(spark):
    valid = {"1.5": 1.5, "-.5": -0.5, "1.0E-4": 0.0001, "3": 3.0}
    assert_maps(
        spark,
        text.to_number,
        valid | dict.fromkeys(["NaN", "inf", "1d", "0x1p3", "n/a", "", None]),
    )


def test_to_flag_ignores_case_and_surrounding_whitespace(spark):
    cases = {
        "\tYes\r\n": True,
        " ON ": True,
        "1": True,
        "F": False,
        "0": False,
        "2": None,
        "y es": None,
    }
    assert_maps(spark, text.to_flag, cases)


def test_clock_time_parses_as_utc_without_applying_offsets(spark):
    valid = {
        "2024-03-10T02:30": parse_utc("2024-03-10T02:30"),
        "2024-11-03 01:30:05.25": parse_utc("2024-11-03T01:30:05.25"),
        "2025-01-03": parse_utc("2025-01-03"),
        "2025-01-03T14:00+09:00": parse_utc("2025-01-03T14:00"),
    }
    invalid = [
        "2025",
        "2025-02-30T00:00",
        "2025-01-03T25:00",
        "2025-01-03Tnoon",
        "0000-01-01",
        "now",
        "",
        None,
    ]
    invalid += ["2025-01-01T00:00+99:99", "2025-01-01T00:00-0560"]
    assert_maps(spark, clock.clock_time, valid | dict.fromkeys(invalid))


def test_date_parts_use_utc_before_and_after_epoch(spark):
    jan_end = parse_utc("2024-01-31T23:59:59.999999")
    feb_start = parse_utc("2024-02-01")
    pre_epoch = parse_utc("1969-12-31T23:59:59.5")
    assert_maps(
        spark, clock.utc_hour, {jan_end: 23, feb_start: 0, pre_epoch: 23}, "timestamp"
    )
    months = {
        jan_end: date(2024, 1, 1),
        feb_start: date(2024, 2, 1),
        pre_epoch: date(1969, 12, 1),
    }
    assert_maps(spark, clock.utc_month, months, "timestamp")


def test_from_epoch_millis_is_exact_over_full_range(spark):
    cases = {
        1500.25: parse_utc("1970-01-01T00:00:01.500250"),
        -1.0: parse_utc("1969-12-31T23:59:59.999"),
        253402300799999.0: parse_utc("9999-12-31T23:59:59.999"),
        253402300800000.0: None,
        -1e300: None,
    }
    assert_maps(spark, clock.from_epoch_millis, cases, "double")


def test_parse_json_requires_exactly_one_value(spark):
    # The malformed inputs are synthetic.
    malformed = [
        "404 Not Found",
        '{"a":1} x',
        '{"a":1}{"a":2}',
        "[1]]",
        "1,2",
        "{'a':1}",
        '{"a":',
        "NaN",
        "",
        None,
    ]
    cases = dict.fromkeys(
        [' {"a": [1]}\n', "null", "7", '"text"'], True
    ) | dict.fromkeys(malformed, False)
    assert_maps(spark, lambda body: documents.parse_json(body).isNotNull(), cases)


def test_schema_validation_allows_missing_null_and_extra_fields(spark):
    conforming = ['{"a":[1]}', "{}", '{"a":null,"b":3}']
    invalid = [
        '{"a":1}',
        '{"a":""}',
        '[{"a":[1]}]',
        '{"a":[1]},{}',
        '{"a":[1]}]}',
        '{"a":[1]} x',
        "null",
        "",
        None,
    ]
    cases = dict.fromkeys(conforming, True) | dict.fromkeys(invalid, False)
    assert_maps(
        spark,
        lambda body: documents.parse_as(body, "struct<a: array<int>>")["conforms"],
        cases,
    )


def test_json_scalars_convert_only_to_compatible_types(spark):
    def make_parser(sql_type):
        return lambda body: documents.as_type(documents.parse_json(body), sql_type)

    assert_maps(
        spark,
        make_parser("int"),
        {"18": 18, '"18"': 18, "18.0": None, '"17+"': None, "true": None, "[1]": None},
    )
    assert_maps(
        spark,
        make_parser("string"),
        {'"null"': "null", '""': "", "null": None, "5": None, "{}": None},
    )
    assert_maps(
        spark, make_parser("boolean"), {"false": False, '"true"': None, "1": None}
    )
    assert_maps(
        spark,
        make_parser("double"),
        {"52.52": 52.52, '"5e-4"': 0.0005, "true": None, '"north"': None},
    )


def test_parsing_rejects_injected_envelope_terminators(spark):
    # Synthetic JSON injection payloads.
    suffixes = [
        '],"x":[1',
        ',"end of document"',
        '],"end":[]}}',
        ']},"x":{"text":[{}',
        '],"text":[{}',
        "]}} ",
        ',"',
        "\\",
    ]
    cases = {'{"a":1}' + suffix: False for suffix in suffixes} | {'{"a":1}': True}
    assert_maps(spark, documents.is_json, cases)
    assert_maps(
        spark,
        lambda body: documents.parse_as(body, "struct<a: string>")["conforms"],
        cases,
    )


def test_unused_fields_have_no_nesting_limit(spark):
    # The deeply nested bodies are synthetic.
    bodies = [
        f'{{"x":{"[" * depth}{"]" * depth},"a":7}}'
        for depth in (201, 990, 1001, 50_000)
    ]
    assert_maps(spark, documents.is_json, dict.fromkeys(bodies, True))
    assert_maps(
        spark,
        lambda body: documents.parse_as(body, "struct<a: int>")["value"]["a"],
        dict.fromkeys(bodies, 7),
    )


def test_duplicate_json_keys_use_last_value(spark):
    cases = {
        '{"a":[1],"a":[2]}': 2,
        '{"a":"text","a":[3]}': 3,
        '{"a":[4],"a":null}': None,
        '{"x":1,"x":2,"a":[5]}': 5,
    }
    assert_maps(
        spark,
        lambda body: documents.parse_as(body, "struct<a: array<int>>")["value"]["a"][0],
        cases,
    )


_JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text('a"\\[{é\n'),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(st.text('k"\\', max_size=2), inner, max_size=3),
)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(_JSON_VALUES, min_size=20, max_size=40))
def test_json_values_round_trip(spark, values):
    bodies_df = make_df(
        spark, "id int, body string", enumerate(map(json.dumps, values))
    )
    serialized = rows(
        bodies_df.select("id", documents.as_json(documents.parse_json(col("body"))))
    )
    assert [json.loads(body) for _, body in serialized] == values


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(-(2**31), 2**31 - 1), min_size=1, max_size=9), max_size=20
    )
)
def test_rounded_mean_matches_exact_arithmetic(spark, groups):
    groups = [
        *groups,
        [1] * 199 + [2],
        [0] * 200 + [1],
        [-1] * 199 + [-2],
        [2**31 - 1] * 3,
    ]
    values_df = make_df(
        spark,
        "id int, value int",
        [(n, value) for n, group in enumerate(groups) for value in group],
    )
    expected = [
        (Decimal(sum(group)) / len(group)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for group in groups
    ]
    assert rows(values_df.groupBy("id").agg(rounded_mean("value"))) == list(
        enumerate(expected)
    )


def test_concat_ordered_sorts_numerically_and_keeps_duplicates(spark):
    slots_df = make_df(
        spark, "slot int, name string", [(10, "a"), (2, "z, y"), (3, "a"), (1, "")]
    ).repartition(3)
    assert rows(slots_df.agg(concat_ordered("name", "slot", ", "))) == [
        (", z, y, a, a",)
    ]


def test_bucketize_lower_bounds_are_inclusive(spark):
    cases = {9: "low", 10: "middle", 19: "middle", 20: "high", None: "low"}
    assert_maps(
        spark,
        lambda value: bucketize(value, {"middle": 10, "high": 20}, "low"),
        cases,
        "int",
    )


def test_dominant_label_requires_ratio_strictly_above_threshold(spark):
    def label_pair(pair):
        values = from_json(pair, "array<int>")
        return dominant_label(
            {"left": values[0], "right": values[1]}, Decimal("1.2"), "even"
        )

    cases = {
        (60, 50): "even",
        (61, 50): "left",
        (50, 61): "right",
        (None, 1): "even",
        (2**31 - 1, 1): "left",
    }
    assert_maps(
        spark,
        label_pair,
        {json.dumps(pair): expected for pair, expected in cases.items()},
    )
