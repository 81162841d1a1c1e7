from datetime import datetime
from itertools import combinations, product

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from gridposition.functions.json_text import is_json_object
from gridposition.functions.money import round_two_decimals
from gridposition.functions.quantities import parse_decimal
from gridposition.functions.times import from_excel_serial, hours_between, parse_time
from gridposition.operators.normalize import parse_timestamps
from gridposition.sinks.report_csv import format_decimal
from gridposition.transport import parse_json_object
from tests.support.compare import collect_rows
from tests.support.plain import read_time


def evaluate_expression(spark, expression, data_type, values):
    """Evaluate the expression on a column ``x`` built from ``values`` and return the results."""
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [value for (value,) in collect_rows(df.select(expression))]


def assert_expression_results(spark, expression, data_type, expected):
    assert (
        dict(zip(expected, evaluate_expression(spark, expression, data_type, expected)))
        == expected
    )


def assert_timestamps_match_python(spark, texts):
    df = spark.createDataFrame([(text,) for text in texts], "time_text string")
    timestamps = map(read_time, texts)
    expected = [(text, ts, ts and ts.date()) for text, ts in zip(texts, timestamps)]
    assert collect_rows(parse_timestamps(df)) == expected


def test_timestamp_parsing_matches_python_for_single_char_edits(spark):
    texts = [None, "", "0000-01-01", "2023-02-29", "1500-02-29", "1582-10-10"]
    texts += ["2024-07-09T24:00:00", "0000-01-01 00:00:00"]
    for valid in ("2024-09-08", "2024-09-08T00:30:00", "2024-02-29 23:59:59"):
        for i in range(len(valid) + 1):
            for char in ["", *"0139-+: Tt.Z\n\t٢"]:
                texts += [
                    valid[:i] + char + valid[i + 1 :],
                    valid[:i] + char + valid[i:],
                ]
    assert_timestamps_match_python(spark, texts)


@settings(max_examples=3, deadline=None, database=None)
@given(
    st.lists(
        st.from_regex(
            r"[-+ 0-2]{4}-[-T 0-2]{2}-[0-3][019]T[0-2][034]:[03]0:00", fullmatch=True
        ),
        min_size=60,
    )
)
def test_timestamp_fast_path_rejects_invalid_input(spark, texts):
    assert_timestamps_match_python(spark, texts)


def test_timestamp_parsing_matches_python_for_two_char_substitutions(spark):
    valid = "2024-10-18T10:30:00"
    texts = [
        valid[:i] + first_char + valid[i + 1 : j] + second_char + valid[j + 1 :]
        for i, j in combinations(range(len(valid)), 2)
        for first_char, second_char in product("1-+: T.Z", repeat=2)
    ]
    assert_timestamps_match_python(spark, texts)


@pytest.mark.parametrize(
    ("uses_1904", "expected"),
    [
        (
            False,
            {
                45482.25: datetime(2024, 7, 9, 6),
                45481.9999999999: datetime(2024, 7, 9),
                45543.0: datetime(2024, 9, 8),
                1.0: datetime(1900, 1, 1),
                61.0: datetime(1900, 3, 1),
                3e6: None,
                -1e300: None,
                float("inf"): None,
            },
        ),
        (
            True,
            {44020.5: datetime(2024, 7, 9, 12), 1.0: datetime(1904, 1, 2), None: None},
        ),
    ],
)
def test_converts_excel_serial_dates(spark, uses_1904, expected):
    assert_expression_results(
        spark, from_excel_serial(col("x"), lit(uses_1904)), "double", expected
    )


def test_hours_between_uses_wall_clock_time(spark):
    elapsed_hours = hours_between(parse_time(lit("2024-09-07")), parse_time(col("x")))
    expected = {"2024-09-08 12:30:00": 36.5, "2024-09-06 23:45:00": -0.25}
    assert_expression_results(spark, elapsed_hours, "string", expected)


def test_parse_decimal_accepts_only_plain_decimal_notation(spark):
    valid = {"5": 5.0, "-0.25": -0.25, "007": 7.0}
    invalid = dict.fromkeys(
        ["", "1e3", "+5", " 5", "5\n", "5.", ".5", "1,5", "NaN", "5d", None]
    )
    assert_expression_results(spark, parse_decimal(col("x")), "string", valid | invalid)


def test_money_rounds_half_to_even_in_floating_point(spark):
    expected = {
        0.125: 0.12,
        0.545: 0.55,
        0.575: 0.57,
        1.015: 1.01,
        -20.015: -20.02,
        None: None,
    }
    assert_expression_results(spark, round_two_decimals(col("x")), "double", expected)
    assert (
        str(
            evaluate_expression(spark, round_two_decimals(col("x")), "double", [-0.001])
        )
        == "[0.0]"
    )


def test_format_decimal_avoids_scientific_notation(spark):
    expected = {
        1.2e7: "12000000.0",
        1e22: "10000000000000000000000.0",
        250.12: "250.12",
        0.1 + 0.2: "0.3",
        1 / 3: "0.33333333333",
        21232.074390701495: "21232.0743907015",
        -1e30: "-1000000000000000000000000000000.0",
        -1e-5: "-0.00001",
        -1e-13: "0.0",
        float("-inf"): "-inf",
        None: None,
    }
    assert_expression_results(spark, format_decimal("x"), "double", expected)


def test_json_validation_accepts_only_a_single_complete_object(spark):
    valid = [
        "{}",
        ' {"a": [1, {"b": null}]}\n',
        '{"a": 1, "a": 2}',
        '{"end of text": true}',
    ]
    # Deliberately invalid inputs.
    invalid = [
        None,
        "",
        "null",
        "5",
        '"{}"',
        "[]",
        "[{}]",
        "{",
        '{"a": [1}',
        "{}}",
        "{}]",
        "{} x",
    ]
    invalid += [
        "{}{}",
        "{},{}",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": "\t"}',
    ]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert_expression_results(spark, is_json_object(col("x")), "string", expected)
    assert {text: parse_json_object(text) is not None for text in expected} == expected


JSON_FRAGMENTS = [
    "{}",
    '{"a": 1}',
    ",",
    "]",
    "[",
    "}",
    "{",
    "null",
    "true",
    '"',
    ":",
    " ",
    "<html>",
]


@settings(deadline=None, max_examples=8)
@given(
    st.lists(
        st.lists(st.sampled_from(JSON_FRAGMENTS) | st.text(max_size=2)), min_size=40
    )
)
@example(
    [
        list(fragments)
        for count in range(5)
        for fragments in product(JSON_FRAGMENTS[:9], repeat=count)
    ]
)
@example([[",null]<html>"], [',{"end": true}]']])
def test_json_validation_matches_python_for_arbitrary_suffixes(spark, suffixes):
    prefixes = ["", '{"result": {"records": [1]}}', '{"result": [1']
    bodies = [prefix + "".join(suffix) for prefix in prefixes for suffix in suffixes]
    expected = {body: parse_json_object(body) is not None for body in bodies}
    assert_expression_results(spark, is_json_object(col("x")), "string", expected)
