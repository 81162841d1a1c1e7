"""Tests for decoding well-formed but unusual response bodies. All test data is synthetic."""

import json

from gridposition.analytics.fetch_quality import (
    summarize_fetch_status,
    detect_schema_drift,
)
from gridposition.market import COMMITMENTS
from gridposition.sources.replies import FetchLog, decode_commitments
from gridposition.sources.schemas import COMMITMENT_RESPONSES
from tests.support.builders import make_landed_df, july, make_response_row
from tests.support.compare import assert_same_rows, collect_rows


def make_raw_response_body(*records: str) -> str:
    return '{"result": {"records": [' + ", ".join(records) + "]}}"


def decoded(spark, column, *bodies):
    log = make_landed_df(
        spark,
        COMMITMENT_RESPONSES,
        [make_response_row(n, n, body) for n, body in enumerate(bodies)],
    )
    records_df = decode_commitments(FetchLog(COMMITMENTS, log).current())
    sorted_df = records_df.orderBy("response_id", "record_no").select(column)
    return [value for (value,) in collect_rows(sorted_df)]


def test_number_parsing_matches_python_float(spark):
    numbers = [
        "0",
        "-7",
        "0.1",
        "1E+2",
        "2.5e-7",
        "123456789.123456789",
        "9007199254740993",
    ]
    numbers += ["1" * 30, "1" * 50, "0." + "3" * 45, "1e308", "4.9e-324", "1e999"]
    body = make_raw_response_body(*(f'{{"Valor": {number}}}' for number in numbers))
    assert decoded(spark, "kwh", body) == [float(number) for number in numbers]


def test_type_mismatch_nulls_only_the_affected_field(spark):
    values = ["true", '"1e3"', "[5]", '{"kwh": 5}', '{"kwh": 5, "kwh": 6}']
    records = [f'{{"Valor": {value}, "CodigoPlanta": "A"}}' for value in values]
    bodies = [
        make_raw_response_body(record, '{"Valor": 1, "CodigoPlanta": "B"}')
        for record in records
    ]
    assert decoded(spark, "kwh", *bodies) == [None, 1] * len(values)
    assert decoded(spark, "plant", *bodies) == ["A", "B"] * len(values)


def test_duplicate_json_key_uses_last_value(spark):
    bodies = [
        make_raw_response_body(
            '{"Valor": 1, "Valor": 2}', '{"Valor": 1, "Valor": null}'
        ),
        '{"result": {"records": [{"Valor": 1}], "records": [{"Valor": 3}]}}',
        '{"result": "busy", "result": {"records": [{"Valor": 4}]}}',
    ]
    assert decoded(spark, "kwh", *bodies) == [2, None, 3, 4]


def test_non_object_element_decodes_to_null_at_same_position(spark):
    non_objects = ["null", "5", '""', '[{"Valor": 9}]', json.dumps('{"Valor": 9}')]
    bodies = [
        make_raw_response_body(element, '{"Valor": 1}') for element in non_objects
    ]
    assert decoded(spark, "kwh", *bodies) == [None, 1] * len(non_objects)


def test_ignores_records_outside_result_records_array(spark):
    bodies = [
        '{"records": [{"Valor": 9}]}',
        '{"Result": {"records": [{"Valor": 9}]}}',
        '{"result": [{"records": [{"Valor": 9}]}]}',
        '{"result": {"records": {"Valor": 9}}}',
        '{"result": {"records": {"records": [{"Valor": 9}]}}}',
        '{"result": {"page": {"records": [{"Valor": 9}]}, "records": [{"Valor": 1}]}}',
    ]
    assert decoded(spark, "kwh", *bodies) == [1]


def test_decodes_escapes_in_field_names_and_plant_codes(spark):
    codes = ['a"b\\', " ñ\t", "\U0001f3ed", "\0"]
    records = [f'{{"\\u0043odigoPlanta": {json.dumps(code)}}}' for code in codes]
    assert decoded(
        spark,
        "plant",
        make_raw_response_body(*records),
        make_raw_response_body("5", *records),
    ) == [
        *codes,
        None,
        *codes,
    ]


def test_fetch_status_and_schema_drift_reject_body_with_trailing_garbage(spark):
    malformed_body = make_raw_response_body('{"Valor": 1}') + ",null]<html>"
    log = make_landed_df(
        spark, COMMITMENT_RESPONSES, [make_response_row(1, 1, malformed_body)]
    )
    assert collect_rows(
        summarize_fetch_status(log, log).select("complete").distinct()
    ) == [(False,)]
    assert collect_rows(detect_schema_drift(log, log)) == []


def test_schema_drift_counts_types_using_last_value_of_duplicate_keys(spark):
    nested_record = '{"a": {"x": 1, "x": 2}, "b": [{"y": 1, "y": 2}], "A": null}'
    first_body = make_raw_response_body(
        '{"a": "1", "a": 1e999, "b": "true"}',
        nested_record,
        json.dumps('{"a": 1}'),
        "7",
    )
    second_body = make_raw_response_body(
        '{"a": -1, "": "", "q\\"\\\\": false}', '{"\\u0061": 2}', "null", "{}"
    )
    log = make_landed_df(
        spark,
        COMMITMENT_RESPONSES,
        [
            make_response_row(1, 1, first_body, fetched_at=july(1, 0)),
            make_response_row(2, 1, second_body, fetched_at=july(2, 0)),
        ],
    )
    assert_same_rows(
        detect_schema_drift(log, log.limit(0)).drop("feed"),
        [
            ("a", "number", 3, 2, july(1, 0), july(2, 0)),
            ("a", "object", 1, 1, july(1, 0), july(1, 0)),
            ("b", "string", 1, 1, july(1, 0), july(1, 0)),
            ("b", "array", 1, 1, july(1, 0), july(1, 0)),
            ("A", "null", 1, 1, july(1, 0), july(1, 0)),
            ("", "string", 1, 1, july(2, 0), july(2, 0)),
            ('q"\\', "boolean", 1, 1, july(2, 0), july(2, 0)),
        ],
    )


def test_schema_drift_parses_heavily_escaped_value_as_single_string(spark):
    body = make_raw_response_body(json.dumps({"note": 'é"\\' * 200_000}))
    log = make_landed_df(spark, COMMITMENT_RESPONSES, [make_response_row(1, 1, body)])
    drift_df = detect_schema_drift(log, log.limit(0))
    assert collect_rows(drift_df.select("field_name", "json_type")) == [
        ("note", "string")
    ]
