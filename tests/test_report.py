"""Tests for the trade report's business rules against a hand-computed example."""

from datetime import datetime
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from gridposition.market import DateRange, PriceSeries
from gridposition.operators.normalize import (
    TimestampParseError,
    drop_spacer_column,
    harmonize_columns,
    parse_timestamps,
)
from gridposition.operators.report import order_report, preview_report, trade_report
from gridposition.sinks.report_csv import (
    HEADER,
    stream_concatenated_parts,
    read_csv_lines,
    write_report_csv,
)
from gridposition.sources import schemas
from tests.support import plain
from tests.support.builders import make_landed_df, july, prices, readings
from tests.support.compare import assert_same_rows, collect_rows

CAPACITY = [
    ("ZPA2", None, "2024-07-09 00:00:00", 6_000_000),
    ("ZPA2", None, "2024-07-09 23:00:00", 4_000_000),
    ("ZPA2", None, "2024-07-09 12:00:00", float("nan")),
    ("ZPA2", None, "2024-07-10 00:00:00", 100_000),
    ("ZPA2", None, None, 777),
    ("ZPA3", None, "2024-07-09 01:00:00", 50_000),
    ("ZPA3", None, "2024-07-09 01:00:00", 50_000),
    ("ZPA4", None, "2024-07-09 01:00:00", 5_000),
    ("ZPA5", None, "2024-07-09 01:00:00", 1_000),
    ("GVIO", None, "2024-07-09 01:00:00", 70_000),
    ("GVIO", None, "2024-08-01 01:00:00", 60_000),
    ("QUI1", None, "2024-07-09 01:00:00", None),
    ("CHVR", None, "2024-07-11 01:00:00", 30_000),
    ("OTR1", None, "2024-07-09 01:00:00", 1),
    ("zpa2", None, "2024-07-09 01:00:00", 1),
    (None, None, "2024-07-09 01:00:00", 1),
]
COMMITMENTS = [
    ("ZPA2", "U1", "2024-07-09T05:00:00", 2_000_000),
    ("ZPA2", "U1", "2024-07-10T05:00:00", 150_000),
    ("ZPA3", "U1", "2024-07-09T05:00:00", 260_000),
    ("ZPA4", "U1", "2024-07-09T05:00:00", 5_000),
    ("ZPA5", "U1", "2024-07-09T05:00:00", 1_010),
    ("QUI1", "U1", "2024-07-09T05:00:00", 80_000),
    ("CHVR", "U1", "2024-07-09T05:00:00", 9_000),
    ("CHVR", "U1", "2024-07-11T05:00:00", 10_000),
]
PRICES = [
    ("2024-07-09", "PPBOGReal", "TXR", 250.125),
    ("2024-07-09", "PPBOGReal", "TX2", 999),
    ("2024-07-09", "OtherVar", "TXR", 888),
    ("2024-07-10 01:00:00", "PPBOGReal", "TXR", 310),
    ("2024-07-11", "PPBOGReal", "TXR", 200),
    ("2024-07-11 00:00:00", "PPBOGReal", "TXR", 100),
]
EXPECTED_CSV = """\
CodigoPlanta,Fecha,Capacidad (Kwh),Compromiso (Kwh),Consolidado (Kwh),Valor,\
Compromisos_MMCOP,Operación
CHVR,2024-07-11,30000.0,10000.0,20000.0,100.0,2.0,Vender
CHVR,2024-07-11,30000.0,10000.0,20000.0,200.0,4.0,Vender
GVIO,2024-07-09,70000.0,,,250.12,,Vender
GVIO,2024-08-01,60000.0,,,,,Vender
QUI1,2024-07-09,0.0,80000.0,-80000.0,250.12,-20.01,Compra
ZPA2,2024-07-09,10000000.0,2000000.0,8000000.0,250.12,2001.0,Vender
ZPA2,2024-07-10,100000.0,150000.0,-50000.0,,,Vender
ZPA3,2024-07-09,100000.0,260000.0,-160000.0,250.12,-40.02,Compra
ZPA4,2024-07-09,5000.0,5000.0,0.0,250.12,0.0,Vender
ZPA5,2024-07-09,1000.0,1010.0,-10.0,250.12,0.0,Compra
"""


@pytest.fixture(scope="module")
def feeds(spark):
    return (
        readings(spark, CAPACITY),
        readings(spark, COMMITMENTS),
        prices(spark, PRICES),
    )


def read_concatenated_csv(directory: Path) -> str:
    return b"".join(
        path.read_bytes() for path in sorted(directory.glob("*.csv"))
    ).decode()


def test_concatenated_csv_parts_match_expected_report(like_a_cluster, feeds, tmp_path):
    write_report_csv(trade_report(*feeds), str(tmp_path / "csv"))
    assert len(list(tmp_path.glob("csv/part-*.csv"))) > 1
    assert read_concatenated_csv(tmp_path / "csv") == EXPECTED_CSV
    assert (
        b"".join(stream_concatenated_parts(str(tmp_path / "csv"))).decode()
        == EXPECTED_CSV
    )


def test_empty_report_writes_only_header(spark, feeds, tmp_path):
    write_report_csv(trade_report(*feeds, plants=[]), str(tmp_path / "csv"))
    assert read_concatenated_csv(tmp_path / "csv") == HEADER + "\n"
    assert collect_rows(read_csv_lines(spark, str(tmp_path / "csv"))) == [(0, HEADER)]


def test_csv_fields_are_quoted_only_when_required(spark, feeds, tmp_path):
    codes = {
        "": "",
        " a ": " a ",
        "#a": "#a",
        "a\rb": '"a\rb"',
        'a"\\': '"a""\\"',
        "a,b": '"a,b"',
    }
    capacity_df = readings(spark, [(code, None, "2024-07-01", 1) for code in codes])
    write_report_csv(
        trade_report(capacity_df, *feeds[1:], plants=None), str(tmp_path / "csv")
    )
    lines = [
        HEADER,
        *(f"{field},2024-07-01,1.0,,,,,Vender" for field in codes.values()),
    ]
    assert_same_rows(read_csv_lines(spark, str(tmp_path / "csv")), enumerate(lines))


def test_plants_and_price_series_are_configurable(feeds):
    report_df = trade_report(*feeds, plants=["ZPA3"], series=PriceSeries(version="TX2"))
    assert collect_rows(report_df) == [
        ("ZPA3", july(9), 1e5, 2.6e5, -1.6e5, 999.0, -159.84, "Compra")
    ]


def test_cleaning_drops_incomplete_days_and_leaves_null_amounts_unlabelled(feeds):
    plants = ["GVIO", "QUI1", "ZPA2"]
    report_df = trade_report(*feeds, plants=plants, drop_nulls=True, unknown_label=None)
    assert_same_rows(
        report_df.select("plant", "trade_date", "operation"),
        [("ZPA2", july(9), "Vender"), ("ZPA2", july(10), None)],
    )


def test_preview_returns_first_rows_of_sorted_report(feeds):
    report_df = trade_report(*feeds)
    sorted_rows = collect_rows(order_report(report_df))
    assert [row[0] for row in sorted_rows] == [
        line[:4] for line in EXPECTED_CSV.splitlines()[1:]
    ]
    assert collect_rows(preview_report(report_df, 3)) == [
        (n + 1, *sorted_rows[n]) for n in range(3)
    ]


TIMESTAMP_STRATEGY = st.sampled_from(
    [None, "bad", "2024-09-07T23:00:00", "2024-09-08", "2024-09-08 00:30:00"]
)
VALUE_STRATEGY = st.none() | st.integers(-4000, 4000).map(lambda quarters: quarters / 4)
READINGS_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from(["A", "B", None]), st.none(), TIMESTAMP_STRATEGY, VALUE_STRATEGY
    ),
    min_size=8,
)


@settings(max_examples=6, deadline=None, database=None)
@given(
    READINGS_STRATEGY,
    READINGS_STRATEGY,
    st.lists(st.tuples(TIMESTAMP_STRATEGY, VALUE_STRATEGY)),
    st.integers(1, 5),
)
def test_report_matches_python_reference_for_any_input_and_partitioning(
    spark, capacity, commitments, spot_prices, num_partitions
):
    energy_dfs = [
        readings(spark, rows).repartition(num_partitions)
        for rows in (capacity, commitments)
    ]
    prices_df = prices(
        spark, [(text, "PPBOGReal", "TXR", price) for text, price in spot_prices]
    )
    daily_totals = [
        plain.sum_by_plant_day(
            (plant, unit, plain.read_time(text), kwh) for plant, unit, text, kwh in rows
        )
        for rows in (capacity, commitments)
    ]
    expected = plain.report(
        *daily_totals, [(plain.read_time(text), price) for text, price in spot_prices]
    )
    assert_same_rows(trade_report(*energy_dfs, prices_df, plants=None), expected)


def test_schema_check_reports_all_errors(spark):
    df = (
        make_landed_df(spark, schemas.COMMITMENTS, [])
        .drop("unidad")
        .withColumn("valor", lit("5"))
    )
    with pytest.raises(
        schemas.SchemaError,
        match="unidad .* absent; valor must be double but is string",
    ):
        schemas.COMMITMENTS.check(df)


def test_column_renames_are_simultaneous_and_case_sensitive(spark):
    df = spark.range(1).select(
        *(lit(1).alias(name) for name in ("a", "b", "C", "Unnamed: 0"))
    )
    renamed_df = harmonize_columns(
        drop_spacer_column(df), {"a": "b", "b": "a", "c": "x", "z": "y"}
    )
    assert drop_spacer_column(renamed_df).columns == ["b", "a", "C"]


def test_parse_timestamps_accepts_custom_pattern_and_typed_input(spark):
    text_df = spark.createDataFrame(
        [("09/08/2024",), ("2024-09-08",), ("",)], "time_text string"
    )
    date_df = spark.sql("SELECT DATE '2024-09-08' AS time_text")
    midnight = (datetime(2024, 9, 8),)
    month_first_df = parse_timestamps(text_df, "MM/dd/yyyy")
    assert collect_rows(month_first_df.select("ts")) == [midnight, (None,), (None,)]
    assert collect_rows(parse_timestamps(date_df).select("ts")) == [midnight]


def test_strict_parsing_rejects_invalid_text_but_allows_blanks(spark):
    text_df = spark.createDataFrame(
        [("",), (None,), ("2024-07-09",)], "time_text string"
    )
    assert parse_timestamps(text_df, strict=True).count() == 3
    with pytest.raises(TimestampParseError, match="unreadable time: 2024-07-09"):
        parse_timestamps(text_df, "MM/dd/yyyy", strict=True).count()


def test_date_windows_have_no_gaps_or_overlaps():
    windows = DateRange(july(9), july(20)).split(5)
    assert [(window.start.day, window.end.day) for window in windows] == [
        (9, 13),
        (14, 18),
        (19, 20),
    ]
    with pytest.raises(ValueError, match="ends before it starts"):
        DateRange(july(2), july(1))
