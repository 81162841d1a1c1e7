from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from gridposition.functions.times import parse_time_as
from gridposition.jobs.type_times import normalize_feed_timestamps
from gridposition.operators.normalize import TimestampParseError
from gridposition.storage.tables import Table
from tests.support.builders import july, prices, readings
from tests.support.compare import assert_same_rows, collect_rows

STRPTIME_CASES = {
    "month_first": ("%m/%d/%Y %H:%M:%S", "02/29/2024 23:59:00"),
    "day_first": ("%d/%m/%Y %H:%M:%S", "08/09/2024 00:10:59"),
    "iso_millis": ("%Y-%m-%dT%H:%M:%S.%f", "0001-02-28T20:59:00.120"),
}


@pytest.mark.parametrize("name", STRPTIME_CASES)
def test_named_format_parses_only_exact_matches(spark, name):
    pattern, valid_text = STRPTIME_CASES[name]

    def parse_expected(text):
        matches_layout = len(text) == len(valid_text) and all(
            char.isdigit() if ref_char.isdigit() else char == ref_char
            for char, ref_char in zip(text, valid_text)
        )
        try:
            return datetime.strptime(text, pattern) if matches_layout else None
        except ValueError:
            return None

    typos = ["", *"0123469 /-:.T", "00"]
    texts = [
        valid_text[:i] + typo + valid_text[i + 1 :]
        for i in range(len(valid_text) + 1)
        for typo in typos
    ]
    df = spark.createDataFrame([(text,) for text in texts], "x string")
    assert collect_rows(df.select(parse_time_as(col("x"), name))) == [
        (parse_expected(t),) for t in texts
    ]


@pytest.fixture
def feeds(spark):
    times_by_plant = {
        "CLEAR": [
            "13/07/2024 01:00:00",
            "09/07/2024 02:00:00",
            "09/07/2024 03:00:00",
            "ayer",
            "",
        ],
        "VAGUE": ["09/07/2024 00:00:00"],
        "": [None],
        None: ["nunca"],
    }
    rows = [
        (plant, None, text, 1)
        for plant, texts in times_by_plant.items()
        for text in texts
    ]
    quotes = [("2024-07-09T00:00:00.000", "PPBOGReal", "TXR", 1)]
    return {"capacity": readings(spark, rows), "prices": prices(spark, quotes)}


def test_infers_format_that_parses_most_rows_per_code(spark, feeds, tmp_path):
    september_7 = datetime(2024, 9, 7)
    assert_same_rows(
        normalize_feed_timestamps(str(tmp_path), **feeds),
        [
            (
                "capacity",
                "CLEAR",
                july(13),
                "day_first",
                1,
                0,
                july(13, 1),
                july(13, 1),
            ),
            ("capacity", "CLEAR", july(9), "day_first", 2, 0, july(9, 2), july(9, 3)),
            ("capacity", "CLEAR", None, "day_first", 2, 1, None, None),
            (
                "capacity",
                "VAGUE",
                date(2024, 9, 7),
                "month_first",
                1,
                0,
                september_7,
                september_7,
            ),
            ("capacity", "", None, "month_first", 1, 0, None, None),
            (
                "prices",
                "PPBOGReal",
                july(9),
                "iso_millis",
                1,
                0,
                july(9, 0),
                july(9, 0),
            ),
        ],
    )
    unparsed_df = (
        Table(spark, f"{tmp_path}/unread_rows").read().select("code", "time_text")
    )
    assert_same_rows(unparsed_df, [("CLEAR", "ayer"), ("CLEAR", ""), ("", None)])
    assert collect_rows(
        Table(spark, f"{tmp_path}/typed_prices").read().select("ts")
    ) == [(july(9, 0),)]


def test_strict_mode_writes_nothing_on_parse_error(feeds, tmp_path):
    with pytest.raises(TimestampParseError, match="ayer"):
        normalize_feed_timestamps(str(tmp_path), strict=True, **feeds)
    assert not list(tmp_path.iterdir())
