from datetime import datetime

import pytest
from pyspark.sql.functions import col

from gridposition.functions.times import parse_time_as


@pytest.mark.parametrize(("name", "readable"), [("month_first", 0), ("day_first", 1)])
def test_out_of_range_month_returns_null_without_a_failed_cast(
    spark, monkeypatch, name, readable
):
    text_col = col("text")
    monkeypatch.setattr(type(text_col), "try_cast", type(text_col).cast)
    text_df = spark.createDataFrame(
        [("12/13/2024 05:00:00",), ("13/12/2024 05:00:00",)], ["text"]
    )
    timestamps = [
        ts for (ts,) in text_df.select(parse_time_as(text_col, name)).collect()
    ]
    assert (timestamps[readable], timestamps[1 - readable]) == (
        datetime(2024, 12, 13, 5),
        None,
    )
