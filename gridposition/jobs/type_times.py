"""Parse timestamps in feeds where each source uses its own format."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit

from gridposition.operators.normalize import (
    has_invalid_timestamp,
    require_valid_timestamps,
)
from gridposition.operators.time_formats import (
    INFER,
    get_source_column,
    reparse_timestamps,
)
from gridposition.storage.tables import Table


def normalize_feed_timestamps(
    output: str, strict: bool = False, **feeds: DataFrame
) -> DataFrame:
    """Infer each code's timestamp format, write the parsed feeds and return a summary.

    Each keyword argument names a feed of readings or prices. A run overwrites the ``typed_<feed>``
    and ``unread_rows`` tables under ``output``. Rows with a null code are dropped.

    Returns:
        One row per ``feed``, ``code``, ``trade_date`` (null for unparsed rows) and ``time_format``,
        with the total and invalid row counts and the earliest and latest timestamps.

    Raises:
        UnreadableTimeError: ``strict`` is set and a timestamp cannot be parsed. Nothing is written.
    """
    feeds_with_code = {
        name: df.dropna(subset=get_source_column(df)) for name, df in feeds.items()
    }
    parsed_feeds = {
        name: reparse_timestamps(df, INFER) for name, df in feeds_with_code.items()
    }
    for df in parsed_feeds.values() if strict else ():
        require_valid_timestamps(df)

    def write_feed(name: str, df: DataFrame) -> DataFrame:
        stored_df = Table(df.sparkSession, f"{output}/typed_{name}").replace(df)
        return stored_df.withColumns(
            {"feed": lit(name), "code": col(get_source_column(df))}
        )

    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        (write_feed(name, df) for name, df in parsed_feeds.items()),
    )
    unparsed_df = combined_df.where(isnull("ts")).drop("ts", "trade_date")
    Table(combined_df.sparkSession, f"{output}/unread_rows").replace(unparsed_df)
    return combined_df.groupBy("feed", "code", "trade_date", "time_format").agg(
        count("*").alias("row_count"),
        count_if(has_invalid_timestamp()).alias("bad_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
