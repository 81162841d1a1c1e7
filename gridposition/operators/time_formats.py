"""Parse feeds with non-ISO timestamps, using a configured or inferred format."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    lit,
    when,
)

from gridposition.functions.times import NAMED_FORMATS, parse_time_as
from gridposition.operators.groups import join_null_safe
from gridposition.operators.normalize import require_valid_timestamps, with_timestamp

INFER = "infer"


def get_source_column(df: DataFrame) -> str:
    """Return the column that identifies a row's source: the plant, or the variable for prices."""
    return "plant" if "plant" in df.columns else "price_variable"


def with_inferred_format(df: DataFrame) -> DataFrame:
    """Add ``time_format``, the named format that parses the most ``time_text`` values per source.

    Ties go to the format listed first, so a source whose dates all fall in the first twelve days
    of a month is parsed as month-first.
    """
    source_col = get_source_column(df)
    time_text = col("time_text")
    parse_counts = array(*(count(parse(time_text)) for parse in NAMED_FORMATS.values()))
    best_format = lit(list(NAMED_FORMATS))[
        array_position(parse_counts, array_max(parse_counts)).cast("int") - 1
    ]
    return join_null_safe(
        df, df.groupBy(source_col).agg(best_format.alias("time_format")), [source_col]
    )


def reparse_timestamps(df: DataFrame, time_format: str) -> DataFrame:
    """Recompute ``ts`` and ``trade_date`` of typed rows by parsing ``time_text`` in another format.

    A row with null ``time_text``, such as a spreadsheet row with a date cell, keeps its timestamp.
    """
    time_text = col("time_text")
    if time_format == INFER:
        df = with_inferred_format(df)
        inferred_format = col("time_format")
        candidates = (
            when(inferred_format == name, parse(time_text))
            for name, parse in NAMED_FORMATS.items()
        )
        ts = coalesce(*candidates)
    else:
        ts = parse_time_as(time_text, time_format)
    return with_timestamp(df, when(time_text.isNull(), col("ts")).otherwise(ts))


@dataclass(frozen=True)
class TimeFormats:
    """The timestamp format of each feed: a named format, a Spark datetime pattern or ``infer``.

    Attributes:
        strict: Raise on unparseable text instead of leaving the timestamp null. Null and empty
            strings never raise. This costs one extra scan of each feed.
    """

    capacity: str | None = None
    commitments: str | None = None
    prices: str | None = None
    strict: bool = False

    def read(self, feed_name: str, df: DataFrame) -> DataFrame:
        """Return the typed ``df`` with timestamps parsed in the format set for ``feed_name``."""
        if time_format := getattr(self, feed_name):
            df = reparse_timestamps(df, time_format).select(df.columns)
        return require_valid_timestamps(df) if self.strict else df


ISO_TIME_FORMATS = TimeFormats()
