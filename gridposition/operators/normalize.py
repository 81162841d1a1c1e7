"""Normalize each feed's column names and types to a common schema.

*Readings*, of capacity or commitments, have ``plant, unit, ts, trade_date, kwh``. *Prices* have
``ts, trade_date, price_variable, price_version, price``. Any of these may be null; none is NaN.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, isnull, when
from pyspark.sql.types import StringType

from gridposition.functions.quantities import nan_to_null
from gridposition.functions.times import start_of_day, parse_time, parse_time_as

# Names that the spreadsheet's empty first column can have in the landing zone.
_SPACER_COLUMN_NAMES = ("unnamed_0", "Unnamed: 0")
# Required columns of a reading or price, mapped to the reason code used when each is null.
_MISSING_FIELD_REASONS = {
    "plant": "no_plant",
    "trade_date": "no_time",
    "kwh": "no_kwh",
    "price_variable": "no_variable",
    "price_version": "no_version",
    "price": "no_price",
}


class TimestampParseError(ValueError):
    """Raised in strict mode when a feed contains an unparseable timestamp."""


def harmonize_columns(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously and case-sensitively, ignoring names not in the schema."""
    return df.toDF(*(column_mapping.get(column, column) for column in df.columns))


def drop_spacer_column(df: DataFrame) -> DataFrame:
    """Drop the spreadsheet's spacer column, if present."""
    return df.drop(*_SPACER_COLUMN_NAMES)


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in ``kwh`` and ``price``."""
    value_cols = [name for name in ("kwh", "price") if name in df.columns]
    return df.withColumns({name: nan_to_null(col(name)) for name in value_cols})


def parse_timestamps(
    df: DataFrame, pattern: str | None = None, strict: bool = False
) -> DataFrame:
    """Parse ``time_text`` into a wall-clock ``ts`` and its ``trade_date``; null if unparseable.

    Args:
        pattern: A named format or Spark datetime pattern, for a feed without ISO dates.
        strict: Raise on unparseable text instead. Null and empty strings still give null.
    """
    time_text = col("time_text")
    if not isinstance(df.schema["time_text"].dataType, StringType):
        return truncate_to_day(df.withColumn("ts", time_text.cast("timestamp_ntz")))

    parsed_df = with_timestamp(
        df,
        parse_time(time_text) if pattern is None else parse_time_as(time_text, pattern),
    )
    return require_valid_timestamps(parsed_df) if strict else parsed_df


def with_timestamp(df: DataFrame, ts: Column) -> DataFrame:
    """Add or replace ``ts`` and its ``trade_date``."""
    # Catalyst inlines a projected expression into every filter on it, but not through a generator.
    # Exploding ensures each string is parsed once; filters on other columns are still pushed down.
    return truncate_to_day(df.withColumn("ts", explode(array(ts))))


def has_invalid_timestamp() -> Column:
    """Check whether ``time_text`` failed to parse despite being neither null nor empty."""
    return isnull("ts") & (col("time_text") != "")


def require_valid_timestamps(df: DataFrame) -> DataFrame:
    """Validate timestamps eagerly, which scans the data, and return ``df`` unchanged.

    Raises:
        TimestampParseError: If any row matches ``has_invalid_timestamp``.
    """
    if invalid_row := df.where(has_invalid_timestamp()).select("time_text").first():
        raise TimestampParseError(f"unreadable time: {invalid_row.time_text}")
    return df


def truncate_to_day(df: DataFrame) -> DataFrame:
    """Add ``trade_date``, the date part of ``ts``."""
    return df.withColumn("trade_date", col("ts").cast("date"))


def day_to_midnight(daily_df: DataFrame) -> DataFrame:
    """Add ``ts``, midnight at the start of ``trade_date``, to match how prices are timestamped."""
    return daily_df.withColumn("ts", start_of_day(col("trade_date")))


def normalize_feed(df: DataFrame) -> DataFrame:
    """Normalize NaNs and timestamps in a feed with the common column names. No rows are dropped."""
    return parse_timestamps(replace_nan_with_null(df))


def filter_with_plant_and_date(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null plant and timestamp."""
    return readings.where(col("plant").isNotNull() & col("ts").isNotNull())


def missing_field_reason(df: DataFrame) -> Column:
    """Return the reason code for the first missing field, such as ``no_time``; null if complete."""
    reasons = (
        when(isnull(name), reason)
        for name, reason in _MISSING_FIELD_REASONS.items()
        if name in df.columns
    )
    return coalesce(*reasons)


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Drop readings or prices that have a ``missing_field_reason``; ``unit`` is optional."""
    return df.na.drop(
        subset=[name for name in _MISSING_FIELD_REASONS if name in df.columns]
    )
