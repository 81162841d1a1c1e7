"""Timestamp helpers. All use ``timestamp_ntz``, so the session time zone never shifts a date."""

from collections.abc import Callable
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    expr,
    from_json,
    instr,
    lit,
    octet_length,
    rint,
    struct,
    to_json,
    trunc,
    when,
)

# yyyy-MM-dd, optionally followed by T or a space and HH:mm:ss.
_ISO_TIME_PATTERN = r"\A\d{4}-\d\d-\d\d(?:[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
_SLASHED_TIME_PATTERN = r"\A\d\d/\d\d/\d{4} (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
_MILLIS_TIME_PATTERN = r"\A\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}\z"
_MIN_YEAR = "0001"
_MAX_MONTH = "12"

# Epochs of the two Excel date systems.
_EPOCH_1900 = date(1899, 12, 30)
_EPOCH_1904 = date(1904, 1, 1)
_PHANTOM_LEAP_DAY = 60
_MILLIS_PER_DAY = 86_400_000


def parse_time(text: Column) -> Column:
    """Strictly parse an ISO date or timestamp; return null if it is malformed or invalid.

    Spark's cast validates the date, but also accepts padding, short fields and time zones.
    The regex match is the most expensive part of scanning a feed, so the common format takes a
    fast path: with the separators in these positions, the cast accepts no other format.
    """
    is_common_format = (
        (octet_length(text) == len("yyyy-MM-dd HH:mm:ss"))
        & (instr(text, ":") == len("yyyy-MM-dd HH:"))
        & text.endswith(":00")
    )
    has_year_first = instr(text, "-") == len("yyyy-")
    matches_format = (
        has_year_first
        & (is_common_format | text.rlike(_ISO_TIME_PATTERN))
        & (text >= _MIN_YEAR)
    )
    return when(matches_format, text.try_cast("timestamp_ntz"))


def _parse_slashed(text: Column, month_at: int, day_at: int) -> Column:
    year = text.substr(7, 4)
    month = text.substr(month_at, 2)
    day = text.substr(day_at, 2)
    iso_text = concat_ws("-", year, month, concat(day, text.substr(11, 9)))
    # Check the month first: each failed cast throws an exception internally, and most dates have
    # an out-of-range month when day and month are swapped.
    matches_format = (
        (month <= _MAX_MONTH) & text.rlike(_SLASHED_TIME_PATTERN) & (year >= _MIN_YEAR)
    )
    return when(matches_format, iso_text.try_cast("timestamp_ntz"))


def _parse_with_millis(text: Column) -> Column:
    has_expected_length = octet_length(text) == len("yyyy-MM-ddTHH:mm:ss.SSS")
    matches_format = (
        has_expected_length & text.rlike(_MILLIS_TIME_PATTERN) & (text >= _MIN_YEAR)
    )
    return when(matches_format, text.try_cast("timestamp_ntz"))


# Parsers for the named formats: MM/dd/yyyy HH:mm:ss, dd/MM/yyyy HH:mm:ss,
# yyyy-MM-ddTHH:mm:ss.SSS, and the formats accepted by ``parse_time``.
NAMED_FORMATS: dict[str, Callable[[Column], Column]] = {
    "month_first": partial(_parse_slashed, month_at=1, day_at=4),
    "day_first": partial(_parse_slashed, month_at=4, day_at=1),
    "iso_millis": _parse_with_millis,
    "iso": parse_time,
}


def parse_time_as(text: Column, pattern: str) -> Column:
    """Parse ``text`` with a named format or a Spark datetime pattern; return null on a mismatch."""
    if pattern in NAMED_FORMATS:
        return NAMED_FORMATS[pattern](text)
    # Only Spark's JSON parser both returns null on a mismatch and ignores the time zone.
    json_text = to_json(struct(text.alias("ts")))
    return from_json(json_text, "ts timestamp_ntz", {"timestampNTZFormat": pattern})[
        "ts"
    ]


def time_literal(value: date | datetime | str) -> Column:
    """Build a ``timestamp_ntz`` literal; ``lit`` alone would apply the local time zone."""
    return lit(str(value)).cast("timestamp_ntz")


def start_of_day(day: Column) -> Column:
    """Return the midnight timestamp at the start of ``day``."""
    return day.cast("timestamp_ntz")


def time_of_day(ts: Column) -> Column:
    """Return the interval from midnight to ``ts``."""
    return ts - start_of_day(ts.cast("date"))


def start_of_month(day: Column) -> Column:
    """Return the first day of the month."""
    return trunc(day, "month")


def hours_between(start: Column, end: Column) -> Column:
    """Return the difference in fractional wall-clock hours; negative if ``end`` is earlier."""
    return (end - start).cast("decimal(18,6)").cast("double") / 3600


def from_excel_serial(serial: Column, uses_1904: Column) -> Column:
    """Convert an Excel serial date to a timestamp; return null outside the years 1 to 9999.

    Serials are rounded to the millisecond so that a midnight value stored a few microseconds early
    does not fall on the previous day. The 1900 date system includes a nonexistent 29 February
    1900, which offsets earlier dates by one day.
    """
    offset_days = (
        when(uses_1904, (_EPOCH_1904 - _EPOCH_1900).days)
        .when((serial >= 1) & (serial < _PHANTOM_LEAP_DAY), 1)
        .otherwise(0)
    )
    millis = (
        rint(serial * _MILLIS_PER_DAY) + offset_days.cast("double") * _MILLIS_PER_DAY
    )
    min_millis = (date.min - _EPOCH_1900).days * _MILLIS_PER_DAY
    max_millis = ((date.max - _EPOCH_1900).days + 1) * _MILLIS_PER_DAY - 1
    elapsed = millis.cast("long") * expr("INTERVAL 1 MILLISECOND")
    return when(
        millis.between(min_millis, max_millis), time_literal(_EPOCH_1900) + elapsed
    )
