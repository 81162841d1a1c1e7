"""Correct the two data entry errors that assign a reading to the wrong plant or day.

The report uses plant codes and timestamps as received. These corrections are for analyses of what
it would have shown without the errors.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    btrim,
    col,
    datediff,
    lit,
    rint,
    translate,
    upper,
    when,
)

from gridposition.functions.times import start_of_day, time_of_day
from gridposition.operators.normalize import with_timestamp

# Space, tab and no-break space.
_PADDING_CHARS = " \t\N{NO-BREAK SPACE}"
_DAYS_PER_YEAR = 365.25


def normalize_plant_code(code: Column | str) -> Column:
    """Trim a plant code and uppercase its ASCII letters; other letters are unchanged."""
    trimmed = btrim(code, lit(_PADDING_CHARS))
    uppercased = translate(trimmed, string.ascii_lowercase, string.ascii_uppercase)
    # translate() is slow, so skip it for codes that have no lowercase letters.
    return when(upper(trimmed) == trimmed, trimmed).otherwise(uppercased)


def year_offset() -> Column:
    """Return the years to add to ``trade_date`` to bring it within six months of ``received_at``."""
    delay_days = datediff(col("received_at").cast("date"), "trade_date")
    return rint(delay_days / _DAYS_PER_YEAR).cast("int")


def corrected_date() -> Column:
    """Return ``trade_date`` in the year implied by its arrival. Readings are at most weeks late."""
    return add_months("trade_date", 12 * year_offset())


def repair_readings(readings: DataFrame) -> DataFrame:
    """Normalize plant codes and replace mistyped years with the most likely year."""
    corrected_ts = start_of_day(corrected_date()) + time_of_day(col("ts"))
    ts = when(year_offset() == 0, col("ts")).otherwise(corrected_ts)
    return with_timestamp(
        readings.withColumn("plant", normalize_plant_code("plant")), ts
    )
