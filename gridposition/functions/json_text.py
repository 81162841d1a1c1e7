"""Strict JSON parsing on top of Spark's lenient parser."""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    lit,
    schema_of_variant,
    transform,
    when,
)

from gridposition.functions.quantities import parse_decimal

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = f"end_{uuid4().hex}"


def parse_json(text: Column, schema: str) -> Column:
    """Parse ``text`` with a DDL schema, matching field names case-sensitively."""
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def is_json_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one well-formed JSON object; never returns null.

    Spark stops parsing after the first value and ignores trailing content. To detect it, the text
    is wrapped in a two-element array ending in a random sentinel that the input cannot forge. No
    input fields are materialised, so the check costs a single tokeniser pass.
    """
    wrapped = concat(lit("["), text, lit(f',{{"{_SENTINEL_FIELD}": true}}]'))
    elements = parse_json(wrapped, f"array<struct<{_SENTINEL_FIELD}: boolean>>")
    is_sentinel = transform(
        elements,
        lambda element: when(element.isNotNull(), element[_SENTINEL_FIELD].isNotNull()),
    )
    return is_sentinel.eqNullSafe(lit([False, True]))


def parse_json_object(text: Column, schema: str) -> Column:
    """Like ``parse_json``, but return null instead of a partial result for truncated input."""
    return when(is_json_object(text), parse_json(text, schema))


def parse_json_number(value: Column) -> Column:
    """Convert a variant holding a JSON number or decimal string to a double; otherwise null."""
    variant_type = schema_of_variant(value)
    from_string = parse_decimal(value.try_cast("string"))
    from_number = value.try_cast("double")
    return when(variant_type == "STRING", from_string).when(
        variant_type != "BOOLEAN", from_number
    )
