"""Monitor market service responses for failed requests and schema drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    explode,
    inline,
    isnull,
    left,
    lit,
    map_entries,
    regexp_replace,
    sequence,
    size,
    struct,
    substr,
    transform,
    when,
)

from gridposition.functions.json_text import parse_json
from gridposition.operators.groups import ensure_parallelism
from gridposition.operators.position import union_feeds
from gridposition.sources.replies import summarize_requests, with_reply_fault

_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'


def summarize_fetch_status(
    commitment_replies: DataFrame, price_replies: DataFrame
) -> DataFrame:
    """Count requests and failures per feed and day, and flag days where all requests succeeded.

    A missing page of commitments would look like a surplus. This summary is informational;
    ``require_complete_fetch`` is the check that blocks a report.
    """
    replies = union_feeds(commitments=commitment_replies, prices=price_replies)
    count_cols = [
        "requests",
        "failed_requests",
        "bad_status_replies",
        "bad_body_replies",
    ]
    sum_exprs = [F.sum(name).alias(name) for name in count_cols]
    # Many requests share a date window, so pre-aggregate before exploding the window into days.
    return (
        summarize_requests(with_reply_fault(replies))
        .where(col("window_start") <= col("window_end"))
        .withColumns({"requests": lit(1), "failed_requests": col("failed").cast("int")})
        .groupBy("feed", "window_start", "window_end")
        .agg(*sum_exprs)
        .withColumn("trade_date", explode(sequence("window_start", "window_end")))
        .groupBy("feed", "trade_date")
        .agg(*sum_exprs)
        .withColumn("complete", col("failed_requests") == 0)
    )


def _extract_type_tagged_records(body: Column) -> Column:
    """Extract the elements of ``result.records`` as text, prefixing every JSON string with ``s``.

    Without the prefix, the number 1 and the string "1" are indistinguishable when parsed as text.
    The VARIANT type distinguishes them but rejects any value that contains duplicate keys.
    """
    tagged_body = regexp_replace(body, _JSON_STRING, '"s$1"')
    return parse_json(tagged_body, "sresult struct<srecords: array<string>>")[
        "sresult"
    ]["srecords"]


def _infer_json_type(tagged_value: Column) -> Column:
    first_char = left(tagged_value, lit(1))
    return (
        when(first_char.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def detect_schema_drift(
    commitment_replies: DataFrame, price_replies: DataFrame
) -> DataFrame:
    """List the record fields and JSON types in valid responses, with first and last seen times.

    A key that is duplicated within a record counts once, using its last value.
    """

    def describe_field(entry: Column) -> Column:
        name = substr(entry["key"], lit(2))
        json_type = _infer_json_type(entry["value"])
        return struct(name.alias("field_name"), json_type.alias("json_type"))

    def is_last_occurrence(field: Column, index: Column) -> Column:
        later_names = F.slice("shape.field_name", index + 2, size("shape"))
        return ~array_contains(later_names, field["field_name"])

    reply_keys = ["feed", "response_id", "fetched_at"]
    field_keys = ["field_name", "json_type"]
    record_schema = transform(
        map_entries(parse_json(col("record"), "map<string, string>")), describe_field
    )
    replies = union_feeds(commitments=commitment_replies, prices=price_replies)
    return (
        with_reply_fault(ensure_parallelism(replies, "response_id"))
        .where(isnull("fault"))
        .select(
            *reply_keys,
            explode(_extract_type_tagged_records(col("body"))).alias("record")
        )
        .where(col("record").startswith("{"))
        .withColumn("shape", record_schema)
        .select(*reply_keys, inline(F.filter("shape", is_last_occurrence)))
        .groupBy(*reply_keys, *field_keys)
        .count()
        .groupBy("feed", *field_keys)
        .agg(
            F.sum("count").alias("record_count"),
            count("*").alias("reply_count"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
