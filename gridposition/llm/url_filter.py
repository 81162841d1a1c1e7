"""URL allowlist and blocklist filtering by host and path, using only built-in Spark functions.

A rule matches its host and all subdomains when the URL's path starts with the rule's path. Instead
of testing every rule, each URL is expanded into candidate host-suffix and path-prefix expressions,
which are looked up with an equi-join. This scales to rule lists of any size.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    count_if,
    explode,
    inline,
    left,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from gridposition.operators.groups import join_null_safe

ALLOW, BLOCK = "allow", "block"
# DNS limits hosts to 253 characters; anything over this limit is likely data rather than a rule.
MAX_RULE_CHARS = 2048
MAX_BROADCAST_BYTES = 32 << 20

_HASH_PREFIX_BYTES = 4
_RULE_OVERHEAD_BYTES = 128
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


def create_rules_df(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    """Convert a short list of rules to the DataFrame that ``classify_urls`` expects."""
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_rows = rows.cast("array<struct<verdict: string, host: string, path: string>>")
    return spark.range(1, numPartitions=1).select(inline(typed_rows))


def classify_urls(
    pages_df: DataFrame,
    rules_df: DataFrame,
    url_col: str = "url",
    default_verdict: str = ALLOW,
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` (host plus path) and its ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased; the
    path continues up to ``?`` or ``#``. Both are empty for a null URL or one without ``://``.
    The longest matching rule takes precedence, with ties broken by the longer host and then by
    ``block``. If no rule matches, ``rule`` is null and the verdict is ``default_verdict``.

    ``rules_df`` has ``verdict``, ``host`` and ``path`` columns. A null path is treated as empty,
    rules without a host are ignored, and an unknown verdict raises an error. All page rows are
    preserved, including duplicates. The four output columns overwrite any of the same name.
    """
    url_parts = [
        regexp_extract(coalesce(url_col, lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    ]
    parsed_df = pages_df.withColumns(
        {"host": _ascii_lower(url_parts[0]), "path": url_parts[1]}
    )
    parsed_df = parsed_df.drop("rule", "verdict")
    matches_df = _find_matching_rules(
        parsed_df.select("host", "path").distinct(), rules_df
    )
    # A null-safe join gives each side its own shuffle, so a skewed URL's partition can be split.
    join_condition = [
        col(f"page.{key}").eqNullSafe(col(f"decided.{key}")) for key in ("host", "path")
    ]
    verdict = coalesce("decided.verdict", lit(default_verdict)).alias("verdict")
    joined_df = parsed_df.alias("page").join(
        matches_df.alias("decided"), join_condition, "left"
    )
    return joined_df.select("page.*", "decided.rule", verdict)


def _ascii_lower(text: Column) -> Column:
    return translate(text, _UPPER, _LOWER)


def _split_host_labels(host: Column | str) -> Column:
    return split(host, r"\.")


def _with_digest(df: DataFrame, host_col: str, path_col: str) -> DataFrame:
    """Add the SHA-256 ``digest`` of the host and path, and its ``hash_prefix`` as a join key."""
    # Hosts never contain "#", so the separator distinguishes "a.co" + "m/" from "a.com" + "/".
    digest = unhex(sha2(concat_ws("#", host_col, path_col), 256))
    prefix = conv(F.hex(substring("digest", 1, _HASH_PREFIX_BYTES)), 16, 10).cast(
        "long"
    )
    return df.withColumn("digest", digest).withColumn("hash_prefix", prefix)


def _find_matching_rules(urls_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return the highest-precedence ``rule`` and ``verdict`` per matched ``host`` and ``path``."""
    rules_df = rules_df.where(col("host") != "").select(
        "verdict",
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
    )
    rule_stats = _RuleShapes.of(rules_df)
    rule_text = concat("host", "path")
    precedence = struct(
        F.length(rule_text).alias("length"),
        F.length("host").alias("host_length"),
        (col("verdict") == BLOCK).alias("blocks"),
        rule_text.alias("rule"),
        "verdict",
    )
    hashed_rules_df = (
        _with_digest(rules_df, "host", "path")
        .groupBy("hash_prefix", col("digest").alias("rule_digest"))
        .agg(F.max(precedence).alias("precedence"))
    )
    if rule_stats.table_bytes <= MAX_BROADCAST_BYTES:
        hashed_rules_df = broadcast(hashed_rules_df)
    return (
        join_null_safe(
            _expand_lookup_expressions(urls_df, rule_stats),
            hashed_rules_df,
            ["hash_prefix"],
        )
        # Use a range predicate because Spark would turn an equality into a second join key.
        .where(col("digest").between(col("rule_digest"), col("rule_digest")))
        .groupBy("host", "path")
        .agg(F.max("precedence").alias("winner"))
        .select("host", "path", "winner.rule", "winner.verdict")
    )


class _RuleShapes(NamedTuple):
    """Distinct host label counts and path lengths in the rules, and the estimated table size.

    Only suffixes and prefixes of these sizes are looked up. ``MAX_RULE_CHARS`` bounds both lists.
    """

    label_counts: list[int]
    path_lengths: list[int]
    table_bytes: int

    @classmethod
    def of(cls, rules_df: DataFrame) -> "_RuleShapes":
        rule_text = concat("host", "path")
        is_valid = col("verdict").isin(ALLOW, BLOCK) & (
            F.length(rule_text) <= MAX_RULE_CHARS
        )
        *stats, invalid_count = rules_df.agg(
            collect_set(when(is_valid, F.size(_split_host_labels("host")))),
            collect_set(when(is_valid, F.length("path"))),
            coalesce(F.sum(octet_length(rule_text) + _RULE_OVERHEAD_BYTES), lit(0)),
            F.count("*") - count_if(is_valid),
        ).first()
        if invalid_count:
            raise ValueError(
                f"{invalid_count} rules are neither {ALLOW} nor {BLOCK},"
                f" or longer than {MAX_RULE_CHARS} characters"
            )
        return cls(*stats)


def _expand_lookup_expressions(
    urls_df: DataFrame, rule_stats: _RuleShapes
) -> DataFrame:
    """Explode each URL into hashed host-suffix and path-prefix pairs of sizes used by the rules."""

    def filter_sizes(sizes: list[int], max_size: Column) -> Column:
        return F.filter(
            lit(sorted(sizes)).cast("array<int>"), lambda size: size <= max_size
        )

    suffixes = transform(
        filter_sizes(rule_stats.label_counts, F.size("labels")),
        lambda count: array_join(F.slice("labels", -count, count), "."),
    )
    prefixes = transform(
        filter_sizes(rule_stats.path_lengths, F.length("path")),
        lambda length: left("path", length),
    )
    expanded_df = (
        urls_df.withColumn("labels", _split_host_labels("host"))
        .withColumn("suffix", explode(suffixes))
        .withColumn("prefix", explode(prefixes))
    )
    hashed_df = _with_digest(expanded_df, "suffix", "prefix")
    return hashed_df.select("host", "path", "digest", "hash_prefix")
