"""Deduplicate resent and revised records to the latest value per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from gridposition.functions.times import time_literal
from gridposition.operators.groups import deal
from gridposition.operators.hour_rows import HOUR_COLUMNS, pack_hours
from gridposition.operators.normalize import filter_with_plant_and_date

# The natural key of a reading. A null unit is a valid key value.
SLOT_KEYS = ["plant", "unit", "ts"]
UNIT_KEYS = ["plant", "unit"]

# Sentinel for a null arrival time, which sorts before any other.
_MIN_TIMESTAMP = "-290000-01-01"


def latest_values(
    rows: DataFrame, keys: Sequence[str], value: str, *measures: Column
) -> DataFrame:
    """Return ``received_at`` and ``value`` of the latest row per key, plus aggregate ``measures``.

    Ties on ``received_at`` are broken by the highest value; null sorts lowest.
    """
    return (
        rows.groupBy(*keys)
        .agg(F.max(struct("received_at", value)).alias("latest"), *measures)
        .select("*", "latest.*")
        .drop("latest")
    )


def get_latest_hour_rows(
    readings: DataFrame, keys: Sequence[str], **sums: Column
) -> DataFrame:
    """Return the ``latest_values`` per ``keys`` and timestamp as hour rows.

    Readings without a plant or date are dropped. Nearly every reading is unique for its timestamp,
    so grouping by timestamp would sort and shuffle them all. ``sums`` are additive aggregates,
    computed over both current and superseded readings.

    Selecting the latest value buffers an arrival time for every hour column, which doubles the row
    size and rarely merges rows. It therefore runs only after repartitioning with ``deal``, which
    requires counting the readings first.
    """
    arrival = coalesce("received_at", time_literal(_MIN_TIMESTAMP))
    packed_df = pack_hours(
        filter_with_plant_and_date(readings).withColumn("arrival", arrival),
        [*keys, "arrival"],
        **sums,
    )
    latest_exprs = (
        f"max_by({column}, arrival) FILTER (WHERE {column} IS NOT NULL) {column}"
        for column in HOUR_COLUMNS
    )
    return (
        deal(packed_df, [*keys, "start"], readings.count())
        .groupBy(*keys, "start")
        .agg(*map(expr, latest_exprs), *(F.sum(name).alias(name) for name in sums))
    )


def upsert_values(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    value: str,
    partition_keys: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``source_df`` into ``target_df``, both unique on ``keys``; source nulls also overwrite.

    Returns the keys, the merged value, the previous value as ``stored_<value>``, and
    ``merge_action``: inserted, kept, unchanged or updated.

    Args:
        partition_keys: For large tables, a subset of ``keys`` to repartition by using ``deal``.
    """

    def tag_side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*keys, col(value).alias(name), lit(True).alias(f"is_{name}"))

    unioned_df = tag_side(target_df, "old").unionByName(
        tag_side(source_df, "new"), allowMissingColumns=True
    )
    paired_df = (
        (deal(unioned_df, partition_keys) if partition_keys else unioned_df)
        .groupBy(*keys)
        .agg(*(F.max(name).alias(name) for name in ("old", "is_old", "new", "is_new")))
    )
    merge_action = (
        when(col("is_old").isNull(), "inserted")
        .when(col("is_new").isNull(), "kept")
        .when(col("old").eqNullSafe(col("new")), "unchanged")
        .otherwise("updated")
    )
    return paired_df.select(
        *keys,
        when(col("is_new"), col("new")).otherwise(col("old")).alias(value),
        col("old").alias(f"stored_{value}"),
        merge_action.alias("merge_action"),
    )
