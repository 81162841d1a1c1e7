"""Range partitioning by id without evaluating the full input twice.

``repartitionByRange`` recomputes its entire input to sample it. These helpers sample only the ids.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    from_json,
    get,
    lit,
    pmod,
    when,
    xxhash64,
)

_SAMPLES_PER_RANGE = 64
_MIN_ID = -(1 << 63)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def order_key(id_column: str) -> Column:
    """Cast the id to a long sort key, mapping null to the minimum value."""
    return coalesce(col(id_column).cast("long"), lit(_MIN_ID))


def compute_range_bounds(df: DataFrame, key: Column, num_ranges: int) -> list[int]:
    """Return the lower bounds of up to ``num_ranges`` ranges with roughly equal row counts.

    Every bound is a key present in ``df``. The driver collects a fixed number of keys per range.
    """
    keys_df = df.select(key.alias("key"))
    count, min_key = keys_df.agg(F.count("*"), F.min("key")).first()
    if not count:
        return []
    sample_size = num_ranges * _SAMPLES_PER_RANGE
    key_hash = xxhash64("key")
    sample = (
        keys_df.where(pmod(key_hash, lit(count // sample_size + 1)) == 0)
        .orderBy(key_hash)
        .take(sample_size)
    )
    sorted_keys = sorted([min_key, *(row.key for row in sample)])
    return sorted(
        {sorted_keys[len(sorted_keys) * i // num_ranges] for i in range(num_ranges)}
    )


def range_lower_bound(bounds: Sequence[int], index: Column) -> Column:
    """Return the lower bound of the range at ``index``, or null if there is no such range."""
    # Use one JSON literal instead of one per range; the optimizer constant-folds it into an array.
    return get(from_json(lit(str(list(bounds))), "array<long>"), index)


def range_index(key: Column, bounds: Sequence[int]) -> Column:
    """Return the zero-based index of the range containing ``key``, using binary search."""
    steps = [1 << power for power in reversed(range(max(len(bounds), 1).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        return when(
            range_lower_bound(bounds, index + step) <= key, index + step
        ).otherwise(index)

    return aggregate(lit(steps), lit(0), advance)
