"""Anomaly detection that ranks plant-days by their deviation from the plant's baseline."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    greatest,
    isnotnull,
    lit,
    median,
    when,
)

from gridposition.functions.hourly import HOURS, distance
from gridposition.functions.quantities import finite_or_null, total
from gridposition.models.profiles import aggregate_dispatch_profiles
from gridposition.operators.groups import with_row_numbers
from gridposition.operators.position import PLANT_DAY_KEYS, daily_capacity, net_energy
from gridposition.storage.scratch import checkpoint

# Converts a median absolute deviation (MAD) to a standard deviation for normally distributed data.
_MAD_TO_SIGMA = 1.4826
# Lower bounds on the spread, so that a perfectly stable plant is not flagged for a tiny deviation.
# The first is a fraction of the plant's daily energy; the second is a distance between profiles.
_MIN_ENERGY_SPREAD = 0.05
_MIN_SHAPE_SPREAD = 0.01

_SIGNALS = {
    "capacity": "capacity_kwh",
    "commitment": "commitment_kwh",
    "net": "net_kwh",
    "shape": "shape_distance",
}


def score_plant_day_anomalies(
    capacity_df: DataFrame,
    commitments_df: DataFrame,
    min_days: int = 7,
    threshold: float = 6.0,
) -> DataFrame:
    """Score every plant-day in either feed and rank each day's plants for review.

    Capacity, commitment, net energy and distance from the plant's median dispatch profile each get
    a robust z-score based on the plant's own median and MAD. ``score`` is the largest absolute
    z-score and ``main_signal`` is the signal that produced it. Signals observed on fewer than
    ``min_days`` days are not scored; rows with no score come last in ``review_rank``.
    """
    scores_df = _compute_deviations(capacity_df, commitments_df).select(
        *PLANT_DAY_KEYS,
        "capacity_kwh",
        "commitment_kwh",
        "net_kwh",
        *(_z_score(signal, min_days).alias(f"{signal}_z") for signal in _SIGNALS),
    )
    score = col("score")
    main_signal = coalesce(
        *(when(F.abs(f"{name}_z") == score, name) for name in _SIGNALS)
    )
    # Checkpoint because ranking samples its input first, which would compute all medians twice.
    scores_df = checkpoint(
        scores_df.withColumn(
            "score", greatest(*(F.abs(f"{signal}_z") for signal in _SIGNALS))
        )
        .withColumn("main_signal", main_signal)
        .withColumn("needs_review", score.isNotNull() & (score >= threshold))
    )
    ranked_df = with_row_numbers(scores_df, ["trade_date"], [desc("score"), "plant"])
    return ranked_df.select(*scores_df.columns, col("row_no").alias("review_rank"))


def _plant_median(value: Column | str) -> Column:
    """Return the per-plant median. Window partitions are bounded at one row per day."""
    return median(value).over(Window.partitionBy("plant"))


def _compute_deviations(capacity_df: DataFrame, commitments_df: DataFrame) -> DataFrame:
    """Return plant-days with the plant's typical ``size`` and each signal minus its median."""
    dispatch_df = aggregate_dispatch_profiles(
        commitments_df, PLANT_DAY_KEYS, total("kwh").alias("commitment_kwh")
    )
    median_profile = array(*(_plant_median(col("profile")[hour]) for hour in HOURS))
    shape_distance = when(isnotnull("profile"), distance("profile", "usual_shape"))
    size = greatest(
        _plant_median("capacity_kwh"), _plant_median("commitment_kwh"), lit(1.0)
    )
    deviations = {
        signal: finite_or_null(col(col_name) - _plant_median(col_name))
        for signal, col_name in _SIGNALS.items()
    }
    return (
        net_energy(
            daily_capacity(capacity_df).join(dispatch_df, PLANT_DAY_KEYS, "full")
        )
        .withColumn("usual_shape", median_profile)
        .withColumn("shape_distance", shape_distance)
        .withColumns({"size": size, **deviations})
    )


def _z_score(signal: str, min_days: int) -> Column:
    is_shape = signal == "shape"
    min_spread = (
        lit(_MIN_SHAPE_SPREAD) if is_shape else col("size") * _MIN_ENERGY_SPREAD
    )
    spread = greatest(_plant_median(F.abs(signal)) * _MAD_TO_SIGMA, min_spread)
    observed_days = count(signal).over(Window.partitionBy("plant"))
    return when(observed_days >= min_days, col(signal) / spread)
