"""Queries for approximate statistics and machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from gridposition.analytics import sketches
from gridposition.jobs.outlook import ForecastStore
from gridposition.market import REPORT_PERIOD
from gridposition.models import (
    anomalies,
    day_ahead,
    imputation,
    profiles,
    settled_price,
)
from gridposition.operators.normalize import replace_nan_with_null
from gridposition.sources import schemas
from gridposition.sources.landing import LandingZone
from gridposition.storage.scratch import new_scratch_path


def approx_commitment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each plant's typical and peak hourly commitment with a quantile sketch."""
    commitments = replace_nan_with_null(
        LandingZone(spark, data_dir).named(schemas.COMMITMENTS)
    )
    return sketches.estimate_commitment_quantiles(commitments)


def approx_active_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct units dispatched per day, per month and overall."""
    return sketches.estimate_active_units(LandingZone(spark, data_dir).commitments)


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the delay from the start of a day until its rows arrive, to schedule the report."""
    landing = LandingZone(spark, data_dir)
    return sketches.estimate_arrival_delay(landing.capacity, landing.commitments)


def similar_dispatch_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each plant's five nearest neighbours by hourly dispatch, as possible substitutes."""
    return profiles.similar_dispatch_plants(LandingZone(spark, data_dir).commitments)


def cluster_dispatch_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group plants into five clusters by daily dispatch profile, such as base load or solar."""
    return profiles.cluster_dispatch_profiles(LandingZone(spark, data_dir).commitments)


def forecast_commitments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each plant's committed energy a day ahead, alongside the actual value."""
    return day_ahead.forecast_commitments(LandingZone(spark, data_dir).commitments)


def predict_deficit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the day-ahead probability that a plant must buy, alongside the actual outcome."""
    return day_ahead.predict_deficit_days(LandingZone(spark, data_dir).nets)


def next_day_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each plant's commitment and deficit risk for the first day of the report period."""
    landing = LandingZone(spark, data_dir)
    forecast_date = REPORT_PERIOD.start
    forecast_store = ForecastStore(
        landing.capacity, landing.commitments, new_scratch_path(spark, "outlook")
    )
    forecast_store.train(before=forecast_date)
    return forecast_store.predict(forecast_date)


def estimate_settled_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value net positions days before settlement, at a price predicted from each day's first price."""
    landing = LandingZone(spark, data_dir)
    return settled_price.estimate_settled_amounts(landing.nets, landing.prices)


def impute_missing_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing capacity readings, plus a holdout set of known readings for validation."""
    return imputation.impute_missing_capacity(LandingZone(spark, data_dir).capacity)


def score_unusual_plant_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every plant-day by how anomalous it is for its plant, for review before trading."""
    landing = LandingZone(spark, data_dir)
    return anomalies.score_plant_day_anomalies(landing.capacity, landing.commitments)
