"""Test sketches and samples against exact results, and evaluate models on held-out days."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, weekday, when

from gridposition.analytics.controls import draw_audit_sample
from gridposition.analytics.sketches import estimate_active_units
from gridposition.functions.times import time_literal
from gridposition.jobs.outlook import ForecastStore
from gridposition.models.anomalies import score_plant_day_anomalies
from gridposition.models.day_ahead import forecast_commitments, predict_deficit_days
from gridposition.models.imputation import impute_missing_capacity
from gridposition.models.profiles import (
    cluster_dispatch_profiles,
    similar_dispatch_plants,
)
from gridposition.models.settled_price import estimate_settled_amounts
from gridposition.operators.position import daily_nets
from gridposition.plans import estimates
from gridposition.sources.landing import LandingZone
from tests.support import plain
from tests.support.builders import july, readings
from tests.support.compare import assert_same_rows, collect_rows


def table(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def corrupt_column(df, column, condition):
    return df.withColumn(
        column, when(condition, col(column) * 3 + 7).otherwise(col(column))
    )


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def small(spark, small_dir) -> LandingZone:
    return LandingZone(spark, small_dir)


@pytest.fixture
def dispatched(spark, data_dir) -> pd.DataFrame:
    commitments_pdf = table(LandingZone(spark, data_dir).commitments).dropna(
        subset=["plant", "ts"]
    )
    return commitments_pdf[commitments_pdf.kwh > 0]


@pytest.fixture
def profiles(dispatched) -> pd.DataFrame:
    hourly_kwh = (
        dispatched.groupby(["plant", dispatched.ts.dt.hour])
        .kwh.sum()
        .unstack(fill_value=0)
    )
    return hourly_kwh.div(hourly_kwh.sum(axis=1), axis=0)


def assert_quantiles(values, row_count, quantiles, probabilities, rank_error):
    values = np.sort(values)
    assert row_count == len(values)
    for value, probability in zip(quantiles, probabilities, strict=True):
        ranks = np.flatnonzero(values == value) + 1
        assert (
            np.abs(ranks - probability * row_count).min() <= rank_error * row_count + 1
        )


def test_commitment_quantiles(spark, data_dir):
    kwh_by_plant = (
        table(LandingZone(spark, data_dir).commitments)
        .dropna(subset="kwh")
        .groupby("plant")
        .kwh
    )
    result = collect_rows(estimates.approx_commitment_quantiles(spark, data_dir))
    assert len(result) == kwh_by_plant.ngroups
    for plant, row_count, *quantiles in result:
        assert_quantiles(
            kwh_by_plant.get_group(plant), row_count, quantiles, (0.5, 0.9, 0.99), 0.005
        )


def test_arrival_delay(spark, data_dir):
    landing = LandingZone(spark, data_dir)
    feeds_pdf = pd.concat(
        {"capacity": table(landing.capacity), "commitments": table(landing.commitments)}
    )
    delay_hours = (
        feeds_pdf.received_at - feeds_pdf.ts.dt.normalize()
    ).dt.total_seconds() / 3600
    delays_by_feed_day = delay_hours.groupby(
        [feeds_pdf.index.get_level_values(0), feeds_pdf.trade_date]
    )
    result = collect_rows(estimates.approx_arrival_delay(spark, data_dir))
    assert len(result) == delays_by_feed_day.ngroups
    for feed, day, row_count, *quantiles in result:
        assert_quantiles(
            delays_by_feed_day.get_group((feed, day)),
            row_count,
            quantiles,
            (0.5, 0.95, 0.99),
            0.002,
        )


def test_active_units(spark, data_dir, dispatched):
    units_by_period = {}
    for plant, unit, day in zip(
        dispatched.plant, dispatched.unit, dispatched.trade_date
    ):
        for period in [("day", day), ("month", day.replace(day=1)), ("all", None)]:
            units_by_period.setdefault(period, []).append((plant, unit))
    result_df = estimates.approx_active_units(spark, data_dir)
    for grain, start, row_count, estimate in collect_rows(result_df):
        units = units_by_period.pop((grain, start))
        assert row_count == len(units)
        assert estimate == pytest.approx(len(set(units)), rel=0.05, abs=2)
    assert not units_by_period

    commitments_df = LandingZone(spark, data_dir).commitments
    duplicated_result_df = estimate_active_units(commitments_df.union(commitments_df))
    assert_same_rows(
        duplicated_result_df.drop("row_count"), result_df.drop("row_count")
    )


def test_high_cardinality_estimate_is_invariant_to_order_partitioning_and_duplicates(
    spark,
):
    units_df = readings(
        spark, [(f"P{n}", None, "2024-07-01", 1) for n in range(20_000)]
    )
    variants = [
        units_df.coalesce(1),
        units_df.orderBy("plant").coalesce(1),
        units_df.union(units_df),
    ]
    (estimate,) = {
        row[-1] for df in variants for row in collect_rows(estimate_active_units(df))
    }
    assert estimate == pytest.approx(20_000, rel=0.03)


def test_audit_sample_is_uniform_and_deterministic_per_seed(spark, medium_dir):
    nets_df = LandingZone(spark, medium_dir).nets
    stratum_cols = ["trade_date", "side"]
    population = table(nets_df).assign(
        side=lambda pdf: np.where(pdf.net_kwh < 0, "deficit", "surplus")
    )
    population = population.sort_values("plant")
    population["plants"] = population.groupby(stratum_cols).plant.transform("size")
    population["standing"] = (
        population.groupby(stratum_cols).cumcount() + 0.5
    ) / population.plants

    sample = (
        table(draw_audit_sample(nets_df))
        .merge(population, validate="1:1")
        .sort_values("plant")
    )
    assert len(sample) == population.groupby(stratum_cols).size().clip(upper=20).sum()
    assert (sample.stratum_size == sample.plants).all()
    assert (sample.draw_no == sample.groupby(stratum_cols).cumcount() + 1).all()
    assert sample.weight.sum() == pytest.approx(len(population))
    assert abs(sample.standing.mean() - 0.5) < 5 * (12 * len(sample)) ** -0.5
    assert sample.plant.nunique() > 0.9 * population.plant.nunique()

    assert_same_rows(
        draw_audit_sample(nets_df.repartition(5)), draw_audit_sample(nets_df)
    )
    assert set(collect_rows(draw_audit_sample(nets_df, seed=1))) != set(
        collect_rows(draw_audit_sample(nets_df))
    )


def test_similar_plants_match_exact_nearest_neighbours_for_small_fleet(
    spark, data_dir, profiles
):
    expected = []
    for plant, profile in profiles.iterrows():
        candidates = profiles.drop(plant)
        nearest = sorted(
            zip(np.linalg.norm(candidates - profile, axis=1), candidates.index)
        )[:5]
        expected += [
            (plant, rank, neighbour, float(distance))
            for rank, (distance, neighbour) in enumerate(nearest, 1)
        ]
    assert_same_rows(estimates.similar_dispatch_plants(spark, data_dir), expected)


def test_cluster_distances_and_peak_hours_are_exact(
    spark, data_dir, medium_dir, profiles
):
    result = (
        table(estimates.cluster_dispatch_profiles(spark, data_dir))
        .set_index("plant")
        .sort_index()
    )
    centroids = profiles.groupby(result.cluster_id).transform("mean")
    assert set(result.cluster_id) == set(range(5))
    assert np.allclose(result.distance, np.linalg.norm(profiles - centroids, axis=1))
    assert (result.peak_hour == profiles.idxmax(axis=1)).all()
    if data_dir == medium_dir:
        assert (result.distance**2).sum() <= 0.15 * (
            (profiles - profiles.mean()) ** 2
        ).sum().sum()


def test_plants_with_identical_profiles_are_neighbours_in_same_cluster(spark):
    commitments_df = readings(
        spark, [("A", None, "2024-07-01", 1), ("B", None, "2024-07-02", 500)]
    )
    assert_same_rows(
        similar_dispatch_plants(commitments_df),
        [("A", 1, "B", 0.0), ("B", 1, "A", 0.0)],
    )
    clusters_df = cluster_dispatch_profiles(commitments_df).select(
        "cluster_id", "distance"
    )
    assert collect_rows(clusters_df) == [(0, 0.0)] * 2
    assert collect_rows(similar_dispatch_plants(commitments_df.limit(1))) == []


def test_clustering_skips_plant_whose_total_overflows(spark):
    rows = [("A", None, "2024-07-01", 1), *[("B", None, "2024-07-01", 1e308)] * 2]
    assert collect_rows(
        cluster_dispatch_profiles(readings(spark, rows)).select("plant")
    ) == [("A",)]


def test_forecast_outperforms_previous_day_baseline(spark, medium_dir):
    forecasts = table(estimates.forecast_commitments(spark, medium_dir))
    daily_totals = (
        table(LandingZone(spark, medium_dir).commitments)
        .groupby(["plant", "trade_date"])
        .kwh.sum()
    )
    expected = [
        (plant, day, kwh, daily_totals[plant, day - timedelta(1)])
        for (plant, day), kwh in daily_totals.items()
        if day >= july(1) and (plant, day - timedelta(1)) in daily_totals
    ]
    assert_same_rows(forecasts.drop(columns="predicted_kwh").values, expected)
    forecasts = forecasts[forecasts.actual_kwh > 0]
    errors = (
        forecasts[["predicted_kwh", "previous_kwh"]]
        .div(forecasts.actual_kwh, axis=0)
        .sub(1)
        .abs()
        .median()
    )
    assert errors.predicted_kwh <= 0.6 * errors.previous_kwh


def test_deficit_probabilities_outperform_base_rate(spark, medium_dir):
    predictions = table(estimates.predict_deficit_days(spark, medium_dir))
    nets_pdf = table(LandingZone(spark, medium_dir).nets)
    base_rate = (nets_pdf[nets_pdf.trade_date < july(1)].net_kwh < 0).mean()
    assert len(predictions) == (nets_pdf.trade_date >= july(1)).sum()
    assert np.mean(
        (predictions.probability - predictions.is_deficit) ** 2
    ) <= 0.8 * np.mean((base_rate - predictions.is_deficit) ** 2)


def test_predictions_do_not_leak_same_day_or_future_data(small):
    def predict(commitments_df):
        forecasts_df = forecast_commitments(commitments_df).select(
            "plant", "trade_date", "predicted_kwh"
        )
        probabilities_df = predict_deficit_days(
            daily_nets(small.capacity, commitments_df)
        ).drop("is_deficit")
        return forecasts_df.union(probabilities_df).where(col("trade_date") <= july(4))

    corrupted_df = corrupt_column(
        small.commitments, "kwh", col("trade_date") >= july(4)
    )
    assert_same_rows(predict(corrupted_df), predict(small.commitments))


def test_stored_model_predictions_match_backtests(small, tmp_path):
    ForecastStore(small.capacity, small.commitments, str(tmp_path)).train(
        before=july(1)
    )
    historical_feeds = (
        feed.where(col("trade_date") < july(4)) for feed in small.feeds[:2]
    )
    predictions = table(
        ForecastStore(*historical_feeds, str(tmp_path)).predict(july(4))
    )

    backtests = table(forecast_commitments(small.commitments)).merge(
        table(predict_deficit_days(small.nets))
    )
    joined = predictions.merge(
        backtests, on=["plant", "trade_date"], suffixes=("", "_in_backtest")
    )
    assert len(joined) == (backtests.trade_date == july(4)).sum() > 0
    assert np.allclose(joined.predicted_kwh, joined.predicted_kwh_in_backtest)
    assert np.allclose(joined.deficit_probability, joined.probability)


def test_settled_price_estimate_outperforms_first_price_without_leakage(small):
    result_df = estimate_settled_amounts(small.nets, small.prices)
    result_pdf = table(result_df)
    assert np.allclose(
        result_pdf.estimated_mmcop,
        result_pdf.net_kwh * result_pdf.estimated_price / 1e6,
    )
    daily_prices = result_pdf.drop_duplicates("trade_date").dropna()
    errors = (
        daily_prices[["estimated_price", "first_price"]]
        .sub(daily_prices.settled_price, axis=0)
        .abs()
        .median()
    )
    assert errors.estimated_price <= 0.5 * errors.first_price

    is_after_cutoff = col("received_at") >= time_literal(date(2024, 5, 1))
    corrupted_df = corrupt_column(
        small.prices, "price", is_after_cutoff & (col("price_version") != "TX1")
    )
    corrupted_result_df = estimate_settled_amounts(small.nets, corrupted_df)
    assert_same_rows(
        corrupted_result_df.drop("settled_price"), result_df.drop("settled_price")
    )


def test_imputation_recovers_held_out_readings_without_leakage(spark, medium_dir):
    capacity_df = LandingZone(spark, medium_dir).capacity
    result_df = impute_missing_capacity(capacity_df)
    held_out_pdf = table(result_df).query("held_out and actual_kwh > 0")
    assert len(held_out_pdf) > 500
    assert (
        np.mean(np.abs(held_out_pdf.estimated_kwh / held_out_pdf.actual_kwh - 1) <= 0.1)
        >= 0.9
    )

    is_held_out = (weekday("trade_date") == 2) & col("time_text").endswith("12:00:00")
    corrupted_result_df = impute_missing_capacity(
        corrupt_column(capacity_df, "kwh", is_held_out)
    )
    assert_same_rows(
        corrupted_result_df.drop("actual_kwh"), result_df.drop("actual_kwh")
    )


def test_imputation_covers_every_missing_and_held_out_slot(spark, odd_dir):
    capacity_pdf = table(LandingZone(spark, odd_dir).capacity).dropna(
        subset=["plant", "ts"]
    )
    slots = (
        capacity_pdf.groupby(["plant", "unit", "ts"], dropna=False)
        .kwh.mean()
        .reset_index()
    )
    needs_imputation = slots.kwh.isna() | (
        slots.ts.dt.strftime("%w %H:%M:%S") == "3 12:00:00"
    )
    assert (
        estimates.impute_missing_capacity(spark, odd_dir).count()
        == needs_imputation.sum()
    )


@pytest.mark.parametrize(
    ("query", "column", "lowest", "highest"),
    [
        (estimates.forecast_commitments, "predicted_kwh", 0, 1e12),
        (estimates.predict_deficit_days, "probability", 0, 1),
        (estimates.next_day_outlook, "deficit_probability", 0, 1),
        (estimates.estimate_settled_amounts, "estimated_price", -1e6, 1e6),
        (estimates.impute_missing_capacity, "estimated_kwh", 0, 1e12),
        (estimates.score_unusual_plant_days, "review_rank", 1, 20),
    ],
)
def test_edge_case_rows_get_values_within_bounds(
    spark, odd_dir, query, column, lowest, highest
):
    values = table(query(spark, odd_dir))[column]
    assert len(values) and values.between(lowest, highest).all()


def test_injected_anomalies_rank_first_with_no_false_positives(spark):
    rng = np.random.default_rng(0)

    def make_feed(base_kwh, anomalies):
        rows = [
            (
                plant,
                None,
                f"{july(day)} {hour:02}:00:00",
                base_kwh * multiplier * rng.normal(1, 0.02),
            )
            for plant in "ABC"
            for day in range(1, 21)
            for hour, multiplier in zip((6, 18), anomalies.get((plant, day), (1, 3)))
        ]
        return readings(spark, rows)

    scores_df = score_plant_day_anomalies(
        make_feed(100, {("B", 5): (0, 0)}), make_feed(80, {("C", 9): (3, 1)})
    )
    flagged = table(scores_df).query("needs_review").set_index("plant").sort_index()
    assert flagged.trade_date.to_dict() == {"B": july(5), "C": july(9)}
    assert list(flagged.review_rank) == [1, 1]
    assert flagged.main_signal["B"] in ("capacity", "net")
    assert flagged.main_signal["C"] == "shape"


def test_decimal_point_errors_are_flagged_with_low_overall_flag_rate(spark, medium_dir):
    scores_pdf = table(estimates.score_unusual_plant_days(spark, medium_dir))
    is_flagged = scores_pdf.set_index(["plant", "trade_date"]).needs_review
    spikes = plain.fetch_sql_rows("reading_spikes", medium_dir)
    spike_days = list({(plant, ts.date()) for _, plant, _, ts, *_ in spikes})
    assert len(spike_days) > 20
    assert is_flagged[spike_days].mean() >= 0.9
    assert is_flagged.mean() <= 0.2
