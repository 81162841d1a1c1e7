"""Small test cases with hand-computed results that document the semantics of each analysis."""

from datetime import date, datetime

from gridposition.analytics.feed_quality import find_misdated_readings
from gridposition.analytics.fleet import match_surplus_to_deficit
from gridposition.analytics.intraday import (
    compute_hourly_reserve_margin,
    compute_intraday_shortfall,
)
from gridposition.analytics.outages import compute_unit_reliability
from gridposition.analytics.restatements import compute_repaired_position
from gridposition.analytics.traders import (
    allocate_surplus_fairly,
    identify_pivotal_traders,
)
from gridposition.analytics.valuation import value_at_last_price
from gridposition.functions.quantities import total
from gridposition.plans import trading
from gridposition.sources.landing import LandingZone
from tests.support.builders import july, prices, readings, write_landing
from tests.support.compare import assert_same_rows, collect_rows

DAY = july(9)


def nets(spark, *rows):
    """Build net positions from ``(plant, day, capacity, commitment)`` rows."""
    schema = "plant string, trade_date date, capacity_kwh double, commitment_kwh double"
    balances = spark.createDataFrame(rows, schema)
    return balances.withColumn(
        "net_kwh", balances.capacity_kwh - balances.commitment_kwh
    )


def portfolios(spark, plants_by_trader):
    rows = [
        (trader, plant)
        for trader, plants in plants_by_trader.items()
        for plant in plants
    ]
    return spark.createDataFrame(rows, "trader_id long, plant string")


def test_solar_plant_has_night_shortfall_despite_daily_surplus(spark):
    capacity = readings(
        spark,
        [
            ("SUN", None, f"{DAY} 06:00:00", 1200),
            ("SUN", None, f"{DAY} 18:00:00", 0),
            ("DAM", None, f"{DAY}", 2400),
        ],
    )
    commitments = readings(
        spark,
        [("SUN", None, f"{DAY} 20:00:00", 30), ("DAM", None, f"{DAY} 20:30:00", 50)],
    )
    assert_same_rows(
        compute_intraday_shortfall(capacity, commitments),
        [("SUN", DAY, 1, 30.0, 20, 1170.0), ("DAM", DAY, 0, 0.0, None, 2350.0)],
    )
    hourly_margins = compute_hourly_reserve_margin(capacity, commitments).where(
        "hour IN (12, 20)"
    )
    assert_same_rows(
        hourly_margins,
        [
            (DAY, 12, 200.0, 0.0, 0.0, None, 0, 0.0),
            (DAY, 20, 100.0, 80.0, 0.0, 0.25, 1, 30.0),
        ],
    )


def test_reserve_margin_includes_idle_plants_and_plants_without_capacity(spark):
    capacity = readings(
        spark, [("BUSY", None, f"{DAY}", 240), ("IDLE", None, f"{DAY}", 2400)]
    )
    commitments = readings(
        spark, [("BUSY", None, f"{DAY}", 15), ("MUTE", None, f"{DAY}", 40)]
    )
    assert_same_rows(
        compute_hourly_reserve_margin(capacity, commitments).where("hour = 0"),
        [(DAY, 0, 110.0, 55.0, 40.0, 1.0, 1, 5.0)],
    )


def test_hourly_reserve_margin_reconciles_with_daily_feed_totals(spark, small_dir):
    landing = LandingZone(spark, small_dir)
    hourly, daily = (
        df.groupBy("trade_date").agg(total("capacity_kwh"), total("commitment_kwh"))
        for df in (
            compute_hourly_reserve_margin(landing.capacity, landing.commitments),
            landing.balances,
        )
    )
    assert_same_rows(hourly, daily)


def test_trader_is_not_pivotal_when_idle_capacity_covers_commitments(spark, tmp_path):
    def make_feed_rows(**kwh_by_plant):
        return [
            (plant, None, f"{DAY}", kwh, july(1, 0))
            for plant, kwh in kwh_by_plant.items()
        ]

    data_dir = write_landing(
        tmp_path,
        capacity_readings=make_feed_rows(OWN=100, IDLE=900),
        commitments=make_feed_rows(OWN=50, MUTE=400),
        portfolios=[(1, "OWN"), (2, "MUTE")],
    )
    assert_same_rows(
        trading.pivotal_traders(spark, data_dir),
        [(1, DAY, 100.0, 0.1, 2.0, False), (2, DAY, 0.0, 0.0, 1000 / 450, False)],
    )


def test_trader_is_pivotal_when_others_cannot_cover_commitments(spark):
    positions = nets(
        spark, ("A", DAY, 60.0, 10.0), ("B", DAY, 30.0, 30.0), ("C", DAY, 10.0, 10.0)
    )
    assert_same_rows(
        identify_pivotal_traders(positions, portfolios(spark, {1: "AA", 2: "B"})),
        [(1, DAY, 60.0, 0.6, 0.8, True), (2, DAY, 30.0, 0.3, 1.4, False)],
    )


def test_fair_allocation_redistributes_unused_share_to_larger_deficits(spark):
    deficit_rows = [
        (plant, DAY, 0.0, kwh) for plant, kwh in zip("BCD", (10.0, 50.0, 80.0))
    ]
    positions = nets(spark, ("A", DAY, 90.0, 0.0), *deficit_rows)
    allocations = allocate_surplus_fairly(positions, portfolios(spark, {1: "ABCD"}))
    assert dict(collect_rows(allocations.select("plant", "covered_kwh"))) == {
        "B": 10,
        "C": 40,
        "D": 40,
    }


def test_matches_largest_deficit_first_until_surplus_is_exhausted(spark):
    sellers = [("A", DAY, 50.0, 0.0), ("B", DAY, 20.0, 0.0)]
    buyers = [("X", DAY, 0.0, 60.0), ("Y", DAY, 0.0, 30.0), ("Z", DAY, 0.0, 30.0)]
    assert_same_rows(
        match_surplus_to_deficit(nets(spark, *sellers, *buyers)).drop("trade_date"),
        [("A", "X", 50.0), ("B", "X", 10.0), ("B", "Y", 10.0)],
    )


def test_prices_are_forward_filled_but_not_backfilled(spark):
    positions = nets(spark, *(("A", july(day), 1.0, 0.0) for day in (1, 4, 5, 30)))
    spot_prices = prices(
        spark, [(f"{july(day)}", "PPBOGReal", "TXR", day) for day in (2, 5)]
    )
    result = (
        value_at_last_price(positions, spot_prices)
        .orderBy("trade_date")
        .select("price", "price_age_days")
    )
    assert collect_rows(result) == [(None, None), (2, 2), (5, 0), (5, 25)]


def test_day_with_null_capacity_splits_outage(spark):
    kwh_by_day = {1: 5, 2: 0, 3: 0, 4: None, 5: 0, 6: 5}
    capacity = readings(
        spark, [("A", None, f"{july(day)}", kwh) for day, kwh in kwh_by_day.items()]
    )
    assert_same_rows(compute_unit_reliability(capacity), [("A", None, 5, 3, 2, 2, 0.4)])


def test_detects_mistyped_year_across_year_boundary_and_ignores_late_rows(spark):
    received_at = datetime(2023, 12, 31, 18)
    times = ["2042-01-01", "2024-01-01", "2023-10-15"]
    capacity = readings(spark, [("A", None, time, 5, received_at) for time in times])
    assert collect_rows(find_misdated_readings(capacity, capacity.limit(0))) == [
        ("capacity", "A", date(2042, 1, 1), date(2024, 1, 1), 1, 5)
    ]


def test_data_repairs_flip_position_from_purchase_to_sale(spark):
    valid_row = ("B", None, "2024-07-09", 1)
    capacity = [
        ("A", "1", "2024-07-09", 10),
        (" a", "2", "2024-07-09", 10),
        ("A", "3", "2014-07-09", 10),
    ]
    commitments = [("A", None, "2024-07-09", 25)] * 2
    feeds = (readings(spark, [*rows, valid_row]) for rows in (capacity, commitments))
    assert collect_rows(compute_repaired_position(*feeds)) == [("A", DAY, -40, 5, True)]
