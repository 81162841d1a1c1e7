"""Test the trading queries against hand-computed results on a small market dataset.

Net positions are in GWh, so each amount is net position times price. July 3 has no settled price::

            June 30   July 1   July 2   July 3   July 5
    price      10       20       15        -       -5
    A           4       -2       -2       -1        3
    B           -        3        0        -       -6
    C           -       -2        -        -        -

Trader 1's portfolio contains A (duplicated) and B, trader 2's contains B, and trader 3's
contains no valid plant codes.
"""

from datetime import date

import pytest

from gridposition.plans import trading
from tests.support.builders import july, write_landing
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.side_by_side import run_selected_queries

KWH_PER_GWH = 1e6
JUNE = date(2024, 6, 1)
JUNE_30 = date(2024, 6, 30)
JULY = july(1)
NET_POSITIONS_GWH = {
    "A": {JUNE_30: 4, july(1): -2, july(2): -2, july(3): -1, july(5): 3},
    "B": {july(1): 3, july(2): 0, july(5): -6},
    "C": {july(1): -2},
}


def make_quote(day, price, version="TXR", hour_received=0):
    return f"{day}", "PPBOGReal", version, price, july(20, hour_received)


def write_market_landing(base_dir, net_positions, quotes, portfolios=()):
    """Write landing tables with 10 GWh of capacity per plant-day and commitments that yield `net_positions`."""
    plant_days = [
        (plant, f"{day}", net)
        for plant, net_by_day in net_positions.items()
        for day, net in net_by_day.items()
    ]
    return write_landing(
        base_dir,
        capacity_readings=[
            (plant, None, day, 10 * KWH_PER_GWH, july(1, 0))
            for plant, day, _ in plant_days
        ],
        commitments=[
            (plant, None, day, (10 - net) * KWH_PER_GWH, july(1, 0))
            for plant, day, net in plant_days
        ],
        spot_prices=quotes,
        portfolios=portfolios,
    )


QUOTES = [
    make_quote(JUNE_30, 10),
    # Covers a price correction, a tie on the received timestamp, and a later quote with a null price.
    make_quote(july(1), 99),
    make_quote(july(1), 19, hour_received=1),
    make_quote(july(1), 20, hour_received=1),
    make_quote(july(1), None, hour_received=2),
    *(
        make_quote(july(1), price, version)
        for version, price in [("TX1", 17), ("TX2", 18), ("TXF", 23)]
    ),
    *[make_quote(july(2), 15)] * 2,
    make_quote(july(3, 1), 77),
    make_quote(july(3), 30, "TX1"),
    make_quote(july(3), 31, "TX2"),
    make_quote(july(5), -5),
]
PORTFOLIOS = [(1, "A"), (1, "A"), (1, "B"), (2, "B"), (3, "a"), (3, None)]

EXPECTED = {
    "trader_daily_netting": [
        (1, JUNE_30, 1, 4e6, 0.0, 0.0, 4e6, 40.0, "Vender"),
        (1, july(1), 2, 3e6, 2e6, 2e6, 1e6, 20.0, "Vender"),
        (1, july(2), 2, 0.0, 2e6, 0.0, -2e6, -30.0, "Compra"),
        (1, july(3), 1, 0.0, 1e6, 0.0, -1e6, None, None),
        (1, july(5), 2, 3e6, 6e6, 3e6, -3e6, 15.0, "Vender"),
        (2, july(1), 1, 3e6, 0.0, 0.0, 3e6, 60.0, "Vender"),
        (2, july(2), 1, 0.0, 0.0, 0.0, 0.0, 0.0, "Vender"),
        (2, july(5), 1, 0.0, 6e6, 0.0, -6e6, 30.0, "Vender"),
    ],
    "monthly_settlement": [
        (1, "plant", JUNE, "A", 1, 0, 4e6, 0.0, 40.0, 0.0),
        (1, "plant", JULY, "A", 4, 1, 3e6, 5e6, 0.0, 85.0),
        (1, "plant", JULY, "B", 3, 0, 3e6, 6e6, 90.0, 0.0),
        (1, "month", JUNE, None, 1, 0, 4e6, 0.0, 40.0, 0.0),
        (1, "month", JULY, None, 7, 1, 6e6, 11e6, 90.0, 85.0),
        (1, "trader", None, None, 8, 1, 10e6, 11e6, 130.0, 85.0),
        (2, "plant", JULY, "B", 3, 0, 3e6, 6e6, 90.0, 0.0),
        (2, "month", JULY, None, 3, 0, 3e6, 6e6, 90.0, 0.0),
        (2, "trader", None, None, 3, 0, 3e6, 6e6, 90.0, 0.0),
    ],
    # The only day-over-day price changes are +10 on July 1 and -5 on July 2.
    "trader_value_at_risk": [
        (1, JUNE_30, 4e6, 0, None, None),
        (1, july(1), 1e6, 0, None, None),
        (1, july(2), -2e6, 1, 20.0, 20.0),
        (1, july(3), -1e6, 2, 10.0, 10.0),
        (1, july(5), -3e6, 2, 30.0, 30.0),
        (2, july(1), 3e6, 0, None, None),
        (2, july(2), 0.0, 1, 0.0, 0.0),
        (2, july(5), -6e6, 2, 60.0, 60.0),
    ],
    "trader_cash_drawdown": [(1, 4, 45.0, 0.0, 30.0), (2, 3, 90.0, 0.0, 0.0)],
    "value_at_best_version": [
        ("A", JUNE_30, 4e6, "TXR", 10.0, 40.0, "Vender"),
        ("A", july(1), -2e6, "TXR", 20.0, -40.0, "Compra"),
        ("A", july(2), -2e6, "TXR", 15.0, -30.0, "Compra"),
        ("A", july(3), -1e6, "TX2", 31.0, -31.0, "Compra"),
        ("A", july(5), 3e6, "TXR", -5.0, -15.0, "Compra"),
        ("B", july(1), 3e6, "TXR", 20.0, 60.0, "Vender"),
        ("B", july(2), 0.0, "TXR", 15.0, 0.0, "Vender"),
        ("B", july(5), -6e6, "TXR", -5.0, 30.0, "Vender"),
        ("C", july(1), -2e6, "TXR", 20.0, -40.0, "Compra"),
    ],
    "price_version_revaluation": [
        ("A", JULY, 1, -34.0, -36.0, -40.0, -46.0, -6.0),
        ("B", JULY, 1, 51.0, 54.0, 60.0, 69.0, 9.0),
        ("C", JULY, 1, -34.0, -36.0, -40.0, -46.0, -6.0),
    ],
    "amount_change_attribution": [
        ("A", july(1), -40.0, 40.0, -60.0, -20.0),
        ("A", july(2), -30.0, -40.0, 0.0, 10.0),
        ("B", july(2), 0.0, 60.0, -60.0, 0.0),
    ],
    "top_daily_trades": [
        (JUNE_30, "Vender", 1, "A", 4e6, 40.0, 1.0),
        (july(1), "Compra", 1, "A", -2e6, -40.0, 0.5),
        (july(1), "Compra", 2, "C", -2e6, -40.0, 0.5),
        (july(1), "Vender", 1, "B", 3e6, 60.0, 1.0),
        (july(2), "Compra", 1, "A", -2e6, -30.0, 1.0),
        (july(5), "Compra", 1, "A", 3e6, -15.0, 1.0),
        (july(5), "Vender", 1, "B", -6e6, 30.0, 1.0),
    ],
    "deficit_streaks": [
        ("A", july(1), july(3), 3, 5e6, 70.0, 1, july(1)),
        ("B", july(5), july(5), 1, 6e6, -30.0, 0, july(5)),
        ("C", july(1), july(1), 1, 2e6, 40.0, 0, july(1)),
    ],
    # Storage capacity is 2.5 GWh per plant.
    "surplus_carryover": [
        ("A", JUNE_30, 4e6, 2.5e6, 0.0, 1.5e6),
        ("A", july(1), -2e6, 0.5e6, 0.0, 0.0),
        ("A", july(2), -2e6, 0.0, 1.5e6, 0.0),
        ("A", july(3), -1e6, 0.0, 1e6, 0.0),
        ("A", july(5), 3e6, 2.5e6, 0.0, 0.5e6),
        ("B", july(1), 3e6, 2.5e6, 0.0, 0.5e6),
        ("B", july(2), 0.0, 2.5e6, 0.0, 0.0),
        ("B", july(5), -6e6, 0.0, 3.5e6, 0.0),
        ("C", july(1), -2e6, 0.0, 2e6, 0.0),
    ],
    "linked_trader_groups": [(1, 1, 2, 2, 81e6), (2, 1, 2, 2, 81e6), (3, 3, 1, 1, 0.0)],
    "market_daily_summary": [
        (JUNE_30, 1, 0, 0, 4e6, 0.0, 4e6, 1.0),
        (july(1), 1, 2, 0, 3e6, 4e6, -2e6, 1.0),
        (july(2), 0, 1, 1, 0.0, 2e6, -1e6, None),
        (july(3), 0, 1, 0, 0.0, 1e6, -1e6, None),
        (july(5), 1, 1, 0, 3e6, 6e6, -1.5e6, 1.0),
    ],
    "plant_utilisation": [
        ("A", JUNE, 1, 0, 10e6, 6e6, 0.6, 1),
        ("A", JULY, 4, 3, 40e6, 42e6, 1.05, 3),
        ("B", JULY, 3, 1, 30e6, 33e6, 1.1, 2),
        ("C", JULY, 1, 1, 10e6, 12e6, 1.2, 1),
    ],
    # Intermediate (level, trend) states before the final update: (4, 0), (2.2, -0.18),
    # (0.814, -0.3006), (0.05938, -0.346002) for A, and (3, 0), (2.1, -0.09) for B.
    "smoothed_net_trend": [
        ("A", 5, july(5), 699_364.6, -247_403.34),
        ("B", 3, july(5), -393_000.0, -330_300.0),
        ("C", 1, july(1), -2e6, 0.0),
    ],
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    data_dir = write_market_landing(
        tmp_path_factory.mktemp("market"), NET_POSITIONS_GWH, QUOTES, PORTFOLIOS
    )
    return run_selected_queries(request, test_on_the_small_market, spark, data_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_on_the_small_market(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name])


def test_value_at_risk_is_95th_percentile_loss(spark, tmp_path):
    # Daily price changes are 1, 2, ..., 20; the 2023 spike is outside the one-year lookback window.
    quotes = [make_quote(july(day + 1), day * (day + 1) / 2) for day in range(21)]
    quotes += [make_quote(date(2023, 7, 1), 0), make_quote(date(2023, 7, 2), 999)]
    net_positions = {"A": {july(22): -1}, "B": {july(22): 2}}
    portfolios = [(1, "A"), (2, "B")]
    assert_same_rows(
        trading.trader_value_at_risk(
            spark, write_market_landing(tmp_path, net_positions, quotes, portfolios)
        ),
        [(1, july(22), -1e6, 20, 19.0, 19.5), (2, july(22), 2e6, 20, -4.0, -3.0)],
    )


def test_initial_loss_counts_as_drawdown_from_zero(spark, tmp_path):
    data_dir = write_market_landing(
        tmp_path, {"A": {july(1): -2, july(2): 1}}, QUOTES, PORTFOLIOS
    )
    assert collect_rows(trading.trader_cash_drawdown(spark, data_dir)) == [
        (1, 2, -25, -40, 40)
    ]


def test_top_trades_keeps_ten_rows_but_computes_shares_over_all_trades(spark, tmp_path):
    data_dir = write_market_landing(
        tmp_path, {plant: {july(1): 1} for plant in "KJIHGFEDCBA"}, QUOTES
    )
    top_trades_df = trading.top_daily_trades(spark, data_dir).select(
        "place", "plant", "amount_share"
    )
    assert_same_rows(
        top_trades_df,
        [(rank, plant, 1 / 11) for rank, plant in enumerate("ABCDEFGHIJ", 1)],
    )


def test_rolling_windows_use_calendar_days(spark, tmp_path):
    net_positions = {"A": {JUNE_30: 1, july(6): 2, july(7): 4, july(28): 8}}
    assert_same_rows(
        trading.rolling_position(
            spark, write_market_landing(tmp_path, net_positions, [])
        ),
        [
            ("A", JUNE_30, 1e6, 1e6, 1, 1e6, 1, 1e6),
            ("A", july(6), 2e6, 3e6, 2, 3e6, 2, 2e6),
            ("A", july(7), 4e6, 6e6, 2, 7e6, 3, 6e6),
            ("A", july(28), 8e6, 8e6, 1, 14e6, 3, 14e6),
        ],
    )


def test_outage_ends_on_nonzero_capacity_or_all_null_day(spark, tmp_path):
    readings = [(1, 0), (2, 0), (2, None), (3, None), (4, 0), (5, 0), (5, 1)]
    outage_rows = [("A", "2", f"{july(day)}", kwh) for day, kwh in readings]
    data_dir = write_landing(
        tmp_path,
        capacity_readings=[
            (*row, july(1, 0)) for row in [*outage_rows, ("A", None, f"{july(2)}", 0)]
        ],
        commitments=[
            ("A", unit, f"{july(2)}", 7, july(1, 0)) for unit in ("2", "2", None)
        ],
    )
    assert_same_rows(
        trading.capacity_outages(spark, data_dir),
        [
            ("A", "2", july(1), july(2), 2, 14.0),
            ("A", "2", july(4), july(4), 1, 0.0),
            ("A", None, july(2), july(2), 1, 7.0),
        ],
    )


@pytest.fixture
def fortnight(tmp_path):
    """Write 14 days of data with price 2n on day n and net positions UP = n, DOWN = -n and FLAT = 1.

    NEW matches UP but is missing the first day.
    """
    days = range(1, 15)
    net_positions = {
        "UP": {july(n): n for n in days},
        "DOWN": {july(n): -n for n in days},
        "FLAT": {july(n): 1 for n in days},
        "NEW": {july(n): n for n in days[1:]},
    }
    portfolios = [
        (1, "UP"),
        (1, "DOWN"),
        (2, "UP"),
        (2, "FLAT"),
        (3, "UP"),
        (3, "NEW"),
        (4, "UP"),
    ]
    return write_market_landing(
        tmp_path, net_positions, [make_quote(july(n), 2 * n) for n in days], portfolios
    )


def test_price_sensitivity_requires_14_days(spark, fortnight):
    assert_same_rows(
        trading.plant_price_sensitivity(spark, fortnight),
        [
            ("UP", 14, 7.5e6, 5e5, 1.0),
            ("DOWN", 14, -7.5e6, -5e5, -1.0),
            ("FLAT", 14, 1e6, 0.0, None),
        ],
    )


def test_portfolio_offsets_require_14_days_of_overlap_with_other_plants(
    spark, fortnight
):
    assert_same_rows(
        trading.portfolio_offsets(spark, fortnight),
        [
            (1, "UP", 14, -1.0, 0, 14),
            (1, "DOWN", 14, -1.0, 0, 14),
            (2, "UP", 14, None, 0, 0),
            (2, "FLAT", 14, None, 0, 0),
        ],
    )
