"""Test the data quality checks against hand-computed results on dirty data. The access token is fake."""

import json
from math import nan

import pytest

from tests.support.builders import july, write_landing
from tests.support.compare import assert_same_rows
from tests.support.side_by_side import run_selected_queries

EARLY, LATE = july(8, 0), july(10, 0)
CAPACITY = [
    ("GVIO", None, "2024-07-09", 10, EARLY),
    ("GVIO", None, "2024-07-09", 10, EARLY),
    ("GVIO", None, "2024-07-12", nan, EARLY),
    ("GVIO", None, "2024-07-12", None, EARLY),
    ("GVIO", None, "2024-07-13", 4, EARLY),
    ("GVIO", None, "2024-07-14", 4, EARLY),
    ("GVIO", None, "2024-07-15", 4, EARLY),
    (" gvio\u00a0", None, "2024-07-09", 7, EARLY),
    ("CHVR", None, "2024-02-30", -1, EARLY),
    (None, None, "2024-07-09", 100, LATE),
]
COMMITMENTS = [
    ("GVIO", None, "2024-07-09", 8, EARLY),
    ("GVIO", None, "2024-07-09T00:00:00", 15, LATE),
    ("GVIO", None, "2024-07-10", 6, LATE),
    ("GVIO", None, "2024-07-12", 2, EARLY),
    ("GVIO", None, "2024-07-13", 4, july(13, 0)),
    ("GVIO", None, "2024-07-14", 5, EARLY),
    ("GVIO", None, "2024-07-15", 1, EARLY),
    ("new", None, None, 3, EARLY),
]
PRICES = [
    ("2024-07-09", 100),
    ("2024-07-09", 100),
    ("2024-07-12 01:00:00", 100),
    ("2024-07-13", nan),
    ("2024-07-14", 0),
    ("2024-07-14", -3),
    ("2024-07-15", 100),
]
LOGIN_BODY = json.dumps({"data": {"access_token": "made-up", "account_id": 1}})
ACCEPTED_RECEIPT_BODY = json.dumps(
    {"_status": "success", "_datetime": "2024-07-20 08:00:00"}
)
ATTEMPTS = [
    (2, 1, july(9), july(20, 0), LOGIN_BODY, ACCEPTED_RECEIPT_BODY),
    (1, 1, july(9), july(20, 1), LOGIN_BODY, ACCEPTED_RECEIPT_BODY),
    (3, 1, july(12), july(20, 2), LOGIN_BODY, ACCEPTED_RECEIPT_BODY[:-1]),
    (
        4,
        1,
        july(12),
        july(20, 3),
        LOGIN_BODY,
        '{"_status": "error", "_datetime": "hoy"}',
    ),
    (5, 2, july(9), july(20, 4), '{"data": {"account_id": 1}}', ACCEPTED_RECEIPT_BODY),
]
PADDED_PLANT_CODE = " gvio\u00a0"

EXPECTED = {
    "feed_quality_by_day": [
        ("capacity", july(8), 9, 0, 1, 2, 1, 0, 2),
        ("capacity", july(10), 1, 1, 0, 0, 0, 1, 0),
        ("commitments", july(8), 5, 0, 1, 0, 0, 0, 0),
        ("commitments", july(10), 2, 0, 0, 0, 0, 1, 0),
        ("commitments", july(13), 1, 0, 0, 0, 0, 0, 0),
    ],
    "unmatched_plant_days": [
        (PADDED_PLANT_CODE, july(9), "commitments", 1, 7.0),
        ("GVIO", july(10), "capacity", 1, 6.0),
    ],
    "plant_code_variants": [
        ("capacity", PADDED_PLANT_CODE, "GVIO", True, 1, 7.0, 1),
        ("commitments", "new", "NEW", False, 1, 3.0, 0),
    ],
    "capacity_gaps": [("GVIO", july(10), july(11), 2, 1, 6.0)],
    "price_coverage": [
        (july(9), 2, 2, 1, 0, "repeated", 4),
        (july(12), 1, 0, 0, 1, "absent", 1),
        (july(13), 1, 1, 0, 0, "no_value", 1),
        (july(14), 1, 2, 2, 0, "conflicting", 2),
        (july(15), 1, 1, 1, 0, "ok", 1),
    ],
    "misleading_labels": [
        *[(PADDED_PLANT_CODE, july(9), None, 100.0, "Vender", "no_commitment")] * 2,
        ("GVIO", july(12), -2.0, None, "Vender", "unpriced_deficit"),
        ("GVIO", july(13), 0.0, None, "Vender", "nothing_to_trade"),
        ("GVIO", july(14), -1.0, 0.0, "Vender", "zero_price_deficit"),
        ("GVIO", july(14), -1.0, -3.0, "Vender", "negative_price"),
    ],
    "energy_control_totals": [
        ("capacity", "no_plant", 1, 0, 100.0),
        ("capacity", "outside_portfolio", 1, 0, 7.0),
        ("capacity", "no_time", 1, 0, -1.0),
        ("capacity", "reported", 7, 2, 32.0),
        ("commitments", "outside_portfolio", 1, 0, 3.0),
        ("commitments", "no_capacity_day", 1, 0, 6.0),
        ("commitments", "reported", 6, 0, 35.0),
    ],
    "portfolio_coverage": [
        ("GVIO", 2, 5, july(15), "shared"),
        ("CHVR", 1, 0, None, "silent"),
        (PADDED_PLANT_CODE, 0, 1, july(9), "unassigned"),
    ],
    "latest_revision_position": [
        ("GVIO", july(9), 10.0, 15.0, -5.0, -3.0, 2),
        ("GVIO", july(12), 0.0, 2.0, -2.0, -2.0, 1),
        ("GVIO", july(13), 4.0, 4.0, 0.0, 0.0, 0),
        ("GVIO", july(14), 4.0, 5.0, -1.0, -1.0, 0),
        ("GVIO", july(15), 4.0, 1.0, 3.0, 3.0, 0),
        (PADDED_PLANT_CODE, july(9), 7.0, None, None, None, 0),
    ],
    "position_restatements": [
        ("GVIO", july(9), 12.0, -3.0, 1, True),
        ("GVIO", july(13), None, 0.0, 1, None),
    ],
    "delivery_receipts": [
        (2, 1, july(9), "accepted", "success", july(20, 8), False),
        (1, 1, july(9), "accepted", "success", july(20, 8), True),
        (3, 1, july(12), "unknown", None, None, False),
        (4, 1, july(12), "rejected", "error", None, False),
        (5, 2, july(9), "not_authorised", None, None, False),
    ],
    "missed_deliveries": [
        (1, july(12), 1, 2, july(20, 3)),
        (2, july(9), 1, 1, july(20, 4)),
        (2, july(12), 1, 0, None),
    ],
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    data_dir = write_landing(
        tmp_path_factory.mktemp("dirty"),
        capacity_readings=CAPACITY,
        commitments=COMMITMENTS,
        spot_prices=[(time, "PPBOGReal", "TXR", price, LATE) for time, price in PRICES],
        portfolios=[(1, "GVIO"), (1, "GVIO"), (1, "CHVR"), (2, "GVIO"), (3, None)],
        delivery_replies=ATTEMPTS,
    )
    return run_selected_queries(request, test_on_the_dirty_rows, spark, data_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_on_the_dirty_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name])
