"""Generate a landing directory made up mostly of edge cases.

All data, including the access tokens and malformed response bodies, is synthetic. Values are drawn
from small sets so that ties, duplicates and exact zeros are common.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support.builders import (
    make_response_body,
    make_response_row,
    write_landing,
    make_xlsx,
)

NAN = float("nan")
_PLANTS = [
    "GVIO",
    "ZPA2",
    "CHVR",
    "",
    "#1",
    'a "b", c',
    "two\nlines",
    "ñu",
    "\uff5a",
    "\U0001f3ed",
]
_DIRTY_PLANT_CODES = [None, "gvio", " GVIO\t", "\u00a0zpa2", "ZPA9 "]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "2024-02-30",
    "2024-7-1",
    "2024-07-01T24:00:00",
    "2024-07-01 05:00",
]
# The last two are a mistyped year and a day with a midnight DST gap in the test session time zone.
_DAYS = [
    *(date(2024, 6, 18) + timedelta(n) for n in range(22)),
    date(2042, 7, 1),
    date(2024, 9, 8),
]

_LOGIN_BODIES = [
    *['{"data": {"access_token": "made-up-token", "account_id": 7}}'] * 6,
    '{"data": {"access_token": "made-up-token", "account_id": null}}',
    '{"data": {"access_token": "made-up-token", "account_id": "a"}, "more',
    '{"data": "none"}',
    None,
]
_RECEIPT_BODIES = [
    *['{"_status": "success", "_datetime": "2024-09-08 00:30:00"}'] * 3,
    '{"_status": "Success", "_datetime": "soon"}',
    '{"_status": "success"} and more',
    '{"_datetime": "2024-07-09"}',
    "[]",
    None,
]
_MALFORMED_BODIES = [
    None,
    "",
    "<html>",
    "[{}]",
    "{} {}",
    "{'result': 1}",
    '{"result": {"records": [{}',
]
_EMPTY_BODIES = [
    "{}",
    '{"result": null}',
    '{"result": {"records": {}}}',
    '{"result": []}',
]


def write_edge_case_landing(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    return write_landing(
        folder,
        capacity_readings=_random_readings(rng, steady_kwh=50.0),
        commitments=_random_readings(rng, steady_kwh=20.0),
        spot_prices=_random_price_rows(rng),
        commitment_responses=_replies(rng, _random_commitment_record),
        price_responses=_replies(rng, _random_price_record),
        capacity_workbooks=_workbooks(rng),
        portfolios=_random_portfolios(rng),
        delivery_replies=_deliveries(rng),
    )


def _random_timestamp_string(dice: random.Random, day: date) -> str | None:
    if dice.random() < 0.05:
        return dice.choice(_INVALID_TIMESTAMPS)
    return f"{day}" + dice.choice(
        ["", "T00:00:00", " 06:00:00", "T06:30:00", " 12:00:00", "T23:59:59"]
    )


def _random_arrival_time(dice: random.Random, day: date) -> datetime:
    start = datetime(2024, day.month, day.day)
    return start + timedelta(hours=dice.choice([-9, -9, -9, 0, 0.5, 48, 24 * 40]))


def _random_kwh(dice: random.Random) -> float | None:
    return dice.choice(
        [None, NAN, 0.0, 0.0, -10.0, *[10.0, 10.25, 20.0, 30.0] * 3, 12_000_000.0]
    )


def _random_readings(dice: random.Random, steady_kwh: float) -> list[tuple]:
    rows = [
        ("FLAT", None, f"{day}", steady_kwh, _random_arrival_time(dice, day))
        for day in _DAYS
    ]
    for day in _DAYS:
        for plant in [
            *_PLANTS,
            "GVIO",
            "GVIO",
            "GVIO",
            dice.choice(_DIRTY_PLANT_CODES),
        ]:
            for _ in range(dice.choice([0, 1, 2, 2, 3, 3, 4, 6])):
                unit = dice.choice([None, "", "U1"])
                rows.append(
                    (
                        plant,
                        unit,
                        _random_timestamp_string(dice, day),
                        _random_kwh(dice),
                        _random_arrival_time(dice, day),
                    )
                )
    return rows + dice.sample(rows, 40)


def _random_price(dice: random.Random) -> float | None:
    return dice.choice([None, NAN, 0.0, -5.0, 250.125, 1.015, *range(300, 420, 10)])


def _random_price_rows(dice: random.Random) -> list[tuple]:
    return [
        (
            dice.choice(
                [f"{day}"] * 4 + [f"{day}T00:00:00", f"{day} 01:00:00", "sin dato"]
            ),
            dice.choice(["PPBOGReal"] * 12 + ["ppbogreal", None]),
            version,
            _random_price(dice),
            _random_arrival_time(dice, day),
        )
        for day in _DAYS[2:]
        for version in [
            "TX1",
            "TX2",
            "TXR",
            "TXR",
            "TXF",
            dice.choice([None, "", "TXR "]),
        ]
        for _ in range(dice.choice([0, 1, 2, 2, 3]))
    ]


def _random_json_value(dice: random.Random) -> object:
    return dice.choice(
        [10, 10.25, 1e22, "-20.5", "1e3", " 5", "", None, True, [1], {"kwh": 1}]
    )


def _random_commitment_record(dice: random.Random) -> dict:
    return {
        "CodigoPlanta": dice.choice([*_PLANTS, "GVIO", "GVIO", None]),
        dice.choice(["Unidad", "unidad"]): dice.choice([None, "U1"]),
        "FechaHora": _random_timestamp_string(dice, date(2024, 7, dice.randint(8, 11))),
        "Valor": dice.choice([10, 20.5, "30", None, "n/a", False]),
    }


def _random_price_record(dice: random.Random) -> dict:
    day = f"2024-07-{dice.randint(6, 11):02}"
    return {
        **dice.choice([{"Fecha": day}, {"fecha": day}, {"Fecha": None, "fecha": day}]),
        **dice.choice([{}] * 8 + [{"Fecha": "sin dato", "fecha": day}]),
        "CodigoVariable": "PPBOGReal",
        "Version": dice.choice(["TXR", "TX1", "TX2", "TXF", None]),
        "Valor": _random_json_value(dice),
    }


def _replies(dice: random.Random, make_record) -> list[tuple]:
    """Generate fetch log rows.

    Requests 0 to 7 overlap the report period and have a valid response; request 8 does neither.
    """

    def make_valid_body() -> str:
        non_object_records = dice.choice([[], [], [None], [5, "text", []]])
        return make_response_body(
            *(make_record(dice) for _ in range(12)),
            *non_object_records,
            make_record(dice),
        )

    duplicate_key_json = json.dumps(make_record(dice)).replace(
        "{", '{"Valor": "first", ', 1
    )
    attempts = [(8, 503, None), (8, 200, "<html>")]
    attempts.append((7, 200, f'{{"result": {{"records": [{duplicate_key_json}]}}}}'))
    attempts += [(6, 200, body) for body in _EMPTY_BODIES]
    attempts += [(dice.randrange(6), 200, body) for body in _MALFORMED_BODIES]
    attempts += [(n % 6, 200 if n < 10 else 206, make_valid_body()) for n in range(12)]
    dice.shuffle(attempts)
    return [
        make_response_row(
            response_id,
            request_id,
            body,
            status,
            (21, 22) if request_id == 8 else (8 + request_id % 2, 11),
            datetime(2024, 9, 8) + timedelta(minutes=dice.choice([-90, 0, 30, 500])),
        )
        for response_id, (request_id, status, body) in enumerate(attempts)
    ]


def _workbooks(dice: random.Random) -> list[tuple]:
    def random_row() -> tuple:
        day = dice.randint(8, 12)
        time = dice.choice(
            [
                45473 + day,
                45473.25 + day,
                _random_timestamp_string(dice, date(2024, 7, day)),
            ]
        )
        plant = dice.choice([*_PLANTS[:5], "GVIO", 17, None])
        return (
            plant,
            dice.choice([None, "U1"]),
            time,
            dice.choice([40, 10.25, "30.5", "n/a", None]),
        )

    contents = [make_xlsx([random_row() for _ in range(25)]) for _ in range(7)]
    contents += [contents[0], contents[0], contents[1][:200], make_xlsx([])]
    contents += [make_xlsx([], header_row=5), b"", None]
    return [
        (
            workbook_id,
            dice.choice(["a.xlsx", "A.xlsx", "año b.xlsx"]),
            datetime(2024, 7, dice.randint(1, 5)),
            content,
        )
        for workbook_id, content in enumerate(dice.sample(contents, len(contents)))
    ]


def _random_portfolios(dice: random.Random) -> list[tuple]:
    full_portfolio = [(1, plant) for plant in [*_PLANTS, "FLAT", "GVIO", None]]
    chained_portfolios = [
        (trader, f"link {trader + step}") for trader in range(20, 30) for step in (0, 1)
    ]
    small_portfolios = [
        (trader, dice.choice(_PLANTS + _DIRTY_PLANT_CODES))
        for trader in [*range(2, 8)] * 3
    ]
    return [
        *full_portfolio,
        *chained_portfolios,
        *small_portfolios,
        (8, None),
        (9, None),
    ]


def _deliveries(dice: random.Random) -> list[tuple]:
    return [
        (
            attempt,
            dice.choice([1, 1, 1, 2, 3, 4, 5, 6, 8, 99]),
            dice.choice(_DAYS[10:15]),
            datetime(2024, 7, dice.randint(10, 11)),
            dice.choice(_LOGIN_BODIES),
            dice.choice(_RECEIPT_BODIES),
        )
        for attempt in range(120)
    ]
