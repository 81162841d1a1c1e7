"""Pure-Python reference workbook parser and report, for queries that SQL cannot express."""

import io
import math
import re
import zipfile
from collections import defaultdict
from collections.abc import Iterable
from datetime import date, datetime, time, timedelta
from functools import cache
from xml.dom import minidom

import pyarrow.parquet as pq

from gridposition.plans.catalog import load_duckdb_sql
from tests.support.compare import collect_rows, run_duckdb

PlantDayTotals = dict[tuple[str, date], float]


def fetch_sql_rows(query_name: str, data_dir: str) -> list[tuple]:
    return collect_rows(run_duckdb(load_duckdb_sql(query_name), data_dir))


def read_time(text: object) -> datetime | None:
    pattern = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d)?"
    if not isinstance(text, str) or not re.fullmatch(pattern, text, re.ASCII):
        return None
    try:
        return datetime.fromisoformat(text)
    except ValueError:
        return None


def read_workbook(content: bytes | None) -> list[tuple] | None:
    """Return ``(sheet_row, plant, unit, ts, kwh)`` rows, or None if the workbook is unreadable."""
    if not zipfile.is_zipfile(io.BytesIO(content or b"")):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        if part not in archive.namelist():
            return []
        return minidom.parseString(archive.read(part)).getElementsByTagName(tag)

    def get_text(node: minidom.Element, tag: str) -> str:
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    first_sheet_path = targets[
        find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    ]
    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    uses_1904 = b'date1904="1"' in archive.read("xl/workbook.xml")
    epoch = datetime(1904, 1, 1) if uses_1904 else datetime(1899, 12, 30)

    grid = defaultdict(dict)
    for cell in find_elements("xl/" + first_sheet_path.removeprefix("/xl/"), "c"):
        column, row = re.fullmatch(r"(\D+)(\d+)", cell.getAttribute("r")).groups()
        cell_type = cell.getAttribute("t")
        raw_value = get_text(cell, "v")
        if cell_type == "s":
            grid[int(row)][column] = shared_strings[int(raw_value)]
        elif cell_type == "inlineStr":
            grid[int(row)][column] = get_text(cell, "t")
        elif cell_type == "" and raw_value:
            grid[int(row)][column] = float(raw_value)

    columns = {header: column for column, header in grid[6].items()}
    if not {"CODIGO", "FECHA", "CAPACIDAD (Kwh)"} <= set(columns):
        return None
    rows = []
    for row_number, cells in grid.items():
        headers = ("CODIGO", "UNIDAD", "FECHA", "CAPACIDAD (Kwh)")
        *codes, raw_ts, kwh = (cells.get(columns.get(header)) for header in headers)
        ts = read_time(raw_ts)
        if isinstance(raw_ts, float):
            ts = epoch + timedelta(milliseconds=round(raw_ts * 86_400_000))
        if isinstance(kwh, str):
            kwh = float(kwh) if re.fullmatch(r"-?\d+(\.\d+)?", kwh) else None
        values = (*(code if isinstance(code, str) else None for code in codes), ts, kwh)
        if row_number > 6 and values != (None,) * 4:
            rows.append((row_number, *values))
    return rows


@cache
def workbooks(data_dir: str) -> list[dict]:
    """Load workbooks in arrival order, each with its parsed ``rows`` (None if unreadable)."""
    records = pq.read_table(f"{data_dir}/capacity_workbooks.parquet").to_pylist()
    records.sort(
        key=lambda workbook: (workbook["received_at"], workbook["workbook_id"])
    )
    return [
        {**workbook, "rows": read_workbook(workbook["content"])} for workbook in records
    ]


def load_readable_workbooks(data_dir: str) -> list[dict]:
    return [
        workbook for workbook in workbooks(data_dir) if workbook["rows"] is not None
    ]


def load_latest_workbooks(data_dir: str) -> list[dict]:
    return list(
        {
            workbook["file_name"]: workbook
            for workbook in load_readable_workbooks(data_dir)
        }.values()
    )


def sum_by_plant_day(rows: Iterable[tuple]) -> PlantDayTotals:
    """Sum kWh by plant and day. Each row must end in ``plant, unit, ts, kwh``."""
    totals = defaultdict(float)
    for *_, plant, _unit, ts, kwh in rows:
        if plant is not None and ts is not None:
            totals[plant, ts.date()] += 0 if kwh is None or math.isnan(kwh) else kwh
    return dict(totals)


def load_deliveries(
    data_dir: str,
) -> tuple[PlantDayTotals, PlantDayTotals, list[tuple]]:
    """Load daily capacity, daily commitments and spot ``(ts, price)`` pairs from the raw inputs."""
    capacity = sum_by_plant_day(
        row for workbook in load_latest_workbooks(data_dir) for row in workbook["rows"]
    )
    spot_prices = [
        (ts, price)
        for _, _, ts, *series, price in fetch_sql_rows("ingest_prices", data_dir)
        if series == ["PPBOGReal", "TXR"]
    ]
    return (
        capacity,
        sum_by_plant_day(fetch_sql_rows("ingest_commitments", data_dir)),
        spot_prices,
    )


def report(
    capacity: PlantDayTotals, commitments: PlantDayTotals, spot_prices: list[tuple]
) -> list[tuple]:
    def round_to_cents(value: float | None) -> float | None:
        return None if value is None else round(value * 100) / 100

    rows = []
    for (plant, day), available in capacity.items():
        committed = commitments.get((plant, day))
        net = None if committed is None else available - committed
        for price in [
            value for ts, value in spot_prices if ts == datetime.combine(day, time())
        ] or [None]:
            amount = None if None in (net, price) else net * price / 1_000_000
            label = "Compra" if (amount or 0) < 0 else "Vender"
            rows.append(
                (
                    plant,
                    day,
                    available,
                    committed,
                    net,
                    round_to_cents(price),
                    round_to_cents(amount),
                    label,
                )
            )
    return rows
