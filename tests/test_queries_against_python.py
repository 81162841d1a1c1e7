"""Compare the queries that decode workbooks with a pure-Python reference implementation."""

import hashlib
from collections import Counter, defaultdict
from datetime import datetime, time

import pyarrow.parquet as pq
import pytest

from gridposition.market import CAPACITY, COMMITMENTS, PORTFOLIO, PRICES, REPORT_PERIOD
from gridposition.plans import ingestion, quality, reports, streams
from tests.support import plain
from tests.support.compare import assert_same_rows


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def flatten_sheet_rows(workbooks):
    return [
        (workbook["workbook_id"], *row)
        for workbook in workbooks
        for row in workbook["rows"]
    ]


def test_scan_workbooks(spark, data_dir):
    expected = flatten_sheet_rows(plain.load_readable_workbooks(data_dir))
    assert_same_rows(ingestion.scan_workbooks(spark, data_dir), expected)


def test_ingest_workbooks(spark, data_dir):
    expected = flatten_sheet_rows(plain.load_latest_workbooks(data_dir))
    assert_same_rows(ingestion.ingest_workbooks(spark, data_dir), expected)


def test_scan_binary_files(spark, data_dir):
    first_id_by_content, expected = {}, []
    for workbook in plain.workbooks(data_dir):
        content = workbook["content"] or b""
        expected.append(
            (
                workbook["workbook_id"],
                workbook["file_name"],
                len(content),
                hashlib.sha256(content).hexdigest(),
                first_id_by_content.get(content),
                workbook["rows"] is not None,
                workbook in plain.load_latest_workbooks(data_dir),
            )
        )
        first_id_by_content.setdefault(content, workbook["workbook_id"])
    assert_same_rows(ingestion.scan_binary_files(spark, data_dir), expected)


def test_workbook_revision_diff(spark, like_a_cluster, data_dir):
    latest_by_file, expected = {}, []
    for workbook in plain.load_readable_workbooks(data_dir):
        if previous := latest_by_file.get(workbook["file_name"]):
            old, new = plain.sum_by_plant_day(previous["rows"]), plain.sum_by_plant_day(
                workbook["rows"]
            )
            expected += [
                (
                    workbook["workbook_id"],
                    *key,
                    previous["workbook_id"],
                    old.get(key),
                    new.get(key),
                )
                for key in old | new
                if old.get(key) != new.get(key)
            ]
        latest_by_file[workbook["file_name"]] = workbook
    assert_same_rows(quality.workbook_revision_diff(spark, data_dir), expected)


def test_stream_workbook_capacity(spark, data_dir):
    workbooks = plain.load_latest_workbooks(data_dir)
    row_counts = Counter(
        (plant, ts.date())
        for _, _, plant, _, ts, _ in flatten_sheet_rows(workbooks)
        if ts
    )
    file_counts = Counter(
        key
        for workbook in workbooks
        for key in plain.sum_by_plant_day(workbook["rows"])
    )
    daily_totals = plain.sum_by_plant_day(flatten_sheet_rows(workbooks))
    expected = [
        (*key, kwh, row_counts[key], file_counts[key])
        for key, kwh in daily_totals.items()
    ]
    assert_same_rows(streams.stream_workbook_capacity(spark, data_dir), expected)


def test_backfill_fleet_report(spark, data_dir):
    expected = plain.report(*plain.load_deliveries(data_dir))
    assert_same_rows(reports.backfill_fleet_report(spark, data_dir), expected)


def expected_refreshed_report(data_dir):
    def load_landed_totals(statement):
        return {
            (plant, day): kwh
            for plant, day, kwh in plain.fetch_sql_rows(statement, data_dir)
        }

    capacity, commitments, spot_prices = plain.load_deliveries(data_dir)
    retained_prices = [
        row
        for row in plain.fetch_sql_rows("project_price_columns", data_dir)
        if row[0] not in dict(spot_prices)
    ]
    return plain.report(
        load_landed_totals("daily_capacity") | capacity,
        load_landed_totals("daily_commitments") | commitments,
        retained_prices + spot_prices,
    )


def test_refresh_report(spark, data_dir):
    assert_same_rows(
        reports.refresh_report(spark, data_dir), expected_refreshed_report(data_dir)
    )


def test_report_changes(spark, odd_dir):
    before = Counter(plain.fetch_sql_rows("fleet_report", odd_dir))
    after = Counter(expected_refreshed_report(odd_dir))
    expected = [
        (change_type, *row, count)
        for change_type, row_counts in [
            ("withdrawn", before - after),
            ("issued", after - before),
        ]
        for row, count in row_counts.items()
    ]
    assert_same_rows(reports.report_changes(spark, odd_dir), expected)


def expected_portfolio_report(data_dir):
    def is_in_period(day):
        return REPORT_PERIOD.start <= day <= REPORT_PERIOD.end

    capacity, commitments, spot_prices = plain.load_deliveries(data_dir)
    return plain.report(
        {key: kwh for key, kwh in capacity.items() if key[0] in PORTFOLIO},
        {key: kwh for key, kwh in commitments.items() if is_in_period(key[1])},
        [(ts, price) for ts, price in spot_prices if ts and is_in_period(ts.date())],
    )


@pytest.mark.parametrize("query", [reports.run_report_job, reports.run_live_report_job])
def test_report_job_end_to_end_on_landed_and_fetched_responses(spark, data_dir, query):
    expected = expected_portfolio_report(data_dir)
    assert expected
    assert_same_rows(query(spark, data_dir), expected)


def test_deliver_cleaned_report(spark, data_dir):
    sheet_rows = flatten_sheet_rows(plain.load_latest_workbooks(data_dir))
    capacity, commitments = (
        plain.sum_by_plant_day(row for row in rows if row[-1] is not None)
        for rows in (sheet_rows, plain.fetch_sql_rows("ingest_commitments", data_dir))
    )
    spot_prices = [
        quote for quote in plain.load_deliveries(data_dir)[2] if None not in quote
    ]
    matched_capacity = {key: kwh for key, kwh in capacity.items() if key in commitments}
    expected = [
        (*row, None if row[-1] is None else label)
        for *row, label in plain.report(matched_capacity, commitments, spot_prices)
    ]
    assert_same_rows(reports.deliver_cleaned_report(spark, data_dir), expected)


def test_trace_report_sources(spark, data_dir):
    sheet_rows = flatten_sheet_rows(plain.load_latest_workbooks(data_dir))
    reported_totals = plain.sum_by_plant_day(sheet_rows)
    lineage = defaultdict(list)
    commitment_rows = plain.fetch_sql_rows("ingest_commitments", data_dir)
    for feed, rows in [(CAPACITY, sheet_rows), (COMMITMENTS, commitment_rows)]:
        for source_id, row_number, plant, _, ts, kwh in rows:
            if ts and (plant, ts.date()) in reported_totals:
                lineage[plant, ts.date(), feed, source_id].append(
                    (row_number, kwh or 0.0)
                )
    for source_id, row_number, ts, *series, _ in plain.fetch_sql_rows(
        "ingest_prices", data_dir
    ):
        for plant, day in reported_totals:
            if series == ["PPBOGReal", "TXR"] and ts == datetime.combine(day, time()):
                lineage[plant, day, PRICES, source_id].append((row_number, None))

    arrival_times = {
        (CAPACITY, workbook["workbook_id"]): workbook["received_at"]
        for workbook in plain.workbooks(data_dir)
    }
    for feed, table in [
        (COMMITMENTS, "commitment_responses"),
        (PRICES, "price_responses"),
    ]:
        responses = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
        arrival_times |= {
            (feed, row["response_id"]): row["fetched_at"] for row in responses
        }
    expected = []
    for key, rows in lineage.items():
        row_numbers, values = zip(*rows)
        kwh = None if key[2] == PRICES else sum(values)
        expected.append(
            (
                *key,
                arrival_times[key[2:]],
                len(rows),
                min(row_numbers),
                max(row_numbers),
                kwh,
            )
        )
    assert_same_rows(reports.trace_report_sources(spark, data_dir), expected)
