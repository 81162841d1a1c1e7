"""Tests for the report job and publishing. All keys and tokens are dummy values."""

import email
import json
import os
from dataclasses import dataclass
from datetime import date, timedelta
from pathlib import Path
from unittest import mock

import pytest
from pyspark import TaskContext

from gridposition.jobs.daily_report import (
    REPORT_FILE_NAME,
    LoginRefusedError,
    run_live_report_job,
    run_report_job,
)
from gridposition.jobs.fetch import ReplyStore
from gridposition.jobs.ingest import Deliveries
from gridposition.jobs.land_workbooks import WorkbookStore
from gridposition.jobs.publish import publish_reports
from gridposition.market import DateRange
from gridposition.operators.portfolios import get_trader_ids
from gridposition.operators.report import trade_report
from gridposition.plans import reports
from gridposition.sinks.hosts import FolderHost, HttpFileHost, Credentials
from gridposition.sinks.report_csv import HEADER
from gridposition.sources import schemas
from gridposition.sources.market_service import HttpMarket
from gridposition.sources.replies import IncompleteFetchError
from gridposition.sources.workbook_folder import scan_binary_files
from gridposition.sources.workbook_links import download_workbooks
from gridposition.storage.tables import Table
from tests.support.builders import (
    make_commitment_record,
    make_response_body,
    make_landed_df,
    july,
    make_price_record,
    prices,
    readings,
    make_response_row,
    write_landing,
    make_xlsx,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.stops import stopped_before_commit

TOKEN = "made-up-token"
COMMITMENT_BODY = make_response_body(
    make_commitment_record("GVIO", "2024-07-09T05:00:00", 30_000),
    make_commitment_record("GVIO", "2024-07-08T05:00:00", 1),
    make_commitment_record("GVIO", "ayer", 2),
)
PRICE_BODY = make_response_body(make_price_record("2024-07-09", 250))
WORKBOOK = make_xlsx(
    [("GVIO", None, "2024-07-08", 5), ("GVIO", None, "2024-07-09", 10_000)]
)
EXPECTED_CSV = f"""\
{HEADER}
GVIO,2024-07-08,5.0,,,,,Vender
GVIO,2024-07-09,10000.0,30000.0,-20000.0,250.0,-5.0,Compra
"""


@dataclass
class ConfigurableFakeHost:
    """Fake host with per-trader behaviour set by ``moods``. Logs each upload to ``journal``."""

    journal: Path
    moods: dict
    destination: str = "the usual host"

    def log_in(self, recipient):
        is_refused = self.moods.get(recipient.get("trader_id")) == "refuse"
        return json.dumps(
            {"data": {} if is_refused else {"access_token": TOKEN, "account_id": 1}}
        )

    def upload(self, recipient, login, name, path):
        behaviour = self.moods.get(recipient.get("trader_id"), "success")
        if behaviour == "crash":
            raise ConnectionError(f"lost the connection of {login.access_token}")
        with self.journal.open("a") as log_file:
            log_file.write(f"{recipient.get('trader_id')}\n")
        return json.dumps(
            {"_status": behaviour, "_datetime": "2024-07-21 08:00:00", "echo": TOKEN}
        )


class CrashingHost(ConfigurableFakeHost):
    """Fake host that kills its worker process before the second upload of a task's first attempt."""

    uploads = 0

    def upload(self, recipient, login, name, path):
        if self.uploads and TaskContext.get().attemptNumber() == 0:
            self.journal.with_name("died").touch()
            os._exit(1)
        self.uploads += 1
        return super().upload(recipient, login, name, path)


def make_deliveries(spark, *extra_responses):
    workbook_rows = [
        (1, "a.xlsx", july(1, 0), WORKBOOK),
        (2, "a.xlsx", july(2, 0), b"<html>"),
    ]
    return Deliveries(
        make_landed_df(
            spark,
            schemas.COMMITMENT_RESPONSES,
            [make_response_row(1, 1, COMMITMENT_BODY), *extra_responses],
        ),
        make_landed_df(
            spark, schemas.PRICE_RESPONSES, [make_response_row(1, 1, PRICE_BODY)]
        ),
        make_landed_df(spark, schemas.CAPACITY_WORKBOOKS, workbook_rows),
    )


def read_stored_rows(spark, output_dir, table_name, *columns):
    return collect_rows(
        Table(spark, f"{output_dir}/{table_name}").read().select(*columns)
    )


def test_report_job_uploads_csv_and_rerun_overwrites_it(spark, tmp_path):
    inputs = make_deliveries(spark)
    host = FolderHost(str(tmp_path / "host"))
    result = run_report_job(inputs, str(tmp_path), host)
    assert (tmp_path / "host" / REPORT_FILE_NAME).read_bytes() == EXPECTED_CSV.encode()
    assert collect_rows(result.receipt.select("outcome")) == [("accepted",)]
    assert read_stored_rows(spark, tmp_path, "unreadable_workbooks", "workbook_id") == [
        (2,)
    ]
    assert read_stored_rows(spark, tmp_path, "undated_rows", "feed", "time_text") == [
        ("commitments", "ayer")
    ]

    run_report_job(inputs, str(tmp_path), host, plants=["CHVR"])
    assert (tmp_path / "host" / REPORT_FILE_NAME).read_bytes() == f"{HEADER}\n".encode()
    assert read_stored_rows(spark, tmp_path, "report", "plant") == []


def test_failed_request_aborts_job_before_writing_report(spark, tmp_path):
    inputs = make_deliveries(
        spark, make_response_row(2, 2, None, status=504, window=(20, 21))
    )
    with pytest.raises(IncompleteFetchError):
        run_report_job(inputs, str(tmp_path), FolderHost(str(tmp_path)))
    assert [path.name for path in tmp_path.iterdir()] == ["failed_requests"]
    assert read_stored_rows(spark, tmp_path, "failed_requests", "request_id") == [(2,)]
    run_report_job(make_deliveries(spark), str(tmp_path), FolderHost(str(tmp_path)))
    assert read_stored_rows(spark, tmp_path, "failed_requests", "request_id") == []


def test_simulated_live_job_fails_on_incomplete_fetch(spark, tmp_path):
    data_dir = write_landing(
        tmp_path, commitment_responses=[make_response_row(1, 7, None, status=504)]
    )
    with pytest.raises(IncompleteFetchError, match="commitments 7"):
        reports.run_live_report_job(spark, data_dir)


def test_drop_nulls_records_all_removed_rows_and_days(spark, tmp_path):
    extra_body = make_response_body(
        make_commitment_record("GVIO", "2024-07-09", None),
        make_commitment_record(None, "2024-07-09", 3),
        make_commitment_record("SOLO", "2024-07-30", 4),
    )
    inputs = make_deliveries(
        spark,
        make_response_row(2, 2, extra_body),
        make_response_row(3, 3, None, status=504),
    )
    options = {"period": None, "plants": None, "drop_nulls": True, "unknown_label": "?"}
    run_report_job(inputs, str(tmp_path), FolderHost(str(tmp_path / "host")), **options)
    assert (tmp_path / "host" / REPORT_FILE_NAME).read_text("utf-8").splitlines()[
        1:
    ] == [
        "GVIO,2024-07-08,5.0,1.0,4.0,,,?",
        EXPECTED_CSV.splitlines()[2],
    ]
    assert_same_rows(
        read_stored_rows(
            spark, tmp_path, "removed_rows", "response_id", "record_no", "reason"
        ),
        [(1, 3, "no_time"), (2, 1, "no_kwh"), (2, 2, "no_plant")],
    )
    assert read_stored_rows(spark, tmp_path, "removed_days", "plant", "reason") == [
        ("SOLO", "no_capacity")
    ]
    assert read_stored_rows(spark, tmp_path, "failed_requests", "request_id") == [(3,)]


def test_hold_back_excludes_partially_fetched_days_until_complete(spark, tmp_path):
    def run_job(*responses):
        host = FolderHost(str(tmp_path / "host"))
        run_report_job(
            make_deliveries(spark, *responses), str(tmp_path), host, hold_back=True
        )
        held_back_days = read_stored_rows(
            spark, tmp_path, "held_back_days", "trade_date"
        )
        return (tmp_path / "host" / REPORT_FILE_NAME).read_text(
            "utf-8"
        ).splitlines(), held_back_days

    failure = make_response_row(2, 2, None, status=504, window=(8, 9))
    success = make_response_row(3, 2, "{}")
    assert run_job(failure) == (EXPECTED_CSV.splitlines()[:2], [(july(9),)])
    assert run_job(failure, success) == (EXPECTED_CSV.splitlines(), [])


def test_refused_login_fails_job_but_rejected_upload_is_recorded(spark, tmp_path):
    inputs = make_deliveries(spark)
    upload_log = tmp_path / "journal"
    with pytest.raises(LoginRefusedError):
        run_report_job(
            inputs, str(tmp_path), ConfigurableFakeHost(upload_log, {None: "refuse"})
        )
    assert not upload_log.exists()

    run_report_job(
        inputs, str(tmp_path), ConfigurableFakeHost(upload_log, {None: "error"})
    )
    receipt = read_stored_rows(
        spark, tmp_path, "receipt", "outcome", "upload_status", "registered_at"
    )
    assert receipt == [("rejected", "error", july(21, 8))]


def test_live_job_ingestion_is_idempotent(spark, tmp_path):
    (tmp_path / "store").mkdir()
    (tmp_path / "store" / "capacidad.xlsx").write_bytes(WORKBOOK)

    def run_and_check(http_get):
        run_live_report_job(
            spark,
            HttpMarket("https://market.invalid", get=http_get),
            scan_binary_files(spark, str(tmp_path / "store")),
            str(tmp_path),
            FolderHost(str(tmp_path / "host")),
            DateRange(july(9), july(9)),
        )
        assert (
            tmp_path / "host" / REPORT_FILE_NAME
        ).read_bytes() == EXPECTED_CSV.encode()

    run_and_check(lambda url: (200, PRICE_BODY if "96D56E" in url else COMMITMENT_BODY))
    run_and_check(lambda url: (200, "{}"))
    bodies = read_stored_rows(spark, tmp_path, "raw_replies", "body")
    assert sorted(bodies) == [(COMMITMENT_BODY,), (PRICE_BODY,)]
    assert read_stored_rows(spark, tmp_path, "raw_workbooks", "content") == [
        (WORKBOOK,)
    ]


def test_default_rerun_fetches_late_price_and_decodes_only_changed_workbooks(
    spark, tmp_path
):
    day = date.today() - timedelta(2)
    links_df = spark.createDataFrame(
        [("a.xlsx", "https://store.invalid/a")], ["file_name", "url"]
    )

    def run_job(kwh, *price_records):
        content = make_xlsx([("GVIO", None, f"{day}", kwh)])
        price_body = make_response_body(*price_records)
        report_df = run_live_report_job(
            spark,
            HttpMarket("https://market.invalid", get=lambda url: (200, price_body)),
            download_workbooks(links_df, download=lambda url: (200, content)),
            str(tmp_path),
            FolderHost(str(tmp_path / "host")),
            DateRange(day, day),
        ).report
        tables = ("raw_workbooks", "decoded_workbooks")
        row_counts = [
            len(read_stored_rows(spark, tmp_path, table, "workbook_id"))
            for table in tables
        ]
        return collect_rows(report_df.select("capacity_kwh", "price")), row_counts

    late_price = make_price_record(f"{day}", 250)
    assert run_job(5) == ([(5, None)], [1, 1])
    assert run_job(5, late_price) == ([(5, 250)], [1, 1])
    assert run_job(6, late_price) == ([(6, 250)], [2, 2])


def test_workbook_reverted_to_earlier_content_is_ingested_again(spark, tmp_path):
    modified_workbook = make_xlsx([("GVIO", None, "2024-07-08", 6)])
    contents = [WORKBOOK, modified_workbook, WORKBOOK, WORKBOOK]
    versions = [
        (n, "a.xlsx", july(1, n), content) for n, content in enumerate(contents)
    ]
    store = WorkbookStore(spark, str(tmp_path))
    store.land(make_landed_df(spark, schemas.CAPACITY_WORKBOOKS, versions[:1]))
    incoming_df = make_landed_df(spark, schemas.CAPACITY_WORKBOOKS, versions)
    with stopped_before_commit("decoded_workbooks"):
        store.land(incoming_df)
    assert_same_rows(store.land(incoming_df).select("workbook_id"), [(0,), (1,), (2,)])
    assert store.raw.read().count() == 3


def test_live_job_ignores_overlapping_windows_from_earlier_runs(spark, tmp_path):
    def fake_get(url):
        return 200, PRICE_BODY if "96D56E" in url else COMMITMENT_BODY

    market = HttpMarket("https://market.invalid", window_days=2, get=fake_get)
    ReplyStore(spark, f"{tmp_path}/raw_replies").fetch(
        market, DateRange(july(8), july(9))
    )
    workbooks_df = make_landed_df(
        spark, schemas.CAPACITY_WORKBOOKS, [(1, "a.xlsx", july(1, 0), WORKBOOK)]
    )
    host = FolderHost(str(tmp_path / "host"))
    period = DateRange(july(9), july(10))
    run_live_report_job(spark, market, workbooks_df, str(tmp_path), host, period)
    assert (tmp_path / "host" / REPORT_FILE_NAME).read_text("utf-8") == EXPECTED_CSV


@pytest.fixture
def publish(spark, tmp_path):
    portfolio_rows = [
        (1, "A"),
        (1, "B"),
        (1, "B"),
        (2, "B"),
        (3, "B"),
        (4, "B"),
        (5, None),
    ]
    portfolios_df = spark.createDataFrame(
        portfolio_rows, "trader_id long, plant string"
    )

    def run_publish(behaviours, plant_a_kwh=1, **host_options):
        kwh_by_plant = {"A": plant_a_kwh, "B": 2}
        rows = [
            (plant, None, f"{july(day)}", kwh_by_plant[plant])
            for plant in "BA"
            for day in range(1, 31)
        ]
        report_df = trade_report(
            readings(spark, rows), readings(spark, []), prices(spark, []), None
        )
        host = ConfigurableFakeHost(tmp_path / "journal", behaviours, **host_options)
        return publish_reports(
            report_df,
            portfolios_df,
            get_trader_ids(portfolios_df),
            f"{tmp_path}/out",
            host,
        )

    return run_publish


def test_publish_writes_one_sorted_file_per_trader_and_isolates_failures(
    like_a_cluster, publish, tmp_path
):
    receipts_df = publish({2: "refuse", 3: "crash", 4: "error"})
    assert_same_rows(
        receipts_df.select("trader_id", "report_rows", "outcome", "error"),
        [
            (1, 60, "accepted", None),
            (2, 30, "not_authorised", None),
            (3, 30, "unknown", "ConnectionError"),
            (4, 30, "rejected", None),
            (5, 0, "accepted", None),
        ],
    )
    expected_lines = [
        f"{plant},{july(day)},{kwh},,,,,Vender"
        for plant, kwh in [("A", 1.0), ("B", 2.0)]
        for day in range(1, 31)
    ]
    outbox = tmp_path / "out" / "outbox"
    actual_csv = (outbox / "reporte_compra_venta_1.csv").read_text("utf-8")
    assert actual_csv.splitlines() == [HEADER, *expected_lines]
    assert (outbox / "reporte_compra_venta_5.csv").read_text("utf-8") == f"{HEADER}\n"
    assert TOKEN not in str(collect_rows(receipts_df))
    assert not any(TOKEN.encode() in path.read_bytes() for path in outbox.iterdir())


def test_accepted_files_are_reuploaded_only_if_changed(publish, tmp_path):
    def read_uploaded_trader_ids():
        return "".join(sorted((tmp_path / "journal").read_text().split()))

    with stopped_before_commit("receipts"):
        publish({4: "error"})
    assert read_uploaded_trader_ids() == "12345"
    receipts_df = publish({})
    assert read_uploaded_trader_ids() == "123445"
    assert (
        collect_rows(receipts_df.select("outcome", "registered_at"))
        == [("accepted", july(21, 8))] * 5
    )
    publish({}, plant_a_kwh=9)
    assert read_uploaded_trader_ids() == "1123445"


def test_dry_run_does_not_count_as_upload_to_real_host(publish, tmp_path):
    publish({}, destination="a drop folder")
    publish({})
    assert "".join(sorted((tmp_path / "journal").read_text().split())) == "1122334455"


def test_task_retries_upload_each_file_exactly_once(spark, tmp_path):
    portfolios_df = spark.range(40).selectExpr("id AS trader_id", "'GVIO' AS plant")
    capacity_df = readings(spark, [("GVIO", None, "2024-07-09", 5)])
    report_df = trade_report(capacity_df, capacity_df, prices(spark, []))
    host = CrashingHost(tmp_path / "journal", {})
    receipts_df = publish_reports(
        report_df, portfolios_df, get_trader_ids(portfolios_df), str(tmp_path), host
    )
    assert (tmp_path / "died").exists()
    assert sorted(map(int, host.journal.read_text().split())) == list(range(40))
    assert (
        collect_rows(receipts_df.select("report_rows", "outcome"))
        == [(1, "accepted")] * 40
    )


def test_http_host_posts_keys_and_file_and_retries_transient_errors(
    tmp_path, monkeypatch
):
    monkeypatch.setenv("GRIDPOSITION_HOST_KEY1", "one")
    monkeypatch.setenv("GRIDPOSITION_HOST_KEY2", "t&wo")
    (tmp_path / "report.csv").write_bytes(EXPECTED_CSV.encode())
    sent_requests, statuses = [], [200, 503, 429, 200]

    def fake_post(url, body, headers):
        sent_requests.append((url, b"".join(body), headers))
        return statuses.pop(0), "reply"

    host = HttpFileHost(
        "https://host.invalid/in",
        "https://host.invalid/up",
        backoff_seconds=0,
        post=fake_post,
    )
    credentials = Credentials(TOKEN, "7")
    assert host.log_in({}) == "reply"
    assert (
        host.upload({}, credentials, "r.csv", str(tmp_path / "report.csv")) == "reply"
    )
    assert sent_requests[0][:2] == ("https://host.invalid/in", b"key1=one&key2=t%26wo")

    url, body, headers = sent_requests[3]
    form = email.message_from_bytes(
        f"Content-Type: {headers['Content-Type']}\r\n\r\n".encode() + body
    )
    fields = {
        part.get_param("name", header="Content-Disposition"): part.get_payload(
            decode=True
        )
        for part in form.get_payload()
    }
    assert (url, int(headers["Content-Length"])) == (
        "https://host.invalid/up",
        len(body),
    )
    assert fields == {
        "access_token": TOKEN.encode(),
        "account_id": b"7",
        "folder_id": b"",
        "upload_file": EXPECTED_CSV.encode(),
    }
    assert TOKEN not in repr(credentials)


def test_http_host_raises_connection_error_after_max_attempts(tmp_path):
    (tmp_path / "report.csv").write_bytes(b"")
    mock_post = mock.Mock(side_effect=ConnectionRefusedError)
    host = HttpFileHost(
        "", "https://host.invalid/up", backoff_seconds=0, post=mock_post
    )
    with pytest.raises(ConnectionRefusedError):
        host.upload({}, Credentials(TOKEN, "7"), "r.csv", str(tmp_path / "report.csv"))
    assert mock_post.call_count == host.max_attempts
