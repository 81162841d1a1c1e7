"""Tests for fetching market data, with network calls stubbed out."""

import io
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import IncompleteRead
from pathlib import Path
from unittest import mock
from urllib.error import HTTPError, URLError

import pytest

from gridposition import transport
from gridposition.analytics.fetch_quality import summarize_fetch_status
from gridposition.jobs.fetch import ReplyStore
from gridposition.jobs.ingest import ingest_commitments
from gridposition.market import COMMITMENTS, PRICES, DateRange
from gridposition.sources.market_service import (
    PRICE_DATASET,
    HttpMarket,
    RecordedMarketService,
)
from gridposition.sources.replies import (
    FetchLog,
    IncompleteFetchError,
    require_complete_fetch,
)
from gridposition.sources.schemas import COMMITMENT_RESPONSES
from gridposition.storage.tables import Table
from gridposition.transport import NO_RESPONSE_STATUS, http_get, attempts_with_backoff
from tests.support.builders import (
    make_commitment_record,
    make_response_body,
    make_landed_df,
    july,
    make_response_row,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.stops import stopped_before_commit

URL = "https://market.invalid/data"


@dataclass
class StubService:
    """HTTP stub that returns the scripted responses in order per URL, then repeats the last one."""

    folder: Path
    script: tuple = ((200, "{}"),)

    def __call__(self, url):
        with (self.folder / url.partition("?")[2]).open("a") as call_log:
            response = self.script[min(call_log.tell(), len(self.script) - 1)]
            call_log.write(".")
        return response

    def calls(self):
        return {
            path.name: path.stat().st_size for path in self.folder.glob("*datasetId*")
        }


@pytest.fixture
def store(spark, tmp_path):
    return ReplyStore(spark, str(tmp_path / "replies"))


def test_requests_each_window_once_with_dataset_specific_params(store, tmp_path):
    service = StubService(tmp_path)
    for _ in range(2):
        store.fetch(
            HttpMarket(URL, window_days=2, get=service), DateRange(july(9), july(11))
        )
    assert store.replies(COMMITMENTS).count() == 2
    assert service.calls() == {
        "startDate=2024-07-09&endDate=2024-07-10&datasetId=96D56E": 1,
        "startDate=2024-07-11&endDate=2024-07-11&datasetId=96D56E": 1,
        "startdate=2024-07-09&enddate=2024-07-10&datasetId=ff027b": 1,
        "startdate=2024-07-11&enddate=2024-07-11&datasetId=ff027b": 1,
    }


def test_retries_error_statuses_and_malformed_bodies_up_to_limit(store, tmp_path):
    responses = [
        (429, None),
        (200, "<html>"),
        (NO_RESPONSE_STATUS, None),
        (503, None),
        (200, "{}"),
    ]
    market = HttpMarket(
        URL,
        max_attempts=2,
        max_passes=2,
        backoff_seconds=0,
        get=StubService(tmp_path, responses),
    )
    for expected in [(4, 503, False), (5, 200, True)]:
        store.fetch(market, DateRange(july(9), july(9)), [PRICE_DATASET])
        assert collect_rows(
            store.summary().select("attempts", "http_status", "usable")
        ) == [expected]


def test_restart_fetches_only_uncommitted_windows(store, tmp_path):
    service = StubService(tmp_path)

    def fetch():
        period = DateRange(july(9), july(11))
        store.fetch(
            HttpMarket(URL, get=service), period, [PRICE_DATASET], days_per_commit=1
        )

    with stopped_before_commit("replies", after=1):
        fetch()
    fetch()
    assert [call_count for _, call_count in sorted(service.calls().items())] == [
        1,
        2,
        1,
    ]
    assert collect_rows(store.summary().select("attempts", "usable")) == [(1, True)] * 3


def test_refetches_stale_response_once(store, tmp_path):
    service = StubService(tmp_path, [(200, '{"first": 1}'), (200, '{"revised": 1}')])
    market = HttpMarket(URL, get=service)
    period = DateRange(july(9), july(9))
    store.fetch(market, period, [PRICE_DATASET])
    now = datetime.now(UTC).replace(tzinfo=None)
    for _ in range(2):
        store.fetch(market, period, [PRICE_DATASET], fresh_since=now)
    assert list(service.calls().values()) == [2]
    current_df = FetchLog(PRICES, store.replies(PRICES)).current()
    assert collect_rows(current_df.select("body")) == [('{"revised": 1}',)]


def test_replays_log_across_passes_until_first_usable_response(spark, store):
    recovering_rows = [
        make_response_row(n, 1, "{}" if n >= 4 else "<html>") for n in range(7)
    ]
    failing_rows = [make_response_row(n, 2, None, status=503) for n in range(10, 13)]
    log = make_landed_df(spark, COMMITMENT_RESPONSES, recovering_rows + failing_rows)
    store.fetch(
        RecordedMarketService(log, log.limit(0), max_attempts=3),
        DateRange(july(9), july(9)),
    )
    assert_same_rows(
        store.summary().select("request_id", "attempts", "response_id", "usable"),
        [(1, 5, 4, True), (2, 3, 12, False)],
    )


def test_backoff_doubles_and_skips_sleep_after_last_attempt():
    with mock.patch.object(transport, "time") as mock_time:
        assert list(attempts_with_backoff(4, 0.5)) == [1, 2, 3, 4]
    assert mock_time.sleep.call_args_list == [
        mock.call(0.5),
        mock.call(1),
        mock.call(2),
    ]


class StubResponse(io.BytesIO):
    status = 200


@pytest.mark.parametrize(
    ("outcome", "expected"),
    [
        (StubResponse('{"año": 1}'.encode()), (200, '{"año": 1}')),
        (StubResponse(b"\xff"), (200, None)),
        (HTTPError(URL, 429, "busy", None, io.BytesIO()), (429, None)),
        (URLError("no route"), (NO_RESPONSE_STATUS, None)),
        (IncompleteRead(b"{"), (NO_RESPONSE_STATUS, None)),
    ],
)
def test_http_get_returns_status_and_body_for_every_outcome(outcome, expected):
    with mock.patch.object(transport, "urlopen", side_effect=[outcome]):
        assert http_get(URL) == expected


@pytest.fixture
def log(spark):
    valid_body = make_response_body(make_commitment_record("GVIO", "2024-07-09", 5))
    responses = [
        make_response_row(1, 71, make_response_body()),
        make_response_row(2, 71, valid_body),
        make_response_row(3, 71, valid_body, status=206),
        make_response_row(4, 72, valid_body[:-2], window=(11, 12)),
        make_response_row(5, 72, "", window=(11, 12)),
        make_response_row(6, 73, None, window=(10, 9)),
    ]
    return make_landed_df(spark, COMMITMENT_RESPONSES, responses)


def test_completeness_check_reports_only_failed_requests_in_range(log):
    validation_df = FetchLog(COMMITMENTS, log).verdicts
    require_complete_fetch(validation_df, DateRange(july(1), july(10)))
    with pytest.raises(
        IncompleteFetchError, match=r"commitments 72 \(2024-07-11 to"
    ) as exc_info:
        require_complete_fetch(validation_df, DateRange(july(1), july(11)))
    assert collect_rows(exc_info.value.requests.select("request_id")) == [(72,)]


def test_date_filter_keeps_all_responses_of_matching_requests(spark):
    windows = [(1, (1, 2)), (2, (9, 10)), (2, (5, 6)), (3, (20, 21))]
    responses = [
        make_response_row(n, request_id, "{}", window=days)
        for n, (request_id, days) in enumerate(windows)
    ]
    log = FetchLog(COMMITMENTS, make_landed_df(spark, COMMITMENT_RESPONSES, responses))
    for day, expected in [(10, [(1,), (2,)]), (15, [])]:
        filtered_log = log.around(DateRange(july(day), july(day)))
        assert_same_rows(filtered_log.verdicts.select("response_id"), expected)


def test_reversed_window_covers_no_days(log):
    status_df = summarize_fetch_status(log, log.limit(0)).select(
        "trade_date", "requests", "complete"
    )
    assert_same_rows(status_df, [(july(day), 1, day <= 10) for day in range(9, 13)])


def test_ingestion_quarantines_unusable_responses_with_reason(spark, log, tmp_path):
    assert collect_rows(ingest_commitments(log, str(tmp_path))) == [
        (2, 1, "GVIO", None, july(9, 0), 5.0)
    ]
    assert_same_rows(
        Table(spark, f"{tmp_path}/set_aside").read().select("response_id", "fault"),
        [
            (3, "bad_status"),
            (4, "malformed_body"),
            (5, "empty_body"),
            (6, "empty_body"),
        ],
    )


def test_large_recorded_bodies_are_stored_unchanged_without_leaving_jvm(
    spark, tmp_path
):
    # The bodies are synthetic, and the first one is deliberately truncated.
    body = '{"filler": "' + "é" * (1 << 20) + '"}'
    responses = [
        make_response_row(1, 1, body[:-1]),
        make_response_row(2, 1, body),
        make_response_row(3, 1, body),
        make_response_row(4, 2, "{ }"),
    ]
    log = make_landed_df(spark, COMMITMENT_RESPONSES, responses)

    def replay_with_size_check(request):
        assert all(len(response["body"]) < 100 for response in request["script"])
        return iter(request["script"])

    market = RecordedMarketService(log, log.limit(0))
    store = ReplyStore(spark, str(tmp_path))
    market.attempts = replay_with_size_check
    store.fetch(market, DateRange(july(9), july(9)))
    assert sorted(
        store.table.read().select("response_id", "fault", "body").collect()
    ) == [
        (1, "malformed_body", body[:-1]),
        (2, None, body),
        (4, None, "{ }"),
    ]
