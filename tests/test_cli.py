import shutil
from functools import partial

import pytest

from gridposition import commands
from gridposition.cli import main
from gridposition.plans.catalog import discover_queries, get_query_description
from gridposition.sources.market_service import HttpMarket
from gridposition.sources.workbook_links import download_workbooks
from gridposition.storage.tables import Table
from tests.support.builders import (
    make_commitment_record,
    make_response_body,
    july,
    make_price_record,
    make_response_row,
    write_landing,
    make_xlsx,
)
from tests.support.compare import assert_matches_sql


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_list_describes_every_query(run):
    lines = run("list").splitlines()
    assert [line.split()[0] for line in lines] == list(discover_queries())
    assert all(line.endswith(".") for line in lines)


def test_docs_include_every_query_description(pytestconfig):
    docs = " ".join(
        (pytestconfig.rootpath / "docs" / "queries.md").read_text("utf-8").split()
    )
    for name, query in discover_queries().items():
        assert f"`{name}`" in docs
        assert get_query_description(query) in docs


def test_query_writes_its_result(spark, run, odd_dir, tmp_path):
    run("query", "trade_report", "--data", odd_dir, "--output", tmp_path / "out")
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/out"), "trade_report", odd_dir)


def test_build_refresh_export_and_publish_share_report_table(run, odd_dir, tmp_path):
    fleet_args = ["--fleet", tmp_path / "fleet"]
    date_args = ["--start", "2024-07-11", "--end", "2024-07-11"]
    run("build", "--data", odd_dir, *fleet_args)
    assert "restated" in run("refresh", "--data", odd_dir, *fleet_args)
    superseded = run("superseded", "--table", tmp_path / "fleet" / "report")
    assert "trade_date=2024-07-09" in superseded
    assert "trade_date=2024-07-01" not in superseded

    run("export", *fleet_args, *date_args, "--output", tmp_path / "csv")
    exported = "".join(path.read_text("utf-8") for path in tmp_path.glob("csv/*.csv"))
    assert "GVIO,2024-07-11," in exported
    assert "2024-07-10" not in exported

    output_args = ["--output", tmp_path / "publish", "--drop-folder", tmp_path / "drop"]
    assert "accepted" in run(
        "publish", "--data", odd_dir, *fleet_args, *date_args, *output_args
    )
    published = (tmp_path / "drop" / "reporte_compra_venta_1.csv").read_text("utf-8")
    assert "GVIO,2024-07-11," in published


@pytest.mark.parametrize(
    ("command", "table", "statement"),
    [
        ("ingest", "commitments/rows", "ingest_commitments"),
        ("validate", "quarantine", "validate_feeds"),
        ("merge", "prices", "merge_prices"),
    ],
)
def test_job_writes_table_to_output_dir(
    spark, run, odd_dir, tmp_path, command, table, statement
):
    run(command, "--data", odd_dir, "--output", tmp_path)
    assert_matches_sql(Table(spark, f"{tmp_path}/{table}").read(), statement, odd_dir)


def test_type_times_parses_landing_timestamps(spark, run, tmp_path):
    rows = [("GVIO", None, "13/07/2024 05:00:00", 1, july(1, 0))]
    data_dir = write_landing(tmp_path / "landing", commitments=rows)
    assert "day_first" in run(
        "type-times", "--data", data_dir, "--output", tmp_path, "--strict"
    )
    assert Table(spark, f"{tmp_path}/typed_commitments").read().first().ts == july(
        13, 5
    )


def test_stream_processes_all_available_input(spark, run, odd_dir, tmp_path):
    (tmp_path / "commitment_responses").mkdir()
    shutil.copy(
        f"{odd_dir}/commitment_responses.parquet", tmp_path / "commitment_responses"
    )
    path_args = ["--inbox", tmp_path, "--output", tmp_path]
    run("stream", "fetch-health", *path_args, "--max-batch-bytes", 999)
    assert_matches_sql(
        Table(spark, f"{tmp_path}/periods").read(), "stream_fetch_health", odd_dir
    )


def test_report_and_check_exit_with_error_on_incomplete_fetch(run, tmp_path):
    data_dir = write_landing(
        tmp_path, price_responses=[make_response_row(1, 5, None, status=504)]
    )
    with pytest.raises(SystemExit, match="no usable reply: prices 5"):
        run(
            "report",
            "--data",
            data_dir,
            "--output",
            tmp_path / "out",
            "--drop-folder",
            tmp_path,
        )
    with pytest.raises(SystemExit, match="no usable reply: prices 5"):
        run("check", "--data", data_dir)


def test_check_prints_and_stores_every_failed_request(spark, run, tmp_path, capsys):
    data_dir = write_landing(
        tmp_path,
        price_responses=[make_response_row(n, n, None, 504) for n in range(60)],
    )
    with pytest.raises(SystemExit, match="60 request") as exc_info:
        run("check", "--data", data_dir, "--output", tmp_path)
    table = Table(spark, str(exc_info.value).rpartition("all are in the table ")[2])
    assert {row.request_id for row in table.read().collect()} == set(range(60))
    stderr = capsys.readouterr().err
    assert all(f"no usable reply: prices {n} (" in stderr for n in range(60))


def test_check_fails_when_no_request_covers_a_date(run, tmp_path):
    data_dir = write_landing(
        tmp_path,
        commitment_responses=[make_response_row(1, 1, "{}", window=(9, 10))],
        price_responses=[make_response_row(1, 1, "{}", window=(9, 11))],
    )
    assert run("check", "--data", data_dir, "--end", "2024-07-10") == "complete\n"
    with pytest.raises(SystemExit, match="no request covers commitments 2024-07-11$"):
        run("check", "--data", data_dir, "--end", "2024-07-11")


@pytest.fixture
def respelled(tmp_path):
    """Landing data in three timestamp formats, with one invalid value and a day without commitments."""
    workbook = make_xlsx(
        [("GVIO", None, "13/07/2024 00:00:00", 5), ("GVIO", None, 45482.5, 1e6)]
    )
    records = [
        make_commitment_record("GVIO", time_text, 3e6)
        for time_text in ("07/09/2024 05:00:00", "ayer", "")
    ]
    return write_landing(
        tmp_path / "landing",
        capacity_workbooks=[(1, "a.xlsx", july(1, 0), workbook)],
        commitment_responses=[make_response_row(1, 1, make_response_body(*records))],
        price_responses=[
            make_response_row(
                1, 1, make_response_body(make_price_record("9 Jul 2024", 250))
            )
        ],
    )


TIME_FORMAT_ARGS = [
    *("--capacity-times", "infer"),
    *("--commitments-times", "month_first"),
    *("--prices-times", "d MMM yyyy"),
]
EXPECTED_PURCHASE_LINE = (
    "GVIO,2024-07-09,1000000.0,3000000.0,-2000000.0,250.0,-500.0,Compra"
)


@pytest.mark.parametrize(
    ("flags", "lines"),
    [
        (["--unknown-label", ""], [EXPECTED_PURCHASE_LINE, "GVIO,2024-07-13,5.0,,,,,"]),
        (["--drop-nulls"], [EXPECTED_PURCHASE_LINE]),
    ],
)
def test_report_supports_custom_timestamp_formats(
    run, respelled, tmp_path, flags, lines
):
    output_args = [
        "--output",
        tmp_path,
        "--drop-folder",
        tmp_path,
        "--file-name",
        "sent.csv",
    ]
    run("report", "--data", respelled, *output_args, *TIME_FORMAT_ARGS, *flags)
    assert (tmp_path / "sent.csv").read_text("utf-8").splitlines()[1:] == lines


def test_strict_mode_fails_on_invalid_timestamp_before_writing_report(
    spark, run, respelled, tmp_path
):
    backfill_args = [
        "backfill",
        "--data",
        respelled,
        "--fleet",
        tmp_path,
        *TIME_FORMAT_ARGS,
    ]
    report_args = [
        "report",
        "--data",
        respelled,
        "--output",
        tmp_path,
        "--drop-folder",
        tmp_path,
    ]
    for command in ([*report_args, *TIME_FORMAT_ARGS], backfill_args):
        with pytest.raises(SystemExit, match="unreadable time: ayer"):
            run(*command, "--strict-times")
    assert not (tmp_path / "report").exists()
    run(*backfill_args)
    assert (
        Table(spark, f"{tmp_path}/report").read().where("amount_mmcop = -500").count()
        == 1
    )


def test_outlook_requires_trained_models(run, odd_dir, tmp_path):
    with pytest.raises(
        SystemExit, match="no table has been written at .*commitment_forecast"
    ):
        run("outlook", "--data", odd_dir, "--output", tmp_path, "--day", "2024-07-09")


def test_live_reuses_responses_stored_by_fetch(run, tmp_path, monkeypatch):
    def stub_market_response(body):
        market_factory = partial(
            HttpMarket, backoff_seconds=0, max_passes=1, get=lambda url: (200, body)
        )
        monkeypatch.setattr(commands, "HttpMarket", market_factory)

    request_args = ["--market-url", "https://market.invalid", "--end", "2024-07-09"]
    stub_market_response(
        make_response_body(make_commitment_record("GVIO", "2024-07-09", 3))
    )
    run("fetch", *request_args, "--output", tmp_path / "raw_replies")
    stub_market_response("<html>")
    with pytest.raises(SystemExit, match="2 request.* no usable reply"):
        run("fetch", *request_args, "--output", tmp_path / "elsewhere")

    content = make_xlsx([("GVIO", None, "2024-07-09", 5)])
    download_stub = partial(download_workbooks, download=lambda url: (200, content))
    monkeypatch.setattr(commands, "download_workbooks", download_stub)
    (tmp_path / "links.csv").write_text(
        "file_name,url\na.xlsx,https://store.invalid/a\n"
    )
    output_args = [
        "--output",
        tmp_path,
        "--drop-folder",
        tmp_path,
        "--file-name",
        "sent.csv",
    ]
    run("live", *request_args, "--workbook-links", tmp_path / "links.csv", *output_args)
    assert "GVIO,2024-07-09,5.0,3.0,2.0,,,Vender" in (tmp_path / "sent.csv").read_text(
        "utf-8"
    )
