import os
from datetime import datetime

import pytest
from pyspark.errors import PythonException

from gridposition.jobs.ingest import ingest_workbooks
from gridposition.sources.schemas import CAPACITY_WORKBOOKS
from gridposition.sources.workbook_folder import WorkbookArchive, scan_binary_files
from gridposition.sources.workbook_links import download_workbooks
from gridposition.sources.workbooks import Workbooks
from gridposition.sources.xlsx import FirstSheetReader
from gridposition.storage.tables import Table
from tests.support.builders import RawCell, make_landed_df, july, make_xlsx
from tests.support.compare import assert_same_rows, collect_rows

ROW = ("GVIO", "U1", 45482.25, 100)
READING = ("GVIO", "U1", july(9, 6), 100.0)


def make_workbooks_df(spark, *contents, name=None):
    rows = [
        (n, name or f"{n}.xlsx", july(1, n), content)
        for n, content in enumerate(contents)
    ]
    return make_landed_df(spark, CAPACITY_WORKBOOKS, rows)


def decoded(spark, *contents):
    readings_df = Workbooks(make_workbooks_df(spark, *contents)).all_readings()
    return collect_rows(
        readings_df.orderBy("workbook_id", "sheet_row").select(
            "plant", "unit", "ts", "kwh"
        )
    )


def test_layout_variants_decode_to_same_reading(spark):
    rich_text = "<r><t>CAPACIDAD</t></r><r><t> (Kwh)</t></r><rPh><t>hint</t></rPh>"
    layouts = [
        make_xlsx([ROW]),
        make_xlsx([ROW], positions=False),
        make_xlsx(
            [("note", *reversed(ROW))],
            [None, "CAPACIDAD (Kwh)", "FECHA", "UNIDAD", "CODIGO"],
        ),
        make_xlsx([("GVIO", "U1", 44020.25, 100)], uses_1904=True),
        make_xlsx([("GVIO", "U1", "2024-07-09 06:00:00", "100.0")]),
        make_xlsx(
            [
                (
                    RawCell('t="s"><v>1</v>'),
                    RawCell('t="str"><f>A1</f><v>U1</v>'),
                    *ROW[2:],
                )
            ],
            ["CODIGO", "UNIDAD", "FECHA", RawCell('t="s"><v>0</v>')],
            shared_strings=[rich_text, "<t>GVIO</t>"],
        ),
        make_xlsx([(*ROW[:3], RawCell("><f>50*2</f><v>100</v>"))]),
    ]
    assert decoded(spark, *layouts) == [READING] * len(layouts)


def test_wrong_type_cells_become_null_and_all_null_rows_are_dropped(spark):
    error_cell, bool_cell = RawCell('t="e"><v>#DIV/0!</v>'), RawCell('t="b"><v>1</v>')
    rows = [
        (" TOTAL ", None, None, 5),
        (17, bool_cell, "ayer", error_cell),
        (),
        ("", None, 9e9, "1,5"),
    ]
    assert decoded(spark, make_xlsx(rows)) == [
        (" TOTAL ", None, None, 5.0),
        ("", None, None, None),
    ]


def test_unit_column_is_optional(spark):
    workbook = make_xlsx(
        [("GVIO", 45482.25, 100)], ["CODIGO", "FECHA", "CAPACIDAD (Kwh)"]
    )
    assert decoded(spark, workbook) == [("GVIO", None, july(9, 6), 100.0)]


def test_decodes_all_rows_of_large_sheet(spark):
    workbook = make_xlsx([("ñ" * (n % 7), "U1", 45482, n) for n in range(3000)])
    assert [(plant, kwh) for plant, _, _, kwh in decoded(spark, workbook)] == [
        ("ñ" * (n % 7), n) for n in range(3000)
    ]


def test_ingest_quarantines_unreadable_versions_and_uses_latest_readable(
    spark, tmp_path
):
    # Intentionally malformed workbooks.
    faults_by_content = {
        None: "empty_file",
        b"<html></html>": "not_xlsx",
        make_xlsx([ROW])[:300]: "not_xlsx",
        make_xlsx([ROW] * 500, sheet_end="<row"): "not_xlsx",
        make_xlsx([ROW], header_row=5): "missing_headers",
        make_xlsx([ROW], header_row=7): "missing_headers",
        make_xlsx(
            [ROW], ["Codigo", "UNIDAD", "FECHA", "CAPACIDAD (Kwh)"]
        ): "missing_headers",
    }
    versions_df = make_workbooks_df(
        spark,
        make_xlsx([ROW, ROW]),
        make_xlsx([ROW]),
        *faults_by_content,
        name="same.xlsx",
    )
    assert collect_rows(ingest_workbooks(versions_df, str(tmp_path))) == [
        (1, 7, *READING)
    ]
    quarantined_df = Table(spark, f"{tmp_path}/set_aside").read()
    assert_same_rows(
        quarantined_df.select("workbook_id", "fault"),
        enumerate(faults_by_content.values(), 2),
    )


def test_folder_scan_reads_only_xlsx_files_and_preserves_names(spark, tmp_path):
    names = ["año 100% +1.xlsx", "north/a.xlsx", "south/a.xlsx"]
    for name in [*names, "notes.txt", "a.xlsx.bak"]:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(name.encode())
        os.utime(tmp_path / name, (3600, 3600))
    scanned_df = scan_binary_files(spark, str(tmp_path))
    expected = [(name, datetime(1970, 1, 1, 1), name.encode()) for name in names]
    assert_same_rows(scanned_df.drop("workbook_id"), expected)
    assert scanned_df.select("workbook_id").distinct().count() == len(names)


def test_folder_scan_lists_skipped_files_with_reason(spark, tmp_path):
    hidden_names = ["_b.xlsx", ".c.xlsx", "_old/d.xlsx"]
    (tmp_path / "_old").mkdir()
    for name in ["a_1.xlsx", "_notes.txt", *hidden_names]:
        (tmp_path / name).write_bytes(make_xlsx([ROW]))
    (tmp_path / "empty.xlsx").touch()
    assert_same_rows(
        Workbooks(scan_binary_files(spark, str(tmp_path)))
        .files()
        .select("file_name", "fault"),
        [
            ("a_1.xlsx", None),
            ("empty.xlsx", "empty_file"),
            *((n, "hidden_name") for n in hidden_names),
        ],
    )


def test_decoder_emits_only_requested_plants(spark):
    other_row = ("OTHER", *ROW[1:])
    workbooks = Workbooks(
        make_workbooks_df(
            spark,
            make_xlsx([ROW, other_row]),
            make_xlsx([other_row]),
            b"<html>",
            name="a.xlsx",
        )
    )
    filtered = workbooks.of_plants([ROW[0]])
    assert collect_rows(filtered.all_readings().select("plant")) == [ROW[:1]]
    assert filtered.current_readings().isEmpty()
    assert_same_rows(filtered.files(), workbooks.files())


def test_plant_prefilter_matches_all_xml_encodings_and_detects_corruption(spark):
    other_rows = [("OTHER", *ROW[1:])] * 500
    plant_encodings = [
        "GVIO",
        RawCell('t="inlineStr"><is><r><t/></r> <r><t>G</t></r> <r><t>VIO</t></r></is>'),
        RawCell('t="str"><v>&#71;V<!-- note -->I<![CDATA[O]]></v>'),
    ]
    matching = [
        make_xlsx([*other_rows, (plant, *ROW[1:])]) for plant in plant_encodings
    ]
    matching.append(
        make_xlsx(
            [(RawCell('t="s"><v>0</v>'), *ROW[1:])], shared_strings=["<t>GVIO</t>"]
        )
    )
    # Intentionally malformed workbooks.
    closing_tags = "</sheetData></worksheet>"
    corrupt = [
        make_xlsx(other_rows, sheet_end=end)
        for end in ("<row", f"<unbound:row/>{closing_tags}")
    ]
    misnumbered = make_xlsx(
        other_rows, sheet_end=f'<row r="x"/><row r="9999999999"/>{closing_tags}'
    )
    assert not FirstSheetReader(misnumbered).may_hold({"GVIO"})

    workbooks = Workbooks(make_workbooks_df(spark, *matching, *corrupt, misnumbered))
    filtered = workbooks.of_plants(["GVIO"])
    assert (
        collect_rows(filtered.all_readings().select("plant", "unit", "ts", "kwh"))
        == [READING] * 4
    )
    assert_same_rows(filtered.unreadable().select("workbook_id"), [(4,), (5,)])
    assert_same_rows(filtered.files(), workbooks.files())


def test_rearchiving_registers_only_new_workbooks(spark, tmp_path):
    archive = WorkbookArchive(spark, str(tmp_path))
    archive.add(make_workbooks_df(spark, make_xlsx([ROW]), name="a.xlsx"))
    archive.add(
        make_workbooks_df(spark, make_xlsx([ROW]), make_xlsx([ROW]), name="a.xlsx")
    )
    assert (tmp_path / "1.xlsx").read_bytes() == make_xlsx([ROW])
    assert_same_rows(
        archive.inventory().select("workbook_id", "copy_of", "is_current"),
        [(0, None, False), (1, 0, True)],
    )


@pytest.fixture
def links(spark):
    # The share ID is a dummy value.
    link = ("a.xlsx", "https://store.invalid/?id=made-up-share-id")
    return spark.createDataFrame([link, link], "file_name string, url string")


def test_download_retries_transient_failure_and_returns_workbook(links, tmp_path):
    content = make_xlsx([ROW])
    marker_file = tmp_path / "called"

    def flaky_download(url):
        response = (200, content) if marker_file.exists() else (503, None)
        marker_file.touch()
        return response

    downloaded_df = download_workbooks(
        links, backoff_seconds=0, download=flaky_download
    )
    readings_df = Workbooks(CAPACITY_WORKBOOKS.check(downloaded_df)).current_readings()
    assert collect_rows(readings_df.select("plant", "unit", "ts", "kwh")) == [READING]


def test_dead_link_fails_job_without_leaking_url(links):
    downloaded_df = download_workbooks(
        links, backoff_seconds=0, download=lambda url: (404, None)
    )
    with pytest.raises(
        PythonException, match="a.xlsx: the last status was 404"
    ) as exc_info:
        downloaded_df.collect()
    assert "made-up-share-id" not in str(exc_info.value)
