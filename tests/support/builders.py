"""Builders for test inputs. All data passed to these helpers is synthetic."""

import io
import json
import zipfile
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gridposition.operators.normalize import harmonize_columns, normalize_feed
from gridposition.sources import schemas
from gridposition.sources.schemas import LandedTableSchema

TABLES = [
    table for table in vars(schemas).values() if isinstance(table, LandedTableSchema)
]
LANDED_AT = datetime(2024, 7, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
}


def july(day: int, hour: int | None = None) -> date | datetime:
    """Return a date in July 2024, or a datetime if ``hour`` is given."""
    return date(2024, 7, day) if hour is None else datetime(2024, 7, day, hour)


def make_arrow_table(table: LandedTableSchema, rows: Iterable[Sequence]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in table.columns.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(table.columns, row, strict=True)) for row in rows], schema
    )


def make_landed_df(
    spark: SparkSession, table: LandedTableSchema, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a DataFrame for a landed table from rows in schema column order."""
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def _make_typed_feed(
    spark: SparkSession, table: LandedTableSchema, rows: Iterable[Sequence]
) -> DataFrame:
    landed_df = make_landed_df(spark, table, [(*row, LANDED_AT)[:5] for row in rows])
    return normalize_feed(harmonize_columns(landed_df, table.common_names))


def readings(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build normalized readings from ``(plant, unit, time_text, kwh[, received_at])`` rows."""
    return _make_typed_feed(spark, schemas.COMMITMENTS, rows)


def prices(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build normalized prices from ``(time_text, variable, version, price[, received_at])``."""
    return _make_typed_feed(spark, schemas.SPOT_PRICES, rows)


def write_landing(folder: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write a landing directory and return its path. Unspecified tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table in TABLES:
        arrow_table = make_arrow_table(table, rows_by_table.get(table.name, []))
        if table is schemas.CAPACITY_READINGS:
            arrow_table = arrow_table.add_column(
                4, "unnamed_0", pa.nulls(len(arrow_table), pa.string())
            )
        pq.write_table(arrow_table, folder / f"{table.name}.parquet")
    return str(folder)


def make_response_body(*records: object) -> str:
    return json.dumps({"success": True, "result": {"records": records}})


def make_commitment_record(plant: str | None, time: str | None, kwh: object) -> dict:
    return {"CodigoPlanta": plant, "FechaHora": time, "Valor": kwh}


def make_price_record(time: str | None, price: object) -> dict:
    return {
        "Fecha": time,
        "CodigoVariable": "PPBOGReal",
        "Version": "TXR",
        "Valor": price,
    }


def make_response_row(
    response_id: int,
    request_id: int,
    body: str | None,
    status: int = 200,
    window: tuple[int, int] = (9, 10),
    fetched_at: datetime = datetime(2024, 7, 25),
) -> tuple:
    """Build a fetch log row. ``window`` is the start and end day in July 2024."""
    return (response_id, request_id, *map(july, window), status, fetched_at, body)


class RawCell(str):
    """Raw cell XML, inserted verbatim after the cell reference in the ``c`` element."""


_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
SHEET_HEADERS = ("CODIGO", "UNIDAD", "FECHA", "CAPACIDAD (Kwh)")


def _build_relationships_xml(*relationships: tuple[str, str]) -> str:
    items = "".join(
        f'<Relationship Id="r{index}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(relationships)
    )
    package_ns = "http://schemas.openxmlformats.org/package/2006/relationships"
    return f'<Relationships xmlns="{package_ns}">{items}</Relationships>'


def _build_cell_xml(ref_attr: str, value: object) -> str:
    if isinstance(value, RawCell):
        return f"<c {ref_attr} {value}</c>"
    if isinstance(value, str):
        return f'<c {ref_attr} t="inlineStr"><is><t>{escape(value)}</t></is></c>'
    return f"<c {ref_attr}><v>{value}</v></c>"


def make_xlsx(
    rows: Iterable[Sequence],
    headers: Sequence = SHEET_HEADERS,
    header_row: int = 6,
    uses_1904: bool = False,
    shared_strings: Sequence[str] = (),
    positions: bool = True,
    sheet_end: str = "</sheetData></worksheet>",
) -> bytes:
    """Build a workbook with ``rows`` in its first sheet (``sheet2.xml``). None omits the cell."""
    row_elements = []
    for row_number, row in enumerate(
        [*[["preamble"]] * (header_row - 1), headers, *rows], 1
    ):
        cells = "".join(
            _build_cell_xml(
                f'r="{"ABCDEFGH"[column]}{row_number}"' if positions else "", value
            )
            for column, value in enumerate(row)
            if value is not None
        )
        row_elements.append(
            f'<row r="{row_number}">{cells}</row>'
            if positions
            else f"<row>{cells}</row>"
        )
    sheet_start = f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>'
    items = "".join(f"<si>{item}</si>" for item in shared_strings)
    parts = {
        "_rels/.rels": _build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("worksheet", "worksheets/sheet1.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><workbookPr date1904="{uses_1904:d}"/>'
            '<sheets><sheet name="a" sheetId="2" r:id="r0"/><sheet name="b" sheetId="1" r:id="r1"/>'
            "</sheets></workbook>"
        ),
        "xl/worksheets/sheet1.xml": f"{sheet_start}</sheetData></worksheet>",
        "xl/worksheets/sheet2.xml": sheet_start + "".join(row_elements) + sheet_end,
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{items}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(zipfile.ZipInfo(name), text, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()
