"""Parse the generators' capacity workbooks.

Python workers only unzip the files and extract raw cells; Spark handles type conversion and
version selection. Workbooks are not splittable, so parallelism depends on the number of files.
Memory per workbook is bounded by the XLSX limit of about a million rows per sheet.
"""

from collections.abc import Collection, Iterator
from functools import cached_property, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, inline, lit, struct, when
from pyspark.sql.pandas.types import from_arrow_type

from gridposition.functions.quantities import nan_to_null, parse_decimal
from gridposition.functions.times import from_excel_serial, parse_time
from gridposition.operators.groups import ensure_parallelism
from gridposition.operators.normalize import truncate_to_day
from gridposition.sources.xlsx import Cell, FirstSheetReader, Row
from gridposition.storage.scratch import checkpoint_to_parquet

# Sheet layout: five rows of preamble, then these headers in any order. UNIDAD is optional.
HEADER_ROW = 6
HEADERS = ("CODIGO", "UNIDAD", "FECHA", "CAPACIDAD (Kwh)")
_OPTIONAL_HEADER = "UNIDAD"
# Matches paths that Spark's file scans skip because a component starts with "." or "_".
HIDDEN_PATH_PATTERN = r"(?:\A|/)(?:\.|_[^/=]*(?:/|$))"

_RAW_ROW_TYPE = pa.struct(
    [
        ("sheet_row", pa.int32()),
        ("plant", pa.string()),
        ("unit", pa.string()),
        ("time_text", pa.string()),
        ("time_number", pa.float64()),
        ("kwh_text", pa.string()),
        ("kwh_number", pa.float64()),
    ]
)
_SHEET_TYPE = pa.struct(
    [
        ("fault", pa.string()),
        ("uses_1904", pa.bool_()),
        ("rows", pa.list_(_RAW_ROW_TYPE)),
    ]
)


def _cell_if_type(expected_type: type, cell: Cell) -> Cell:
    return cell if isinstance(cell, expected_type) else None


def _find_header_columns(rows: Iterator[Row]) -> list[int | None] | None:
    """Consume rows through the header row and return the column index of each of ``HEADERS``.

    Returns None if a required header is missing. Columns are matched by header only, so the empty
    spacer column and any extra columns are ignored.
    """
    row_number, header_cells = next(
        (row for row in rows if row[0] >= HEADER_ROW), (None, {})
    )
    first_column_by_header = {
        header: column for column, header in reversed(header_cells.items())
    }
    has_required_headers = all(
        header in first_column_by_header
        for header in HEADERS
        if header != _OPTIONAL_HEADER
    )
    if row_number != HEADER_ROW or not has_required_headers:
        return None
    return [first_column_by_header.get(header) for header in HEADERS]


def _build_raw_row(
    row_number: int, plant: Cell, unit: Cell, time: Cell, kwh: Cell
) -> tuple:
    return (
        row_number,
        _cell_if_type(str, plant),
        _cell_if_type(str, unit),
        _cell_if_type(str, time),
        _cell_if_type(float, time),
        _cell_if_type(str, kwh),
        _cell_if_type(float, kwh),
    )


def _read_sheet(content: bytes | None, plants: Collection[str] | None) -> dict:
    if not content:
        return {"fault": "empty_file"}
    try:
        sheet = FirstSheetReader(content)
        rows = sheet.rows()
        columns = _find_header_columns(rows)
        if columns is None:
            return {"fault": "missing_headers"}
        if plants is not None and not sheet.may_hold(plants):
            rows = ()
        raw_rows = [
            _build_raw_row(row_number, *map(cells.get, columns))
            for row_number, cells in rows
            if plants is None or cells.get(columns[0]) in plants
        ]
    except MemoryError:
        raise
    except Exception:
        # A corrupt ZIP archive or malformed XML can raise almost any exception type.
        return {"fault": "not_xlsx"}
    return {"uses_1904": sheet.uses_1904, "rows": raw_rows}


def _read_sheets(
    batches: Iterator[pa.RecordBatch], plants: Collection[str] | None
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        metadata = batch.drop_columns("content")
        for index, content in enumerate(batch["content"]):
            sheet = pa.array([_read_sheet(content.as_py(), plants)], _SHEET_TYPE)
            yield metadata.slice(index, 1).append_column("sheet", sheet)


def parse_workbooks(
    workbooks: DataFrame, plants: Collection[str] | None = None
) -> DataFrame:
    """Replace ``content`` with the sheet's raw ``rows``, its date system, and a ``fault``.

    The fault is empty_file, not_xlsx, missing_headers, or null for a readable workbook. If
    ``plants`` is given, rows for other plants are filtered out during parsing, and a sheet that
    contains none of the given plants is only checked for corruption.
    """
    metadata = workbooks.drop("content")
    schema = metadata.withColumn(
        "sheet", lit(None).cast(from_arrow_type(_SHEET_TYPE))
    ).schema
    read_sheets = partial(
        _read_sheets, plants=None if plants is None else frozenset(plants)
    )
    return workbooks.mapInArrow(read_sheets, schema).select(
        *metadata.columns, "sheet.*"
    )


def extract_sheet_readings(parsed_workbooks: DataFrame) -> DataFrame:
    """Extract capacity readings from parsed workbooks, dropping rows with no usable value."""
    raw_rows = parsed_workbooks.select(
        "workbook_id", "received_at", "uses_1904", inline("rows")
    )
    ts = coalesce(
        from_excel_serial(col("time_number"), col("uses_1904")),
        parse_time(col("time_text")),
    )
    kwh = coalesce(nan_to_null(col("kwh_number")), parse_decimal(col("kwh_text")))
    readings = raw_rows.select(
        "workbook_id",
        "sheet_row",
        "plant",
        "unit",
        "time_text",
        ts.alias("ts"),
        kwh.alias("kwh"),
        "received_at",
    )
    return truncate_to_day(
        readings.na.drop(how="all", subset=["plant", "unit", "ts", "kwh"])
    )


def arrival_sort_key() -> Column:
    """Return a sort key that orders workbooks from first to last received."""
    return struct("received_at", "workbook_id")


def current_versions(files: DataFrame) -> DataFrame:
    """Return the ``workbook_id`` of the latest readable workbook for each file name."""
    return (
        files.where(col("fault").isNull())
        .groupBy("file_name")
        .agg(F.max(arrival_sort_key())["workbook_id"].alias("workbook_id"))
        .select("workbook_id")
    )


class Workbooks:
    """Views over received workbooks. Each workbook is parsed once and reused across views.

    Args:
        workbooks: The raw files, or the output of ``parse_workbooks``.
        plants: If given, readings for other plants may be omitted.
    """

    def __init__(
        self, workbooks: DataFrame, plants: Collection[str] | None = None
    ) -> None:
        self._workbooks = workbooks
        self._plants = plants

    @cached_property
    def _opened(self) -> DataFrame:
        if "content" not in self._workbooks.columns:
            return self._workbooks
        files = self._workbooks.select(
            "workbook_id", "file_name", "received_at", "content"
        )
        return checkpoint_to_parquet(
            parse_workbooks(ensure_parallelism(files, "workbook_id"), self._plants),
            "sheets",
        )

    def of_plants(self, plants: Collection[str] | None) -> "Workbooks":
        """Return the same workbooks, allowing readings outside ``plants`` to be omitted."""
        return Workbooks(self._workbooks, plants)

    def files(self) -> DataFrame:
        """Return each workbook's metadata and ``fault``, without its content.

        A file that a folder scan skipped because of its name has the fault hidden_name.
        """
        is_hidden = (col("fault") == "empty_file") & col("file_name").rlike(
            HIDDEN_PATH_PATTERN
        )
        fault = when(is_hidden, "hidden_name").otherwise(col("fault"))
        return self._opened.select(
            "workbook_id", "file_name", "received_at", fault.alias("fault")
        )

    def readable(self) -> DataFrame:
        """Return the valid XLSX files that have the required headers in the expected row."""
        return self.files().where(col("fault").isNull())

    def unreadable(self) -> DataFrame:
        """Return the files that could not be parsed, each with its ``fault``."""
        return self.files().where(col("fault").isNotNull())

    def all_readings(self) -> DataFrame:
        """Return the readings from all readable workbooks, including superseded versions."""
        return extract_sheet_readings(self._opened)

    def current_readings(self) -> DataFrame:
        """Return the readings from the latest readable workbook for each file name."""
        current_ids = current_versions(self.files())
        return extract_sheet_readings(
            self._opened.join(current_ids, "workbook_id", "semi")
        )
