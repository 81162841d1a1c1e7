"""Schema definitions for the landed tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame


class SchemaError(ValueError):
    """A required column is missing or has the wrong type."""


@dataclass(frozen=True)
class LandedTableSchema:
    """A table's required columns and types, plus canonical column names where they differ."""

    name: str
    columns: Mapping[str, str]
    common_names: Mapping[str, str] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.columns.items())

    def check(self, rows: DataFrame) -> DataFrame:
        """Return ``rows``, or raise an error listing all schema mismatches. Allows extra columns."""
        actual_types = dict(rows.dtypes)
        errors = [
            f"{column} must be {dtype} but is {actual_types.get(column, 'absent')}"
            for column, dtype in self.columns.items()
            if actual_types.get(column) != dtype
        ]
        if errors:
            raise SchemaError(f"{self.name}: {'; '.join(errors)}")
        return rows


CAPACITY_READINGS = LandedTableSchema(
    "capacity_readings",
    {
        "codigo": "string",
        "unidad": "string",
        "fecha": "string",
        "capacidad_kwh": "double",
        "received_at": "timestamp_ntz",
    },
    {"codigo": "plant", "unidad": "unit", "fecha": "time_text", "capacidad_kwh": "kwh"},
)

COMMITMENTS = LandedTableSchema(
    "commitments",
    {
        "codigo_planta": "string",
        "unidad": "string",
        "fecha_hora": "string",
        "valor": "double",
        "received_at": "timestamp_ntz",
    },
    {
        "codigo_planta": "plant",
        "unidad": "unit",
        "fecha_hora": "time_text",
        "valor": "kwh",
    },
)

SPOT_PRICES = LandedTableSchema(
    "spot_prices",
    {
        "fecha": "string",
        "codigo_variable": "string",
        "version": "string",
        "valor": "double",
        "received_at": "timestamp_ntz",
    },
    {
        "fecha": "time_text",
        "codigo_variable": "price_variable",
        "version": "price_version",
        "valor": "price",
    },
)

_REPLY_COLUMNS = {
    "response_id": "bigint",
    "request_id": "bigint",
    "window_start": "date",
    "window_end": "date",
    "http_status": "int",
    "fetched_at": "timestamp_ntz",
    "body": "string",
}
COMMITMENT_RESPONSES = LandedTableSchema("commitment_responses", _REPLY_COLUMNS)
PRICE_RESPONSES = LandedTableSchema("price_responses", _REPLY_COLUMNS)

CAPACITY_WORKBOOKS = LandedTableSchema(
    "capacity_workbooks",
    {
        "workbook_id": "bigint",
        "file_name": "string",
        "received_at": "timestamp_ntz",
        "content": "binary",
    },
)

PORTFOLIOS = LandedTableSchema(
    "portfolios",
    {"trader_id": "bigint", "codigo_planta": "string"},
    {"codigo_planta": "plant"},
)

DELIVERY_REPLIES = LandedTableSchema(
    "delivery_replies",
    {
        "attempt_id": "bigint",
        "trader_id": "bigint",
        "report_date": "date",
        "sent_at": "timestamp_ntz",
        "auth_body": "string",
        "upload_body": "string",
    },
)
