"""Parse file host responses into delivery receipts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from gridposition.functions.json_text import parse_json_object
from gridposition.functions.times import parse_time
from gridposition.sinks.hosts import SUCCESS

ACCEPTED = "accepted"
NOT_AUTHORISED = "not_authorised"
RECEIPT_COLUMNS = ["outcome", "upload_status", "registered_at"]


def has_credentials(auth_body: Column) -> Column:
    """Return whether a login response contains both an access token and an account ID."""
    data = parse_json_object(
        auth_body, "data struct<access_token: string, account_id: string>"
    )["data"]
    return data["access_token"].isNotNull() & data["account_id"].isNotNull()


def with_receipt(attempts: DataFrame) -> DataFrame:
    """Replace ``logged_in`` and ``upload_body`` with the receipt columns.

    The outcome is ``not_authorised`` if the login failed, ``unknown`` if the status is missing or
    unparseable, and otherwise ``accepted`` or ``rejected``.
    """
    receipt = parse_json_object(col("upload_body"), "_status string, _datetime string")
    status = col("receipt._status")
    outcome = (
        when(~col("logged_in"), NOT_AUTHORISED)
        .when(status.isNull(), "unknown")
        .when(status == SUCCESS, ACCEPTED)
        .otherwise("rejected")
    )
    return (
        attempts.withColumn("receipt", when(col("logged_in"), receipt))
        .withColumns(
            {
                "outcome": outcome,
                "upload_status": status,
                "registered_at": parse_time(col("receipt._datetime")),
            }
        )
        .drop("logged_in", "upload_body", "receipt")
    )
