"""Validate queue elements. Invalid ones are marked FAILED without raising or blocking the rest."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetide.functions.dates import parse_iso_date
from casetide.functions.payloads import with_payload_fields
from casetide.functions.text import is_blank
from casetide.sources.tables import Table

INTAKE_QUEUE = "case_intake"
REQUEST_QUEUE = "report_request"
QUEUE_ORDER = ("created_at", "element_id")

_ELEMENT = {"element_id": "bigint", "created_at": "timestamp_ntz", "status": "string"}
ACCEPTED_ELEMENTS = Table(
    "accepted_elements",
    {**_ELEMENT, "case_id": "string", "case_date": "date", "address": "string"},
)
QUARANTINED_ELEMENTS = Table(
    "quarantined_elements", {**_ELEMENT, "payload": "string", "message": "string"}
)
OUTCOME_TABLES = {"DONE": ACCEPTED_ELEMENTS, "FAILED": QUARANTINED_ELEMENTS}


def get_pending_elements(elements_df: DataFrame, queue_name: str) -> DataFrame:
    """Return the queue's unclaimed elements (status NEW)."""
    return elements_df.where(
        (F.col("queue_name") == queue_name) & (F.col("status") == "NEW")
    )


def with_status(validated_df: DataFrame) -> DataFrame:
    """Set ``status`` to FAILED if ``message`` holds a validation error, otherwise DONE."""
    return validated_df.withColumn(
        "status", F.expr("if(message IS NULL, 'DONE', 'FAILED')")
    )


def validate_payload(elements_df: DataFrame) -> DataFrame:
    """Check the payload is an object, as all queues require, and set ``status`` and ``message``."""
    error_message = F.when(~F.col("payload_ok"), "bad payload")
    return with_status(
        with_payload_fields(elements_df).withColumn("message", error_message)
    ).drop("payload_ok")


def validate_intake(elements_df: DataFrame) -> DataFrame:
    """Set ``status`` and ``message``, and add ``case_id``, ``case_date`` and ``address``."""
    parsed_df = with_payload_fields(elements_df, "case_id", "case_date", "address")
    typed_df = parsed_df.withColumn("case_date", parse_iso_date(F.col("case_date")))
    error_message = (
        F.when(~F.col("payload_ok"), "bad payload")
        .when(is_blank(F.col("case_id")), "missing key")
        .when(F.col("case_date").isNull(), "bad date")
        .when(is_blank(F.col("address")), "missing address")
    )
    return with_status(typed_df.withColumn("message", error_message)).drop("payload_ok")


def validate_requests(elements_df: DataFrame) -> DataFrame:
    """Set ``status`` and ``message``, and add the requested ``date_from`` and ``date_to``."""
    date_cols = "date_from", "date_to"
    parsed_df = with_payload_fields(elements_df, *date_cols)
    typed_df = parsed_df.withColumns(
        {name: parse_iso_date(F.col(name)) for name in date_cols}
    )
    error_message = F.when(~F.col("payload_ok"), "bad payload").when(
        F.expr("date_from IS NULL OR date_to IS NULL"), "bad date"
    )
    return with_status(typed_df.withColumn("message", error_message)).drop("payload_ok")
