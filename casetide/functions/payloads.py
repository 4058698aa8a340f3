"""Strict JSON parsing for queue element payloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_payload_fields(df: DataFrame, *fields: str) -> DataFrame:
    """Add ``payload_ok`` and a string column for each requested field of ``payload``.

    ``payload_ok`` is true if the payload is a single valid JSON object. A field is null if the
    payload is invalid, or if the field is missing or not a string.
    """
    # Spark ignores anything after the first JSON value. To detect trailing content, wrap the
    # payload in an array and append a sentinel, which is the second item only if there is none.
    sentinel = F.xxhash64("payload")
    wrapped = F.concat(
        F.lit("["), "payload", F.lit(',{"_seal":'), sentinel, F.lit("}]")
    )
    fields_ddl = ", ".join(f"`{name}`: variant" for name in (*fields, "_seal"))
    parsed = df.withColumn(
        "_items", F.from_json(wrapped, f"array<struct<{fields_ddl}>>", STRICT_JSON)
    )

    body = F.get("_items", 0)
    trailer = F.get("_items", 1)
    is_object = body.isNotNull() & trailer["_seal"].try_cast("bigint").eqNullSafe(
        sentinel
    )
    # Any JSON value can be cast to string, but only JSON strings can be cast to binary.
    field_columns = {
        name: F.when(is_object, body[name].try_cast("binary").cast("string"))
        for name in fields
    }
    return parsed.withColumns({"payload_ok": is_object, **field_columns}).drop("_items")
