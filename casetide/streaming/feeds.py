"""Streaming jobs for user fields, the case change feed and intake queue elements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.operators.changes import (
    CASE_STATES,
    IS_VALID_OP,
    QUARANTINED_CHANGES,
    STATE_ORDER,
    changes_to_states,
    get_invalid_changes,
)
from casetide.operators.frames import union_by_name
from casetide.operators.intake import (
    INTAKE_QUEUE,
    OUTCOME_TABLES,
    validate_intake,
    get_pending_elements,
)
from casetide.operators.rules import STANDARD_RULES
from casetide.sources.folders import new_temp_path
from casetide.sources.tables import (
    CASE_CHANGES,
    CASE_FIELDS,
    CASE_VALUE_COLUMNS,
    QUEUE_ELEMENTS,
    Table,
)
from casetide.sources.versions import StoredTable
from casetide.streaming.runner import AVAILABLE_NOW, TriggerConfig, cached, run_stream

FIELD_VERDICTS = Table(
    "field_verdicts",
    {
        "case_id": "string",
        "n_fields": "bigint",
        "first_seen_at": "timestamp_ntz",
        "accepted_at": "timestamp_ntz",
        "verdict": "string",
    },
)


def stream_field_verdicts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each case's user field verdict, flagging cases accepted only after a later load."""
    output = output or new_temp_path(spark, "stream")
    verdict_table = StoredTable(spark, output, FIELD_VERDICTS, ["case_id"])
    accepted_at = F.when(STANDARD_RULES.passes("field_value"), F.col("loaded_at"))
    verdict_expr = """
        CASE WHEN accepted_at IS NULL THEN 'rejected'
             WHEN accepted_at > first_seen_at THEN 'accepted later'
             ELSE 'accepted' END"""
    verdicts = (
        CASE_FIELDS.read_stream(spark, source, pace.files_per_batch)
        .groupBy("case_id")
        .agg(
            F.count("*").alias("n_fields"),
            F.min("loaded_at").alias("first_seen_at"),
            F.min(accepted_at).alias("accepted_at"),
        )
        .withColumn("verdict", F.expr(verdict_expr))
    )
    run_stream(
        verdicts,
        f"{output}/progress/field_verdicts",
        pace,
        verdict_table.upsert,
        "update",
    )
    return verdict_table.read()


def stream_changes_upsert(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the change feed into a table of each case's latest state, including deletes.

    Streaming state holds each case's latest change, so late and duplicate changes are handled
    safely. Changes with a null or unknown ``op`` go to a quarantine table.
    """
    output = output or new_temp_path(spark, "stream")
    state_table = StoredTable(spark, output, CASE_STATES, ["case_id"])
    quarantine_table = StoredTable(spark, output, QUARANTINED_CHANGES, ["change_id"])

    def upsert_changes(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df) as changes:
            quarantine_table.upsert(get_invalid_changes(changes), label)
            state_table.upsert(changes_to_states(changes), label)

    # Group each invalid change separately, so it neither supersedes a valid one nor gets dropped.
    latest_changes = (
        CASE_CHANGES.read_stream(spark, source, pace.files_per_batch)
        .groupBy("case_id", F.expr(f"if({IS_VALID_OP}, NULL, change_id) AS set_aside"))
        .agg(
            F.max_by(F.struct(*CASE_CHANGES.columns), F.struct(*STATE_ORDER)).alias(
                "change"
            )
        )
        .select("change.*")
    )
    run_stream(
        latest_changes, f"{output}/progress/changes", pace, upsert_changes, "update"
    )
    return state_table.read().select(
        "case_id", "change_id", "deleted", *CASE_VALUE_COLUMNS
    )


def stream_queue_outcomes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Validate incoming intake elements and route each to the accepted or quarantine table.

    Returns the number of elements per day and outcome, counted from those two tables.
    """
    output = output or new_temp_path(spark, "stream")
    tables = {
        status: StoredTable(spark, output, table)
        for status, table in OUTCOME_TABLES.items()
    }

    def route_by_status(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df) as outcomes:
            for status, table in tables.items():
                table.append(outcomes.where(F.col("status") == status), label)

    elements = QUEUE_ELEMENTS.read_stream(spark, source, pace.files_per_batch)
    validated_elements = validate_intake(get_pending_elements(elements, INTAKE_QUEUE))
    run_stream(
        validated_elements, f"{output}/progress/queue_outcomes", pace, route_by_status
    )
    return (
        union_by_name(table.read() for table in tables.values())
        .groupBy(
            F.expr("date(created_at) AS day"),
            F.expr("coalesce(message, 'done') AS outcome"),
        )
        .agg(F.count("*").alias("n_elements"))
    )
