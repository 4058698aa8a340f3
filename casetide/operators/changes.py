"""Change data capture for the register, modelled as a sequence of states per case.

States are ordered by ``changed_at``, then ``change_id``. Both are null for the initial load, so it
sorts first. A deleted case keeps a tombstone state so that an older, late-arriving change cannot
restore it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetide.sources.tables import CASE_CHANGES, CASE_VALUE_COLUMNS, Table

STATE_ORDER = ("changed_at", "change_id")
STATE = (*STATE_ORDER, "deleted", *CASE_VALUE_COLUMNS)
IS_VALID_OP = "(op IN ('insert', 'update', 'delete')) IS TRUE"

CASE_STATES = Table(
    "case_states",
    {
        "case_id": "string",
        "changed_at": "timestamp_ntz",
        "change_id": "bigint",
        "deleted": "boolean",
        **CASE_VALUE_COLUMNS,
    },
)
QUARANTINED_CHANGES = Table("quarantined_changes", CASE_CHANGES.columns)


def get_invalid_changes(changes_df: DataFrame) -> DataFrame:
    """Return changes whose ``op`` is null or unknown."""
    return changes_df.where(f"NOT ({IS_VALID_OP})")


def get_initial_states(cases_df: DataFrame) -> DataFrame:
    """Convert each row of ``cases_df`` to its initial state."""
    null_order_cols = (
        "CAST(NULL AS timestamp_ntz) AS changed_at",
        "CAST(NULL AS bigint) AS change_id",
    )
    return cases_df.selectExpr(
        "case_id", *null_order_cols, "false AS deleted", *CASE_VALUE_COLUMNS
    )


def changes_to_states(changes_df: DataFrame) -> DataFrame:
    """Return the state after each valid change. Value columns are null for deletes."""
    value_exprs = (
        f"if(op = 'delete', NULL, {name}) AS {name}" for name in CASE_VALUE_COLUMNS
    )
    return changes_df.where(IS_VALID_OP).selectExpr(
        "case_id", *STATE_ORDER, "op = 'delete' AS deleted", *value_exprs
    )


def latest_states(states: DataFrame) -> DataFrame:
    """Return each case's latest state. With partial aggregation, a task emits one row per case."""
    latest = F.expr(
        f"max_by(struct({', '.join(STATE)}), struct({', '.join(STATE_ORDER)}))"
    )
    return (
        states.groupBy("case_id")
        .agg(latest.alias("state"))
        .select("case_id", "state.*")
    )


def get_deleted_cases(changes_df: DataFrame) -> DataFrame:
    """Return the ``case_id`` of each case whose latest valid change is a delete."""
    is_deleted = F.max_by("deleted", F.struct(*STATE_ORDER)).alias("deleted")
    latest_df = changes_to_states(changes_df).groupBy("case_id").agg(is_deleted)
    return latest_df.where("deleted").select("case_id")


def filter_newer_states(states: DataFrame, current_df: DataFrame) -> DataFrame:
    """Drop states no newer than the case's current state. Both inputs have one row per case."""
    version = F.struct(*STATE_ORDER)
    versions_df = current_df.select(
        F.col("case_id").alias("known_id"), version.alias("reached")
    )
    is_stale = (F.col("case_id") == F.col("known_id")) & (version <= F.col("reached"))
    return states.join(versions_df, is_stale, "left_anti")
