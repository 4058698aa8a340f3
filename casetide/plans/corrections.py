"""Apply the change data capture (CDC) feed to the register and report on its effects."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.defaults import FIRST_DAY, REPORT_END, RUN_DATE
from casetide.functions.dates import as_date, in_range, midnight
from casetide.operators.changes import (
    CASE_STATES,
    QUARANTINED_CHANGES,
    STATE_ORDER,
    changes_to_states,
    get_initial_states,
    latest_states,
    filter_newer_states,
    get_invalid_changes,
)
from casetide.operators.frames import union_by_name
from casetide.operators.narrowing import prefilter_by_keys
from casetide.operators.rules import RuleSet
from casetide.operators.screening import (
    REPORT_ORDER,
    case_passes_rules,
    get_cases_with_valid_details,
    build_report_rows,
)
from casetide.operators.skew import join_lookup
from casetide.operators.timeline import Timeline
from casetide.sources.folders import materialize, new_temp_path
from casetide.sources.register import Register
from casetide.sources.tables import CASE_CHANGES, CASE_VALUE_COLUMNS, CASES
from casetide.sources.versions import StoredTable


def case_changes_merge(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes into the stored case table and return its active rows.

    The latest change per case takes precedence. Only new or changed cases are upserted, so the
    merge is idempotent. Changes with a null or unknown ``op`` go to a quarantine table.
    """
    output = output or new_temp_path(spark, "merge")
    changes = CASE_CHANGES.read(spark, source)
    StoredTable(spark, output, QUARANTINED_CHANGES, ["change_id"]).upsert(
        get_invalid_changes(changes).distinct()
    )
    target = StoredTable(spark, output, CASE_STATES, ["case_id"])
    cases = CASES.read(spark, source)
    if target.versions():
        # Existing cases are updated only through the change feed, so only their IDs are shuffled.
        new_ids = (
            cases.select("case_id")
            .distinct()
            .join(target.read(), "case_id", "left_anti")
        )
        cases = join_lookup(cases, materialize(new_ids), "case_id", "left_semi")
    states = latest_states(
        union_by_name([get_initial_states(cases), changes_to_states(changes)])
    )
    target.upsert(filter_newer_states(states, target.read()))
    active_cases = target.read().where("NOT deleted")
    return active_cases.selectExpr(
        "case_id", *CASE_VALUE_COLUMNS, "change_id AS last_change_id"
    )


def case_version_history(spark: SparkSession, source: str) -> DataFrame:
    """Return every version of each case with its validity period (SCD Type 2).

    No-op changes do not create a new version.
    """
    cases = CASES.read(spark, source)
    changes = CASE_CHANGES.read(spark, source)
    states = union_by_name([get_initial_states(cases), changes_to_states(changes)])
    tracked_values = F.struct("deleted", *CASE_VALUE_COLUMNS)
    versions = (
        Timeline.of(states, "case_id", STATE_ORDER, drop_hot_copies=True)
        .scan(last_before={"previous": tracked_values})
        .where(~tracked_values.eqNullSafe(F.col("previous")))
        .scan(
            sum_before={"n_earlier": F.lit(1)},
            first_after={"valid_to": F.col("changed_at")},
        )
    )
    return versions.rows.selectExpr(
        "case_id",
        "int(n_earlier + 1) AS version",
        *CASE_VALUE_COLUMNS,
        "deleted",
        "changed_at AS valid_from",
        "valid_to",
    )


def report_corrections(spark: SparkSession, source: str) -> DataFrame:
    """Return the cases that later changes added to, withdrew from or amended in the reports."""
    changes = CASE_CHANGES.read(spark, source)
    rules = RuleSet.read(spark, source)
    register = Register(
        *prefilter_by_keys(changes, ["case_id"], *Register.read(spark, source).tables)
    )
    report_values = _reported_values(rules)
    before = register.cases.groupBy("case_id").agg(F.first(report_values).alias("old"))
    after = latest_states(changes_to_states(changes))
    changed_cases = (
        after.select("case_id", report_values.alias("new"))
        .join(before, "case_id", "left")
        .where("NOT old <=> new")
    )
    correction_expr = """
        CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'withdrawn' ELSE 'amended' END"""
    return changed_cases.join(
        get_cases_with_valid_details(register, rules), "case_id"
    ).selectExpr(
        "case_id",
        f"{correction_expr} AS correction",
        "old.day AS old_date",
        "new.day AS new_date",
    )


def case_report_as_of(
    spark: SparkSession,
    source: str,
    as_of: date | str = RUN_DATE,
    date_from: date | str = FIRST_DAY,
    date_to: date | str = REPORT_END,
) -> DataFrame:
    """Build a point-in-time case report from the register with corrections applied.

    Only rows loaded and changes made by 00:00 on ``as_of`` are included. Use a past date to see
    what a report should have contained, or a future date to include all corrections.
    """
    register = Register.read(spark, source)
    as_of_ts = midnight(as_date(as_of))
    cases, info, fields = (
        df.where(F.col("loaded_at") <= as_of_ts) for df in register.tables
    )
    changes = CASE_CHANGES.read(spark, source).where(F.col("changed_at") <= as_of_ts)
    # Any change supersedes the initial state, so out-of-range initial states can be filtered early.
    in_date_range = in_range(date_from, date_to)
    candidate_ids = union_by_name(
        df.where(in_date_range).select("case_id") for df in (cases, changes)
    )
    info, fields, changes = prefilter_by_keys(
        candidate_ids, ["case_id"], info, fields, changes
    )
    states = latest_states(
        union_by_name(
            [get_initial_states(cases.where(in_date_range)), changes_to_states(changes)]
        )
    )
    snapshot = Register(states.where(in_date_range), info, fields)
    return build_report_rows(snapshot, RuleSet.read(spark, source)).orderBy(
        *REPORT_ORDER
    )


def _reported_values(rules: RuleSet) -> Column:
    """Return a struct of case-level report values, or null if the case fails the rules or has no date."""
    report_values = F.expr(
        "struct(date(case_ts) AS day, trim(case_no) AS case_no, trim(title) AS title)"
    )
    return F.when(
        case_passes_rules(rules) & F.col("case_ts").isNotNull(), report_values
    )
