"""Select reportable cases and build the report rows.

A case is reportable if its subject code and title pass the rules, one of its info rows has an
address and a passing type, and it has no user fields or at least one with a passing value.
Joining the three tables directly would fan out rows, so each is aggregated per case first.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetide.functions.dates import date_of
from casetide.functions.text import display_address
from casetide.operators.frames import alias_columns, union_by_name
from casetide.operators.rules import RuleSet
from casetide.operators.skew import find_hot_keys, join_to_unique
from casetide.sources.folders import materialize
from casetide.sources.register import Register
from casetide.sources.tables import Table

REPORT = Table(
    "report",
    {
        "case_no": "string",
        "case_date": "date",
        "case_type": "string",
        "address": "string",
        "title": "string",
    },
)
REPORT_ORDER = ("case_date", "case_no", "case_type", "address", "title")

# Column headers shown to report recipients.
REPORT_HEADERS = {
    "case_no": "Sagsnummer",
    "case_date": "Sagsdato",
    "case_type": "Sagsart",
    "address": "Adresse",
    "title": "Titel",
}

# Aggregate expression for each fact over a case's unioned rows; a column is null in other tables' rows.
FACTS = {
    "case_ts": "max(case_ts)",
    "loaded_at": "max(loaded_at)",
    "class_code_ok": "max(class_code_ok)",
    "title_ok": "max(title_ok)",
    "has_info": "max(case_type_ok) IS NOT NULL",
    "case_type_ok": "max(case_type_ok) IS TRUE",
    "info_ok": "max(case_type_ok AND has_address) IS TRUE",
    "info_ok_at": "min(info_at) FILTER (WHERE case_type_ok AND has_address)",
    "fields_ok": "max(field_ok) IS NOT FALSE",
    "fields_at": "min(field_at)",
    "fields_ok_at": "min(field_at) FILTER (WHERE field_ok)",
}


def case_passes_rules(rules: RuleSet) -> Column:
    """Return a predicate for ``cases`` rows that pass the class code and title rules."""
    return rules.passes("class_code") & rules.passes("title")


def is_info_reportable(rules: RuleSet) -> Column:
    """Return a predicate for ``case_info`` rows that can appear on the report."""
    return rules.passes("case_type") & F.col("address").isNotNull()


def build_case_facts(
    register: Register,
    rules: RuleSet,
    of_cases: dict[str, Column] | None = None,
    of_info: dict[str, Column] | None = None,
    of_fields: dict[str, Column] | None = None,
) -> DataFrame:
    """Return one row per case with the result of each report check.

    Columns in addition to ``case_id``, ``case_ts``, ``loaded_at`` and ``reportable``:

    - ``class_code_ok``, ``title_ok``: the value passes the rules.
    - ``has_info``; ``case_type_ok``: any type passes; ``info_ok``: any info row is reportable.
    - ``fields_ok``: there are no field rows, or at least one value passes.
    - ``info_ok_at``, ``fields_at``, ``fields_ok_at``: load times of the first reportable info row,
      the first field row and the first passing field row.

    The ``of_*`` arguments add columns, each the maximum of an expression over the case's rows in
    that table. The tables are unioned and aggregated once, with partial aggregation before the
    shuffle, so there is no join and cases with many rows cause no skew. Unused facts are pruned.
    """
    extra_cols = of_cases or {}, of_info or {}, of_fields or {}
    loaded_at = F.col("loaded_at")
    base_cols = (
        {
            "case_ts": F.col("case_ts"),
            "loaded_at": loaded_at,
            "class_code_ok": rules.passes("class_code"),
            "title_ok": rules.passes("title"),
        },
        {
            "case_type_ok": rules.passes("case_type"),
            "has_address": F.col("address").isNotNull(),
            "info_at": loaded_at,
        },
        {"field_ok": rules.passes("field_value"), "field_at": loaded_at},
    )
    unioned = union_by_name(
        table.select("case_id", *alias_columns(base | extra))
        for table, base, extra in zip(register.tables, base_cols, extra_cols)
    )
    agg_exprs = FACTS | {name: f"max({name})" for extra in extra_cols for name in extra}
    return (
        unioned.groupBy("case_id")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()))
        .where("title_ok IS NOT NULL")
        .withColumn(
            "reportable", F.expr("class_code_ok AND title_ok AND info_ok AND fields_ok")
        )
    )


def get_cases_with_valid_details(register: Register, rules: RuleSet) -> DataFrame:
    """Return each ``case_id`` whose info and field rows pass, even if it is not in ``cases``."""
    info = register.info.where(is_info_reportable(rules)).selectExpr(
        "case_id", "true AS info_ok"
    )
    fields = register.fields.select(
        "case_id", rules.passes("field_value").alias("field_ok")
    )
    is_valid = F.expr(f"max(info_ok) AND {FACTS['fields_ok']} AS ok")
    return (
        union_by_name([info, fields])
        .groupBy("case_id")
        .agg(is_valid)
        .where("ok")
        .select("case_id")
    )


def get_cases_rejected_by_fields(fields: DataFrame, rules: RuleSet) -> DataFrame:
    """Return the ``case_id`` of each case that has user fields, but none with a passing value."""
    field_checks = fields.groupBy("case_id").agg(
        F.bool_or(rules.passes("field_value")).alias("ok")
    )
    return field_checks.where("NOT ok").select("case_id")


def build_listings(register: Register, rules: RuleSet) -> DataFrame:
    """Return the report columns, ``case_id`` and ``case_ts`` per reportable case and info row.

    The result may contain duplicates; :func:`build_report_rows` removes them.
    """
    rejected = get_cases_rejected_by_fields(register.fields, rules).selectExpr(
        "case_id", "true AS rejected"
    )
    if hot_keys := find_hot_keys(register.info, "case_id"):
        # Hot keys are joined separately; materialize to avoid scanning the largest table twice.
        rejected = materialize(rejected)
    # Spark would push an anti join below the deduplication and shuffle all the duplicates.
    cases = (
        register.cases.where(case_passes_rules(rules))
        .selectExpr(
            "case_id", "case_ts", "trim(case_no) AS case_no", "trim(title) AS title"
        )
        .dropDuplicates(["case_id"])
        .join(rejected, "case_id", "left")
        .where("rejected IS NULL")
        .drop("rejected")
    )
    info = register.info.where(is_info_reportable(rules)).select(
        "case_id",
        F.trim("case_type").alias("case_type"),
        display_address(F.col("address")).alias("address"),
    )
    listings = join_to_unique(info, cases, "case_id", hot=hot_keys)
    return listings.withColumn("case_date", date_of("case_ts"))


def build_report_rows(register: Register, rules: RuleSet) -> DataFrame:
    """Return the unordered report rows, deduplicated within and across cases."""
    return build_listings(register, rules).selectExpr(*REPORT.columns).distinct()
