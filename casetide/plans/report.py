"""The case report and its intermediate steps that can be run standalone."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.defaults import FIRST_DAY, REPORT_END
from casetide.functions.dates import date_of
from casetide.functions.text import display_address
from casetide.operators.frames import union_by_name
from casetide.operators.rules import STANDARD_RULES, RuleSet
from casetide.operators.screening import REPORT_ORDER, build_report_rows
from casetide.operators.skew import left_join_salted
from casetide.sources.register import Register
from casetide.sources.tables import CASE_FIELDS, CASES


def case_report(
    spark: SparkSession,
    source: str,
    date_from: date | str = FIRST_DAY,
    date_to: date | str = REPORT_END,
    rules: RuleSet = STANDARD_RULES,
) -> DataFrame:
    """List the building cases in a date range, excluding administrative, erroneous and test cases.

    Rows are cleaned, deduplicated and sorted by date. The range ends at 00:00 of ``date_to``.
    """
    register = Register.read(spark, source).between(date_from, date_to)
    return build_report_rows(register, rules).orderBy(*REPORT_ORDER)


def case_report_ignore_case(
    spark: SparkSession,
    source: str,
    date_from: date | str = FIRST_DAY,
    date_to: date | str = REPORT_END,
) -> DataFrame:
    """Build the case report with filters that emulate a case-insensitive database collation.

    Only the filters ignore letter case and trailing spaces. Output values keep their spelling.
    """
    return case_report(
        spark, source, date_from, date_to, replace(STANDARD_RULES, ignore_case=True)
    )


def case_detail_join(spark: SparkSession, source: str) -> DataFrame:
    """Return a cleaned, unfiltered join of each case to all its info and field row combinations.

    Cases without info or field rows are retained, with ``has_info`` or ``has_field`` false.
    """
    register = Register.read(spark, source)
    joined = left_join_salted(
        "case_id",
        register.cases.select("case_id", "case_no", "case_ts", "title"),
        register.info.selectExpr("case_id", "case_type", "address", "true AS has_info"),
        register.fields.selectExpr(
            "case_id", "field_name", "field_value", "true AS has_field"
        ),
    )
    return joined.select(
        "case_id",
        F.trim("case_no").alias("case_no"),
        date_of("case_ts").alias("case_date"),
        F.trim("case_type").alias("case_type"),
        display_address(F.col("address")).alias("address"),
        F.trim("title").alias("title"),
        "field_name",
        "field_value",
        F.expr("has_info IS TRUE AS has_info"),
        F.expr("has_field IS TRUE AS has_field"),
    )


def field_rule_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate the user field rules: a case passes with no fields or at least one accepted value."""
    is_accepted = STANDARD_RULES.passes("field_value").alias("is_accepted")
    cases = CASES.read(spark, source).selectExpr("case_id", "true AS is_case")
    fields = CASE_FIELDS.read(spark, source).select("case_id", is_accepted)
    verdict_expr = """
        CASE WHEN n_fields = 0 THEN 'no fields'
             WHEN n_accepted > 0 THEN 'accepted'
             ELSE 'rejected' END"""
    return (
        union_by_name([cases, fields])
        .groupBy("case_id")
        .agg(
            F.bool_or("is_case").alias("is_case"),
            F.count("is_accepted").alias("n_fields"),
            F.count_if("is_accepted").alias("n_accepted"),
        )
        .where("is_case")
        .selectExpr("case_id", "n_fields", "n_accepted", f"{verdict_expr} AS verdict")
        .withColumn("kept", F.col("verdict") != "rejected")
    )
