"""Case volume aggregations by week, case type and class code."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casetide.defaults import FIRST_DAY, LAST_DAY
from casetide.functions.dates import (
    WEEKS_PER_YEAR,
    as_date,
    date_literal,
    date_of,
    get_monday_bounds,
    week_start,
)
from casetide.functions.text import matches_regex
from casetide.operators.frames import union_by_name
from casetide.operators.rules import RuleSet
from casetide.operators.screening import build_case_facts, build_listings
from casetide.operators.series import fill_gaps, build_week_spine
from casetide.sources.register import Register
from casetide.sources.tables import CASES

BASELINE_WEEKS = 8
CLASS_CODE_PATTERN = r"[0-9]{2}\.[0-9]{2}\.[0-9]{2}"


def weekly_counts_by_type(
    spark: SparkSession,
    source: str,
    first_day: date | str = FIRST_DAY,
    last_day: date | str = LAST_DAY,
) -> DataFrame:
    """Count reportable cases per type and week, with rolling four-week and prior-year counts."""
    first_week, last_week = get_monday_bounds(as_date(first_day), as_date(last_day))
    start = first_week - timedelta(weeks=WEEKS_PER_YEAR)
    listings = build_listings(
        Register.read(spark, source).dated(), RuleSet.read(spark, source)
    )

    # Cases outside the period are not counted, but their types still get zero-filled weeks.
    week = week_start(F.col("case_date"))
    in_period = week.between(date_literal(start), date_literal(last_week))
    counts = listings.groupBy(
        "case_type",
        F.when(in_period, week).otherwise(date_literal(start)).alias("week_start"),
    ).agg(F.count_distinct(F.when(in_period, F.col("case_id"))).alias("n_cases"))

    window = Window.partitionBy("case_type").orderBy("week_start")
    return (
        fill_gaps(counts, ["case_type"], "week_start", start, last_week, step_days=7)
        .withColumn("n_four_weeks", F.sum("n_cases").over(window.rowsBetween(-3, 0)))
        .withColumn("n_year_before", F.lag("n_cases", WEEKS_PER_YEAR).over(window))
        .where(F.col("week_start") >= date_literal(first_week))
    )


def weekly_volume_anomalies(
    spark: SparkSession,
    source: str,
    first_day: date | str = FIRST_DAY,
    last_day: date | str = LAST_DAY,
) -> DataFrame:
    """Flag weeks whose case count is more than twice or less than half the baseline.

    The baseline is the median of the preceding eight weeks, so the first eight weeks of the period
    are omitted.
    """
    first_week, last_week = get_monday_bounds(as_date(first_day), as_date(last_day))
    week = week_start(date_of("case_ts")).alias("week_start")
    cases = CASES.read(spark, source).select("case_id", week)
    counts = (
        union_by_name([cases, build_week_spine(spark, first_week, last_week)])
        .where(
            F.col("week_start").between(
                date_literal(first_week), date_literal(last_week)
            )
        )
        .groupBy("week_start")
        .agg(F.count_distinct("case_id").alias("n"))
    )
    flag_expr = """
        CASE WHEN n_cases > 2 * usual THEN 'surge' WHEN n_cases < usual / 2 THEN 'drop'
             ELSE 'normal' END"""
    return (
        counts.withColumn("age", F.expr(f"explode(sequence(0, {BASELINE_WEEKS}))"))
        .groupBy(F.expr("date_add(week_start, 7 * age) AS week_start"))
        .agg(
            F.expr("min_by(n, age) AS n_cases"),
            F.expr("median(if(age > 0, n, NULL)) AS usual"),
        )
        .where(
            F.col("week_start")
            >= date_literal(first_week + timedelta(weeks=BASELINE_WEEKS))
        )
        .where(F.col("week_start") <= date_literal(last_week))
        .withColumn("flag", F.expr(flag_expr))
    )


def class_code_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Count all and reportable cases per year, overall and at the three class code levels.

    Cases with a missing or malformed code are counted under ``unknown`` at level 1.
    """
    # An integer code lets the per-case aggregation use a hash aggregate; a string forces a sort.
    code = F.trim("class_code")
    digits = F.when(
        matches_regex(code, CLASS_CODE_PATTERN),
        F.replace(code, F.lit(".")).try_cast("int"),
    )
    register = Register.read(spark, source).dated()
    rules = RuleSet.read(spark, source)
    leaf_counts = (
        build_case_facts(register, rules, of_cases={"digits": digits})
        .groupBy(F.year("case_ts").alias("year"), "digits")
        .agg(
            F.count("*").alias("n_cases"),
            F.count_if("reportable").alias("n_reportable"),
        )
    )
    leaf_expr = "format_string('%02d.%02d.%02d', digits DIV 10000, digits DIV 100 % 100, digits % 100)"
    levels_expr = """
        CASE WHEN digits IS NULL THEN array('all', 'unknown')
             ELSE array('all', left(leaf, 2), left(leaf, 5), leaf) END"""
    return (
        leaf_counts.selectExpr("*", f"{leaf_expr} AS leaf")
        .selectExpr("*", f"posexplode({levels_expr}) AS (level, code)")
        .groupBy("year", "level", "code")
        .agg(
            F.sum("n_cases").alias("n_cases"),
            F.sum("n_reportable").alias("n_reportable"),
        )
    )
