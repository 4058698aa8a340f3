"""Analyze why cases are excluded from the report and how effective the exclusion rules are."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casetide.functions.dates import date_of, week_start
from casetide.operators.frames import union_by_name
from casetide.operators.rules import RuleSet, match_rules, get_rule_inputs
from casetide.operators.screening import build_case_facts, is_info_reportable
from casetide.sources.register import Register
from casetide.sources.tables import EXCLUSION_RULES

SAMPLE_SIZE = 20
WHITESPACE_CHARS = " \t\r\n"

# Exclusion reasons in reporting order, each with its predicate on the case facts.
EXCLUSION_REASONS = {
    "date": "case_ts IS NULL",
    "class_code": "NOT class_code_ok",
    "fields": "NOT fields_ok",
    "no_info": "NOT has_info",
    "case_type": "has_info AND NOT case_type_ok",
    "title": "NOT title_ok",
    "address": "case_type_ok AND NOT info_ok",
}
FUNNEL_STAGES = {
    "after_class_code": "class_code_ok",
    "after_fields": "fields_ok",
    "after_info": "has_info",
    "after_case_type": "case_type_ok",
    "after_title": "title_ok",
    "after_address": "info_ok",
}


def case_exclusion_reasons(spark: SparkSession, source: str) -> DataFrame:
    """Return all exclusion reasons for each case excluded from the report."""
    facts_df = build_case_facts(
        Register.read(spark, source), RuleSet.read(spark, source)
    )
    reason_exprs = ", ".join(
        f"if({predicate}, '{reason}', NULL)"
        for reason, predicate in EXCLUSION_REASONS.items()
    )
    return facts_df.where("case_ts IS NULL OR NOT reportable").selectExpr(
        "case_id",
        f"coalesce({reason_exprs}) AS first_reason",
        f"concat_ws(',', {reason_exprs}) AS reasons",
    )


def exclusion_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Count the cases remaining after each report filter, per week."""
    facts_df = build_case_facts(
        Register.read(spark, source), RuleSet.read(spark, source)
    )
    predicates = list(FUNNEL_STAGES.values())
    stage_counts = (
        F.expr(f"count_if({' AND '.join(predicates[:stage])}) AS {name}")
        for stage, name in enumerate(FUNNEL_STAGES, start=1)
    )
    week = week_start(date_of("case_ts")).alias("week_start")
    return facts_df.groupBy(week).agg(F.count("*").alias("n_cases"), *stage_counts)


def exclusion_rule_hits(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows and cases that each rule matches, to identify unused and redundant rules.

    ``n_only`` counts the rows that no other active rule matches.
    """
    matches_df = match_rules(
        get_rule_inputs(Register.read(spark, source)), RuleSet.read(spark, source)
    )
    return (
        union_by_name(
            [
                matches_df,
                EXCLUSION_RULES.read(spark, source).select("rule_id", "active"),
            ]
        )
        .groupBy("rule_id", "active")
        .agg(
            F.count("case_id").alias("n_rows"),
            F.count_distinct("case_id").alias("n_cases"),
            F.expr("count_if(n_active = int(active)) AS n_only"),
        )
    )


def proposed_rule_impact(spark: SparkSession, source: str) -> DataFrame:
    """Count the reportable cases that each inactive rule would exclude if enabled individually.

    All proposed rules are evaluated in a single pass: each adds a flag indicating whether the case
    has a row that passes the current filters and does not match the proposed rule.
    """
    rules = RuleSet.read(spark, source)
    proposed_rules = {
        f"spared{index}": rule
        for index, rule in enumerate(rules.rules)
        if not rule.active
    }

    def build_pass_flags(
        passes_current_filters: Column, *column_names: str
    ) -> dict[str, Column]:
        return {
            flag: passes_current_filters & ~rule.matches()
            for flag, rule in proposed_rules.items()
            if rule.column_name in column_names
        }

    facts_df = build_case_facts(
        Register.read(spark, source),
        rules,
        of_cases=build_pass_flags(F.lit(True), "class_code", "title"),
        of_info=build_pass_flags(is_info_reportable(rules), "case_type"),
        of_fields=build_pass_flags(rules.passes("field_value"), "field_value"),
    )
    impacts = (
        F.expr(
            f"({rule.rule_id:d}L, count_if(NOT {flag if flag in facts_df.columns else 'true'}))"
        )
        for flag, rule in proposed_rules.items()
    )
    impacts = F.array(*impacts).cast("array<struct<rule_id: bigint, n_lost: bigint>>")
    return (
        facts_df.where("reportable")
        .agg(F.count("*").alias("n_reportable"), impacts.alias("impacts"))
        .selectExpr("n_reportable", "inline(impacts)")
        .select("rule_id", "n_reportable", "n_lost")
    )


def rule_near_misses(spark: SparkSession, source: str) -> DataFrame:
    """Find values that pass an active rule only due to letter case or surrounding whitespace."""
    rules = RuleSet.read(spark, source).active
    normalized_value = F.lower(F.btrim("value", F.lit(WHITESPACE_CHARS)))
    passing_inputs = {
        name: df.where(rules.passes(name, F.col("value"))).withColumn(
            "loose", normalized_value
        )
        for name, df in get_rule_inputs(Register.read(spark, source)).items()
    }
    normalized_rules = (
        replace(
            rule,
            match_pattern=rule.match_pattern.lower().strip(WHITESPACE_CHARS),
            trimmed=False,
        )
        for rule in rules.rules
    )
    return (
        match_rules(passing_inputs, RuleSet(tuple(normalized_rules)), tested="loose")
        .groupBy("rule_id", "value")
        .agg(F.count("*").alias("n_rows"), F.count_distinct("case_id").alias("n_cases"))
    )


def excluded_review_sample(
    spark: SparkSession, source: str, size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return a deterministic sample of the cases each active rule matches, for manual review.

    Cases are sampled in hash order. Spark takes each task's first ``size`` rows before the
    shuffle, so a rule with many matches does not send them all to one task.
    """
    rule_inputs = get_rule_inputs(Register.read(spark, source))
    rules = RuleSet.read(spark, source)
    population_df = (
        match_rules(rule_inputs, rules.active).select("rule_id", "case_id").distinct()
    )
    counts_df = population_df.groupBy("rule_id").agg(F.count("*").alias("n_population"))
    sample_window = Window.partitionBy("rule_id").orderBy("lot", "case_id")
    return (
        population_df.withColumn("lot", F.expr("md5(concat(rule_id, ':', case_id))"))
        .withColumn("pick", F.row_number().over(sample_window))
        .where(F.col("pick") <= size)
        .join(counts_df, "rule_id")
        .select("rule_id", "case_id", "pick", "n_population")
    )
