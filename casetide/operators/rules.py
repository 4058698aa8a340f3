"""Data-driven exclusion rules, compiled into predicates that are evaluated during the scan."""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.operators.frames import union_by_name
from casetide.sources.register import Register
from casetide.sources.tables import EXCLUSION_RULES

MAX_RULES = 5_000
"""Rules are handwritten and embedded in the query plan, so larger rule tables are rejected."""


@dataclass(frozen=True)
class Rule:
    """Matches a column's entire value against a pattern.

    ``%`` matches any sequence of characters, and all other characters are literal. If ``trimmed``
    is set, leading and trailing spaces are removed from the value first. Inactive rules are
    proposals.
    """

    column_name: str
    match_pattern: str
    trimmed: bool = False
    active: bool = True
    rule_id: int | None = None

    def matches(self, value: Column | None = None) -> Column:
        """Return whether ``value`` (default: the rule's column) matches, or null if it is null."""
        value = F.col(self.column_name) if value is None else value
        return matches_like_pattern(
            F.trim(value) if self.trimmed else value, self.match_pattern
        )


@dataclass(frozen=True)
class RuleSet:
    """A collection of rules and their string comparison mode.

    ``ignore_case`` emulates a case-insensitive database collation: case is always ignored, and
    trailing spaces are ignored for patterns without ``%``.
    """

    rules: tuple[Rule, ...]
    ignore_case: bool = False

    @classmethod
    def read(cls, spark: SparkSession, source: str) -> Self:
        """Load rules from the source's ``exclusion_rules`` table."""
        rows = EXCLUSION_RULES.read(spark, source).take(MAX_RULES + 1)
        if len(rows) > MAX_RULES:
            raise ValueError(
                f"{EXCLUSION_RULES.name} holds more than {MAX_RULES} rules"
            )
        rules = (Rule(**row.asDict()) for row in rows)
        return cls(tuple(sorted(rules, key=lambda rule: rule.rule_id)))

    @property
    def active(self) -> Self:
        """A copy of this rule set with only the active rules."""
        return replace(self, rules=tuple(rule for rule in self.rules if rule.active))

    def on(self, column_name: str, active: bool | None = None) -> list[Rule]:
        """Return the rules for a column, optionally filtered by ``active``."""
        return [
            rule
            for rule in self.rules
            if rule.column_name == column_name and active in (None, rule.active)
        ]

    def passes(self, column_name: str, value: Column | None = None) -> Column:
        """Check that a value is non-null and matches no active rule for the column. Never null."""
        value = F.col(column_name) if value is None else value
        rules, like_value, exact_value = self.on(column_name, active=True), value, value
        if self.ignore_case:
            rules = [_normalize_rule(rule) for rule in rules]
            like_value, exact_value = F.lower(value), F.rtrim(F.lower(value))
        predicates = [
            rule.matches(like_value) for rule in rules if "%" in rule.match_pattern
        ]
        for trimmed in (False, True):
            literals = [
                rule.match_pattern
                for rule in rules
                if "%" not in rule.match_pattern and rule.trimmed == trimmed
            ]
            if literals:
                predicates.append(
                    (F.trim(exact_value) if trimmed else exact_value).isin(literals)
                )
        return value.isNotNull() & ~any_of(predicates)


# Report exclusions: administrative subjects, categories and case types, plus the titles that staff
# use to mark planning, referred, erroneously created and test cases.
STANDARD_RULES = RuleSet(
    (
        Rule("class_code", "02.00.20"),
        Rule("class_code", "01.02.05"),
        Rule("class_code", "01.04.00"),
        Rule("field_value", "Aktindsigt"),
        Rule("field_value", "Juridisk"),
        Rule("field_value", "Adresser"),
        Rule("case_type", "Stikprøvekontrol"),
        Rule("case_type", "Aktindsigt"),
        Rule("case_type", "Klagesager JUR"),
        Rule("case_type", "Klagesager BYG"),
        Rule("case_type", "Henvist til ny ansøgningstype i BOM%"),
        Rule("title", "Plansager", trimmed=True),
        Rule("title", "%HENVIST TIL%ANSØGNINGSTYPE%"),
        Rule("title", "%Fejloprettet%"),
        Rule("title", "%testsag%"),
        Rule("title", "BBR Erhvervsindsats", trimmed=True),
    )
)


def matches_like_pattern(value: Column, pattern: str) -> Column:
    """Return whether the entire value matches a LIKE pattern whose only wildcard is ``%``."""
    if "%" not in pattern:
        return value == pattern
    prefix, *middle, suffix = pattern.split("%")
    middle = [segment for segment in middle if segment]
    predicate = value.startswith(prefix) if prefix else value.isNotNull()
    if suffix:
        predicate &= value.endswith(suffix)
    for segment in middle:
        predicate &= value.contains(segment)
    if bool(prefix) + len(middle) + bool(suffix) > 1:
        # The regex runs only on values that contain every segment. Atomic groups match each one at
        # its first occurrence, which prevents catastrophic backtracking on long values.
        middle_regex = "".join(f"(?>.*?{re.escape(segment)})" for segment in middle)
        predicate &= value.rlike(
            rf"(?s)\A{re.escape(prefix)}{middle_regex}.*{re.escape(suffix)}\z"
        )
    return predicate


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, using a balanced tree to limit expression depth."""
    conditions = list(conditions)
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    mid = len(conditions) // 2
    return any_of(conditions[:mid]) | any_of(conditions[mid:])


def get_rule_inputs(register: Register) -> dict[str, DataFrame]:
    """Return a DataFrame of ``case_id`` and ``value`` for each column that rules can target."""
    tables = {
        "class_code": register.cases,
        "title": register.cases,
        "case_type": register.info,
        "field_value": register.fields,
    }
    return {
        name: df.selectExpr("case_id", f"{name} AS value")
        for name, df in tables.items()
    }


def match_rules(
    inputs: Mapping[str, DataFrame], rules: RuleSet, tested: str = "value"
) -> DataFrame:
    """Emit each row from :func:`get_rule_inputs` once per rule that matches its ``tested`` column.

    Adds ``rule_id``, ``active`` and ``n_active``, the number of active rules that match the row.
    """

    def match_column(column_name: str) -> DataFrame:
        column_rules = rules.on(column_name)
        predicates = [rule.matches(F.col(tested)) for rule in column_rules]
        rule_structs = (
            F.expr(f"({rule.rule_id:d}L, {rule.active})") for rule in column_rules
        )
        match_array = F.array(*map(F.when, predicates, rule_structs))
        outcomes = match_array.cast("array<struct<rule_id: bigint, active: boolean>>")
        # Most rows match no rule, so drop them without building the array.
        matched = F.when(any_of(predicates), F.array(outcomes))
        return inputs[column_name].select("*", F.explode(matched).alias("outcomes"))

    n_active = "size(filter(outcomes.active, is_active -> is_active)) AS n_active"
    matches_df = union_by_name(map(match_column, inputs)).selectExpr(
        "*", n_active, "inline(outcomes)"
    )
    return matches_df.where("rule_id IS NOT NULL").drop("outcomes")


def _normalize_rule(rule: Rule) -> Rule:
    pattern = rule.match_pattern.lower()
    return replace(
        rule, match_pattern=pattern if "%" in pattern else pattern.rstrip(" ")
    )
