"""Suggest exclusion rules for erroneous and test cases that still reach the report.

A *keyword* (column ``mark``) is a word that mostly occurs in excluded titles. A *phrase* is a
unigram or bigram from a title that passes the rules. A *variant* (column ``spelling``) is a phrase
that is a keyword with different casing, truncated or split in two.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.learning.terms import LETTER, words
from casetide.operators.rules import RuleSet, any_of
from casetide.operators.skew import join_to_unique
from casetide.sources.folders import materialize
from casetide.sources.tables import CASES

MIN_KEYWORD_LENGTH = 4
MIN_KEYWORD_CASES = 3
MIN_EXCLUDED_SHARE = 0.5
MIN_PRECISION = 0.9


def exclusion_rule_suggestions(spark: SparkSession, source: str) -> DataFrame:
    """Find keywords that flag unwanted titles and suggest patterns for variants the rules miss.

    Each variant is evaluated as a pattern against all passing titles. It is suggested unless it
    matches inside other words too often, such as "test" in a street name.

    Each row has the rule columns, the keyword (``mark``), its supporting excluded cases
    (``n_excluded``), the cases the rule would exclude (``n_cases``), how many of those no existing
    proposed rule covers (``n_new``), and an example title.
    """
    titles = materialize(
        _summarize_titles(CASES.read(spark, source), RuleSet.read(spark, source))
    )
    title_phrases = titles.where("passes").withColumn(
        "phrase", F.explode(_extract_phrases("title"))
    )
    phrases = materialize(
        title_phrases.groupBy("phrase").agg(F.sum("n").alias("n_spelt"))
    )
    variants = materialize(
        _find_keyword_variants(phrases, _find_exclusion_keywords(titles))
    )
    suggestions = _evaluate_variants(variants, phrases, title_phrases).where(
        f"n_spelt >= {MIN_PRECISION} * n_cases"
    )
    return suggestions.join(titles, "title_id").selectExpr(
        "'title' AS column_name",
        "'%' || spelling || '%' AS match_pattern",
        "false AS trimmed",
        "mark",
        "n_excluded",
        "n_cases",
        "n_new",
        "title AS example",
    )


def _summarize_titles(cases: DataFrame, rules: RuleSet) -> DataFrame:
    """Count cases per title and flag whether it passes active rules and matches proposed ones."""
    is_covered = any_of(rule.matches() for rule in rules.on("title", active=False))
    title_counts = (
        cases.groupBy("title").agg(F.count_distinct("case_id").alias("n")).dropna()
    )
    return title_counts.withColumns(
        {
            "title_id": F.sha1("title"),
            "passes": rules.passes("title"),
            "is_covered": is_covered,
        }
    )


def _extract_phrases(column: str) -> Column:
    # Keep a leading bracket, since it distinguishes a keyword from a substring of a longer word.
    unigrams = F.regexp_extract_all(column, F.lit(rf"[(\[]?{LETTER}+"), 0)
    bigrams = F.regexp_extract_all(
        column, F.lit(f"(?<!{LETTER})(?=({LETTER}++[ -]{LETTER}+))"), 1
    )
    return F.array_union(unigrams, bigrams)


def _find_exclusion_keywords(titles: DataFrame) -> DataFrame:
    return (
        titles.select(
            "n", "passes", F.explode(words("title", MIN_KEYWORD_LENGTH)).alias("mark")
        )
        .groupBy("mark")
        .agg(F.expr("sum(if(passes, 0, n)) AS n_excluded"), F.sum("n").alias("n"))
        .where(f"n_excluded >= greatest({MIN_KEYWORD_CASES}, {MIN_EXCLUDED_SHARE} * n)")
    )


def _find_keyword_variants(phrases: DataFrame, keywords: DataFrame) -> DataFrame:
    """Match phrases to prefixes covering over half a keyword, keeping the most frequent keyword."""
    prefixes = (
        keywords.selectExpr(
            "*", "explode(sequence(int(length(mark) / 2) + 1, length(mark))) AS kept"
        )
        .groupBy(F.expr("left(mark, kept) AS letters"))
        .agg(F.expr("max((n_excluded, mark)) AS best"))
    )
    return (
        phrases.withColumn("letters", F.lower(F.translate("phrase", "([ -", "")))
        .join(prefixes, "letters")
        # A phrase more frequent than its keyword is an ordinary word with the same prefix.
        .where("n_spelt <= best.n_excluded")
        .selectExpr("phrase AS spelling", "best.mark", "best.n_excluded", "n_spelt")
    )


def _evaluate_variants(
    variants: DataFrame, phrases: DataFrame, title_phrases: DataFrame
) -> DataFrame:
    """Add each variant's matching case counts and its most frequent matching ``title_id``."""
    hashed_phrases = title_phrases.selectExpr(
        "title_id", "n", "is_covered", "sha1(phrase) AS phrase_id"
    )
    return (
        join_to_unique(
            hashed_phrases,
            materialize(_find_variants_in_phrases(phrases, variants)),
            "phrase_id",
        )
        .selectExpr("title_id", "n", "is_covered", "inline(spellings)")
        .distinct()
        .groupBy(*variants.columns)
        .agg(
            F.sum("n").alias("n_cases"),
            F.expr("sum(if(is_covered, 0, n)) AS n_new"),
            F.expr("max_by(title_id, (n, title_id)) AS title_id"),
        )
    )


def _find_variants_in_phrases(phrases: DataFrame, variants: DataFrame) -> DataFrame:
    """Collect the variants each ``phrase_id`` contains into ``spellings``, omitting non-matches.

    If a title contains a variant, so does one of its phrases. Joining on substrings of the distinct
    phrases therefore tests every pattern against every title without a cross join. Only substrings
    with the same length as some variant are generated.
    """
    lengths = variants.agg(F.collect_set(F.length("spelling"))).scalar()
    substrings = (
        phrases.select(
            "phrase", F.sha1("phrase").alias("phrase_id"), lengths.alias("sizes")
        )
        .selectExpr(
            "*", "explode(filter(sizes, size -> size <= length(phrase))) AS size"
        )
        .selectExpr("*", "explode(sequence(1, length(phrase) - size + 1)) AS start")
        .selectExpr("phrase_id", "substr(phrase, start, size) AS spelling")
    )
    matches = F.collect_set(F.struct(*variants.columns)).alias("spellings")
    return (
        join_to_unique(substrings, variants, "spelling")
        .groupBy("phrase_id")
        .agg(matches)
    )
