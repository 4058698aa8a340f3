"""Normalize addresses to one canonical form per site (street, house number and postcode)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.operators.frames import union_by_name
from casetide.operators.graph import resolve_chains
from casetide.operators.skew import find_hot_keys, join_to_unique
from casetide.operators.spelling import find_one_edit_pairs
from casetide.sources.folders import materialize
from casetide.sources.tables import CASE_INFO

# Captures street and house number, then optional postcode and town, skipping any text in between.
ADDRESS_PARTS = r"\A([^0-9]+?) ?([0-9]+[a-z]?)\b(?:.*? ([0-9]{4})\b ?(.*))?"

# Matches from the first opening parenthesis through the last closing one, or to the end if unclosed.
REMARK = r"(?s)\((.*\)|.*)"

# Maps decomposed Unicode letters (base letter plus combining mark) to their composed forms.
COMPOSED_LETTERS = {
    "a\N{COMBINING RING ABOVE}": "å",
    "e\N{COMBINING ACUTE ACCENT}": "é",
}

# A misspelled street has few house numbers and is less frequent than the correct spelling. On a
# high-volume street a typo can recur at many numbers, but is then far rarer than the correct spelling.
MAX_TYPO_NUMBERS = 2
MIN_TYPO_RATIO = 2
MIN_RECURRING_TYPO_RATIO = 100


def address_canonical_forms(spark: SparkSession, source: str) -> DataFrame:
    """Map every address variant to one canonical address per site.

    Case and whitespace are normalized; floors and parenthesized remarks are removed. A missing town
    is imputed if the house, or failing that the street, appears in exactly one town. A rare street
    one edit away from a common one in the same town is corrected to that street. An unknown street
    without a town is also corrected if exactly one street one edit away has its house number.
    Ambiguous values are not imputed: such addresses stay without a town, and placeholders get a null
    canonical address.
    """
    address_counts = (
        CASE_INFO.read(spark, source)
        .dropna(subset="address")
        .groupBy("address")
        .count()
    )
    addresses = _with_postcodes(
        _with_known_streets(materialize(_parse_addresses(address_counts)))
    )
    # "aa" is the older spelling of "å".
    street_key = F.expr("coalesce(postcode, '') || ' ' || replace(street, 'aa', 'å')")
    addresses = materialize(addresses.withColumn("street_key", street_key))

    towns = (
        addresses.where("town != ''")
        .groupBy("postcode", "town")
        .agg(F.sum("count").alias("n"))
    )
    towns = towns.groupBy("postcode").agg(
        F.expr("max_by(town, (n, town)) AS usual_town")
    )
    canonical_expr = """
        initcap(right_street) || ' ' || upper(number)
        || coalesce(', ' || postcode, '') || coalesce(' ' || initcap(usual_town), '')"""
    return (
        join_to_unique(
            addresses, _resolve_canonical_streets(addresses), "street_key", "left"
        )
        # Safe to broadcast: postcodes have four digits, so there are at most 10,000 towns.
        .join(F.broadcast(towns), "postcode", "left").selectExpr(
            "address",
            f"{canonical_expr} AS canonical_address",
            "(street_corrected OR street_found) IS TRUE AS street_corrected",
            "town_restored",
            "count AS n_rows",
        )
    )


def _parse_addresses(addresses: DataFrame) -> DataFrame:
    text = F.lower(F.regexp_replace("address", REMARK, " "))
    for decomposed, composed in COMPOSED_LETTERS.items():
        text = F.replace(text, F.lit(decomposed), F.lit(composed))
    normalized = addresses.withColumn(
        "plain", F.trim(F.regexp_replace(text, r"[\s\p{Z},]+", " "))
    )

    def extract_group(index: int) -> Column:
        return F.nullif(F.regexp_extract("plain", ADDRESS_PARTS, index), F.lit(""))

    part_names = "street", "number", "postcode", "town"
    return normalized.withColumns(
        {name: extract_group(i) for i, name in enumerate(part_names, 1)}
    ).drop("plain")


def _with_known_streets(addresses: DataFrame) -> DataFrame:
    """Correct ``street`` for addresses with both a typo and no town, flagged in ``street_found``.

    The other steps miss these: typos are matched within a town, and towns are imputed by exact street.
    """
    has_postcode = F.bool_or(F.col("postcode").isNotNull()).alias("is_known")
    streets = addresses.where("street IS NOT NULL").groupBy("street").agg(has_postcode)
    candidates = (
        find_one_edit_pairs(streets.withColumn("area", F.lit("")), "street", "area")
        .where("a.is_known != b.is_known")
        .groupBy(F.expr("if(a.is_known, b.street, a.street) AS street"))
        .agg(F.expr("collect_list(if(a.is_known, a.street, b.street)) AS near"))
    )
    known_houses = addresses.where("postcode IS NOT NULL").selectExpr(
        "street AS known", "number"
    )
    matches = (
        join_to_unique(
            addresses.where("postcode IS NULL"), materialize(candidates), "street"
        )
        .select("address", "number", F.explode("near").alias("known"))
        .join(known_houses.distinct(), ["known", "number"])
        .groupBy("address")
        .agg(F.expr("if(count(*) = 1, min(known), NULL) AS known"))
    )
    corrected_cols = {
        "street": F.coalesce("known", "street"),
        "street_found": F.isnotnull("known"),
    }
    return materialize(
        addresses.join(matches, "address", "left")
        .withColumns(corrected_cols)
        .drop("known")
    )


def _with_postcodes(addresses: DataFrame) -> DataFrame:
    """Impute a missing ``postcode`` where it is unambiguous, and flag it in ``town_restored``."""
    addresses = addresses.withColumn("house", F.expr("street || ' ' || number"))
    no_postcode = addresses.where("postcode IS NULL")
    hot_keys = {key: find_hot_keys(no_postcode, key) for key in ("house", "street")}
    for key in hot_keys:
        unique_postcode = F.expr(
            f"if(min(postcode) = max(postcode), min(postcode), NULL) AS of_{key}"
        )
        no_postcode = join_to_unique(
            no_postcode,
            addresses.groupBy(key).agg(unique_postcode),
            key,
            "left",
            hot_keys[key],
        )
    imputed = no_postcode.withColumn("postcode", F.coalesce("of_house", "of_street"))
    return union_by_name(
        [
            addresses.where("postcode IS NOT NULL").withColumn(
                "town_restored", F.lit(False)
            ),
            imputed.withColumn("town_restored", F.col("postcode").isNotNull()),
        ]
    ).drop("house", "of_house", "of_street")


def _resolve_canonical_streets(addresses: DataFrame) -> DataFrame:
    """Map each ``street_key`` to its canonical name (``right_street``) and flag typo corrections."""
    streets = materialize(
        addresses.where("street IS NOT NULL")
        .groupBy("street_key")
        .agg(
            F.sum("count").alias("n_rows"),
            F.count_distinct("number").alias("n_numbers"),
            F.expr("max_by(street, (count, street)) AS right_street"),
        )
    )
    streets_by_area = streets.selectExpr(
        "*",
        "substring_index(street_key, ' ', 1) AS area",
        "substr(street_key, length(area) + 2) AS name",
    )
    min_ratio = f"if(rare.n_numbers > {MAX_TYPO_NUMBERS}, {MIN_RECURRING_TYPO_RATIO}, {MIN_TYPO_RATIO})"
    typos = (
        find_one_edit_pairs(streets_by_area, "name", "area")
        .selectExpr(
            "if(a.n_rows < b.n_rows, a, b) rare", "if(a.n_rows < b.n_rows, b, a) common"
        )
        .where(f"rare.n_rows * {min_ratio} <= common.n_rows")
        .groupBy(F.col("rare.street_key").alias("node"))
        .agg(
            F.expr(
                "max_by(common.street_key, (common.n_rows, common.street_key)) AS target"
            )
        )
    )
    corrections = resolve_chains(typos).selectExpr("node AS street_key", "target")
    canonical_names = streets.selectExpr("street_key AS right_key", "right_street")
    return (
        streets.select("street_key")
        .join(corrections, "street_key", "left")
        .withColumn("right_key", F.coalesce("target", "street_key"))
        .join(canonical_names, "right_key")
        .selectExpr(
            "street_key", "right_street", "target IS NOT NULL AS street_corrected"
        )
    )
