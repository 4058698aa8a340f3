"""Jobs that identify cases at the same site."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.functions.text import address_key
from casetide.operators.frames import union_by_name
from casetide.operators.graph import group_by_shared_links
from casetide.operators.skew import find_hot_keys, join_to_unique
from casetide.operators.spelling import find_one_edit_pairs
from casetide.operators.timeline import Timeline
from casetide.sources.folders import materialize
from casetide.sources.tables import CASE_FIELDS, CASE_INFO, CASES

PARCEL_FIELD = "Matrikel"
RECENT_DAYS = 365


def with_address_key(info: DataFrame) -> DataFrame:
    """Add ``address_key`` to the info rows, dropping addresses without a digit as invalid."""
    address = F.col("address")
    return info.where(address.rlike("[0-9]")).withColumn(
        "address_key", address_key(address)
    )


def address_case_history(spark: SparkSession, source: str) -> DataFrame:
    """Return the previous case and prior case counts (total and past year) per case and address.

    Each case emits two events on its address's timeline: one when it opens and one when it leaves
    the lookback period. The past-year count is the difference between two running counts, which
    avoids a sliding window and scales to any number of cases per address.
    """
    addresses = with_address_key(CASE_INFO.read(spark, source))
    cases = (
        CASES.read(spark, source)
        .groupBy("case_id")
        .agg(F.max("case_ts").alias("case_ts"))
    )
    site_cases = join_to_unique(
        addresses.select("case_id", "address_key"), cases.dropna(), "case_id"
    )
    expiry = f"CAST(date_add(date(case_ts), {RECENT_DAYS + 1}) AS timestamp_ntz)"
    # Materialize if there are hot keys, since splitting them into blocks scans the rows repeatedly.
    hot_keys = find_hot_keys(addresses, "address_key")
    site_cases = (
        materialize(site_cases.distinct()) if hot_keys else site_cases.distinct()
    )
    events = site_cases.selectExpr(
        "address_key",
        "case_id",
        f"stack(2, case_ts, true, {expiry}, false) AS (moment, opens)",
    )
    timeline = Timeline.of(
        events, "address_key", ("moment", "opens", "case_id"), hot_keys
    ).scan(
        sum_before={
            "n_earlier": F.expr("int(opens)"),
            "n_past_year": F.expr("if(opens, 1, -1)"),
        },
        last_before={"previous": F.expr("if(opens, struct(case_id, moment), NULL)")},
    )
    return timeline.rows.where("opens").selectExpr(
        "address_key",
        "case_id",
        "n_earlier",
        "previous.case_id AS previous_case_id",
        "datediff(date(moment), date(previous.moment)) AS days_since_previous",
        "n_past_year",
    )


def address_spelling_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Find address pairs that differ by one edit in the street name, which can hide repeat cases."""
    addresses = (
        with_address_key(CASE_INFO.read(spark, source))
        .groupBy("address_key")
        .agg(F.count_distinct("case_id").alias("n_cases"))
        .withColumn("street", F.regexp_extract("address_key", "[^0-9]*", 0))
        .selectExpr(
            "street", "substr(address_key, length(street) + 1) AS rest", "n_cases"
        )
    )
    structs = (
        f"struct({side}.street || {side}.rest AS key, {side}.n_cases)" for side in "ab"
    )
    pairs = find_one_edit_pairs(addresses, "street", "rest")
    return pairs.selectExpr(
        f"sort_array(array({', '.join(structs)})) AS pair"
    ).selectExpr(
        "pair[0].key AS key_a",
        "pair[1].key AS key_b",
        "pair[0].n_cases AS n_cases_a",
        "pair[1].n_cases AS n_cases_b",
    )


def related_case_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group cases into connected components, linked by shared addresses or land parcels."""
    cases = CASES.read(spark, source).selectExpr("case_id AS node").distinct()
    info = CASE_INFO.read(spark, source)
    fields = CASE_FIELDS.read(spark, source)
    parcels = fields.where(
        (F.col("field_name") == PARCEL_FIELD) & (F.trim("field_value") != "")
    )
    links = union_by_name(
        [
            with_address_key(info).selectExpr(
                "case_id AS node", "'a' || address_key AS link"
            ),
            parcels.selectExpr("case_id AS node", "'p' || trim(field_value) AS link"),
        ]
    )
    members = materialize(
        group_by_shared_links(join_to_unique(links, cases, "node").distinct())
    )
    groups = members.groupBy("leader").agg(
        F.min("node").alias("first"), F.count("*").alias("size")
    )
    return cases.join(
        join_to_unique(members, groups, "leader"), "node", "left"
    ).selectExpr(
        "node AS case_id",
        "coalesce(first, node) AS group_id",
        "coalesce(size, 1) AS group_size",
    )
