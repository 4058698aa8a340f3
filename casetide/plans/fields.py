"""Query the latest values of user fields. Each save of a field appends a new row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.functions.text import parse_area
from casetide.operators.graph import resolve_chains
from casetide.operators.skew import join_to_unique
from casetide.sources.tables import CASE_FIELDS, CASES

# Maps output column names to the source field names used by staff.
FIELD_NAMES = {
    "category": "Kategori",
    "team": "Team",
    "status": "Status",
    "parcel": "Matrikel",
    "area_m2": "Areal",
}
REFERRAL_FIELD = "Henvist til"


def case_fields_latest(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per case with each field's latest value. Saving a null clears the field."""
    return (
        CASE_FIELDS.read(spark, source)
        .groupBy("case_id")
        .agg(
            *(
                _latest_field_value(field_name).alias(name)
                for name, field_name in FIELD_NAMES.items()
            )
        )
        .withColumn("area_m2", parse_area(F.col("area_m2")))
    )


def case_referral_chains(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each referred case to the final case in its referral chain.

    The outcome is ``resolved``, ``dangling`` if the final case is not in the register, or ``loop``.
    """
    referrals_df = (
        CASE_FIELDS.read(spark, source)
        .withColumn("field_value", F.trim("field_value"))
        .where((F.col("field_name") == REFERRAL_FIELD) & (F.col("field_value") != ""))
        .groupBy(F.col("case_id").alias("node"))
        .agg(_latest_field_value(REFERRAL_FIELD).alias("target"))
    )
    chains_df = resolve_chains(referrals_df)
    case_ids_df = (
        CASES.read(spark, source)
        .selectExpr("case_id AS target", "true AS known")
        .distinct()
    )
    acyclic_df = join_to_unique(
        chains_df.where("hops IS NOT NULL"), case_ids_df, "target", "left"
    ).withColumn("outcome", F.expr("if(known, 'resolved', 'dangling')"))
    cyclic_df = chains_df.where("hops IS NULL").withColumn("outcome", F.lit("loop"))
    return cyclic_df.unionByName(acyclic_df.drop("known")).selectExpr(
        "node AS case_id", "outcome", "target AS final_case_id", "int(hops) AS hops"
    )


def _latest_field_value(field_name: str) -> Column:
    """Return the field's latest value by ``loaded_at``, breaking ties by the greatest value."""
    timestamped_value = F.when(
        F.col("field_name") == field_name, F.struct("loaded_at", "field_value")
    )
    return F.max(timestamped_value)["field_value"]
