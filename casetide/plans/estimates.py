"""Approximate aggregations using sketches, whose size is independent of the input row count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.functions.dates import seconds_between
from casetide.plans.sites import with_address_key
from casetide.sources.folders import new_temp_path
from casetide.sources.tables import CASE_FIELDS, CASE_INFO, CASES, Table
from casetide.sources.versions import StoredTable

LOAD_MONTH = "trunc(date(loaded_at), 'month') AS month"

SKETCH_BITS = 16
"""A HyperLogLog sketch with 2^16 buckets has a standard error of 0.4%."""

QUANTILE_ACCURACY = 5_000
"""The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY."""

TRACKED_VALUES = 2_000
"""With this many counters, a value's count is off by less than 0.1% of the field's rows."""

FREQUENT_SHARE = 0.015

ADDRESS_SKETCHES = Table(
    "address_sketches", {"month": "date", "n_rows": "bigint", "sketch": "binary"}
)


def approx_distinct_addresses(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Estimate the distinct address count per load month, per year and overall.

    One sketch per month is stored, and all estimates are computed by merging the stored sketches.
    """
    sketch_table = StoredTable(
        spark, output or new_temp_path(spark, "sketches"), ADDRESS_SKETCHES
    )
    sketch = F.hll_sketch_agg("address_key", SKETCH_BITS).alias("sketch")
    by_month = with_address_key(CASE_INFO.read(spark, source)).groupBy(
        F.expr(LOAD_MONTH)
    )
    sketch_table.replace(by_month.agg(F.count("*").alias("n_rows"), sketch))
    return estimate_addresses_per_period(sketch_table.read())


def estimate_addresses_per_period(sketches_df: DataFrame) -> DataFrame:
    """Merge monthly sketches into per-period estimates, counting each address once per period."""
    periods = "array(date_format(month, 'yyyy-MM'), date_format(month, 'yyyy'), 'all')"
    return (
        sketches_df.selectExpr("*", f"explode({periods}) AS period")
        .groupBy("period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_addresses"),
        )
    )


def approx_load_lag_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the p50, p90 and p99 case load lag in seconds, per load month and overall."""
    cases_df = (
        CASES.read(spark, source)
        .select("case_id", "case_ts", "loaded_at")
        .dropna()
        .distinct()
    )
    lag = seconds_between(F.col("case_ts"), F.col("loaded_at")).alias("lag")
    quantiles = F.percentile_approx("lag", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        cases_df.select(F.expr(LOAD_MONTH), lag)
        .rollup("month")
        .agg(F.count("*").alias("n_cases"), quantiles.alias("lags"))
        .selectExpr(
            "coalesce(date_format(month, 'yyyy-MM'), 'all') AS period",
            "n_cases",
            "lags[0] AS p50",
            "lags[1] AS p90",
            "lags[2] AS p99",
        )
    )


def approx_frequent_field_values(spark: SparkSession, source: str) -> DataFrame:
    """Estimate which values occur in at least 1.5% of a user field's rows (exclusion candidates).

    Only a fixed number of counters per field is kept and shuffled, regardless of cardinality.
    """
    top_k = int(1 / FREQUENT_SHARE * 1.5)
    top_k_expr = f"approx_top_k(field_value, {top_k}, {TRACKED_VALUES}) AS commonest"
    return (
        CASE_FIELDS.read(spark, source)
        .dropna(subset=["field_name", "field_value"])
        .groupBy("field_name")
        .agg(F.count("*").alias("n_field_rows"), F.expr(top_k_expr))
        .selectExpr(
            "field_name",
            "n_field_rows",
            "inline(commonest) AS (field_value, n_estimate)",
        )
        .where(f"n_estimate >= {FREQUENT_SHARE} * n_field_rows")
        .select("field_name", "field_value", "n_field_rows", "n_estimate")
    )
