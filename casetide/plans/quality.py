"""Data quality checks on the register's text columns, keys and case numbers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casetide.functions.text import (
    address_key,
    normalize_case_number,
    matches_regex,
    is_blank,
)
from casetide.operators.frames import count_rows_per_key, union_by_name
from casetide.operators.intake import INTAKE_QUEUE, validate_intake, with_status
from casetide.operators.skew import find_hot_keys, join_to_unique, split_by_hot_keys
from casetide.sources.commits import VersionedFolder
from casetide.sources.folders import materialize, new_temp_path
from casetide.sources.register import Register
from casetide.sources.tables import CASE_INFO, CASES, QUEUE_ELEMENTS, REGISTER_TABLES

CASE_NUMBER_PATTERN = "[A-Z][0-9]{3}-[0-9]{4}-[0-9]{6}"
"""Case number format: series, year and sequence number."""


def case_outcome_split(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Split cases into valid and quarantined records, and return each case's outcome.

    Writes two partitions under ``<output>/case_outcomes`` in one pass: ``status=DONE`` for valid
    cases, and ``status=FAILED`` for invalid cases with their raw values and first validation error.
    A later run replaces both atomically.
    """
    has_address = F.bool_or(~is_blank(F.col("address"))).alias("has_address")
    info = CASE_INFO.read(spark, source).groupBy("case_id").agg(has_address)
    error_message = (
        F.when(is_blank(F.col("case_no")), "missing key")
        .when(F.col("case_ts").isNull(), "bad date")
        .when(is_blank(F.col("class_code")), "missing class code")
        .when(F.col("has_address").isNull(), "missing info")
        .when(~F.col("has_address"), "missing address")
    )
    cases = (
        CASES.read(spark, source)
        .dropDuplicates(["case_id"])
        .join(info, "case_id", "left")
    )
    outcomes = with_status(cases.select(*CASES.columns, error_message.alias("message")))

    folder = VersionedFolder(
        spark, f"{output or new_temp_path(spark, 'outcomes')}/case_outcomes"
    )
    with folder.new_version() as path:
        outcomes.write.partitionBy("status").parquet(path)
    return (
        spark.read.schema(outcomes.schema)
        .parquet(path)
        .select("case_id", "status", "message")
    )


def intake_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile the intake elements marked DONE against the register.

    ``finding`` is the first that applies: ``unreadable`` (fails intake validation),
    ``unknown case``, ``other date``, ``other address`` (the case has no matching address, ignoring
    letter case, commas and spacing), or ``agrees``.
    """
    # The length prefix prevents collisions between pairs that concatenate to the same string.
    site_key = F.concat_ws(
        " ", F.length("case_id"), "case_id", address_key(F.col("address"))
    )
    is_done = (F.col("queue_name") == INTAKE_QUEUE) & (F.col("status") == "DONE")
    validated = validate_intake(QUEUE_ELEMENTS.read(spark, source).where(is_done))
    intake = materialize(
        validated.select(
            "element_id", "status", "case_id", "case_date", site_key.alias("site")
        )
    )
    case_aggs = F.max("case_ts").alias("case_ts"), F.lit(True).alias("is_known")
    cases = CASES.read(spark, source).groupBy("case_id").agg(*case_aggs)
    sites = CASE_INFO.read(spark, source).select(
        site_key.alias("site"), F.lit(True).alias("has_site")
    )
    joined = join_to_unique(intake.where("status = 'DONE'"), cases, "case_id", "left")
    joined = join_to_unique(
        joined, sites.distinct(), "site", "left", find_hot_keys(intake, "site")
    )
    finding_expr = """
        CASE WHEN status = 'FAILED' THEN 'unreadable'
             WHEN is_known IS NULL THEN 'unknown case'
             WHEN NOT date(case_ts) <=> case_date THEN 'other date'
             WHEN has_site IS NULL THEN 'other address'
             ELSE 'agrees' END"""
    elements = union_by_name([joined, intake.where("status = 'FAILED'")])
    return elements.selectExpr("element_id", "case_id", f"{finding_expr} AS finding")


def source_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile each text column for nulls, blanks, padding and length, which affect filtering."""
    metric_conditions = {
        "n_rows": "true",
        "n_null": "value IS NULL",
        "n_blank": "trim(value) = ''",
        "n_padded": "trim(value) NOT IN ('', value)",
        "n_double_space": "contains(value, '  ')",
    }

    def profile_column(table_name: str, df: DataFrame, column_name: str) -> DataFrame:
        value_counts = df.groupBy(column_name).count().toDF("value", "n")
        return value_counts.selectExpr(
            f"'{table_name}' AS table_name",
            f"'{column_name}' AS column_name",
            *(
                f"coalesce(sum(if({condition}, n, 0)), 0) AS {name}"
                for name, condition in metric_conditions.items()
            ),
            "count(value) AS n_distinct",
            "max(length(value)) AS max_length",
        )

    return union_by_name(
        profile_column(table.name, df, name)
        for table, df in zip(REGISTER_TABLES, Register.read(spark, source).tables)
        for name, data_type in table.columns.items()
        if data_type == "string" and name != "case_id"
    )


def join_key_audit(spark: SparkSession, source: str) -> DataFrame:
    """Audit the three tables' join key for orphan rows, cases without child rows, and fan-out.

    Case IDs are bucketed by their row count in each table. Join cardinality is derived from those
    counts without running the join.
    """
    tables = dict(zip(("case", "info", "field"), Register.read(spark, source).tables))
    counts = count_rows_per_key(
        "case_id", {f"n_{name}": df for name, df in tables.items()}
    )
    band_exprs = (
        f"""CASE WHEN n_{name} = 0 THEN '0' WHEN n_{name} = 1 THEN '1' WHEN n_{name} < 10 THEN '2-9'
                 WHEN n_{name} < 100 THEN '10-99' ELSE '100+' END AS {name}_band"""
        for name in tables
    )
    # A key that is hot in all three tables can overflow a bigint; its total is then null.
    join_size_expr = "CAST(n_case AS decimal(20)) * greatest(n_info, 1) * greatest(n_field, 1) AS joined"
    return (
        counts.selectExpr("case_id", join_size_expr, *band_exprs)
        .groupBy(*(f"{name}_band" for name in tables))
        .agg(
            F.count("*").alias("n_case_ids"),
            F.expr("try_cast(sum(joined) AS bigint) AS n_joined_rows"),
            F.expr("min_by(case_id, (-joined, case_id)) AS worst_case_id"),
        )
    )


def duplicate_case_numbers(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate case numbers: double entries if date and title match, otherwise reused."""
    cases = CASES.read(spark, source).select(
        "case_id",
        "loaded_at",
        normalize_case_number(F.col("case_no")).alias("number"),
        F.expr("date(case_ts) AS case_date"),
        F.trim("title").alias("title"),
    )
    content = F.struct("case_date", "title")
    duplicate_kind = F.when(F.min(content) == F.max(content), "double entry").otherwise(
        "reused"
    )
    numbered_cases = cases.where("number != ''")
    # A window holds a partition's rows in both its sort and its buffer. Hot keys use a second
    # shuffle instead, which spreads their deduplication across many tasks.
    hot_rows, other_rows = split_by_hot_keys(
        numbered_cases, "number", find_hot_keys(numbered_cases, "number", times_held=2)
    )
    number_stats = union_by_name(
        df.groupBy("number").agg(
            F.count("*").alias("n_cases"),
            F.expr("min_by(case_id, (loaded_at, case_id)) AS first_case_id"),
            duplicate_kind.alias("kind"),
        )
        for df in (hot_rows.distinct(), _find_duplicate_number_rows(other_rows))
    )
    return number_stats.where("n_cases > 1")


def _find_duplicate_number_rows(cases: DataFrame) -> DataFrame:
    """Return distinct rows whose number occurs more than once, partitioned and sorted by number.

    Grouping the result by number needs no further shuffle or sort. Deduplication reuses the window
    sort, since the hash tables of ``distinct`` would need additional memory.
    """
    ordered_window = Window.partitionBy("number").orderBy(*cases.drop("number").columns)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_duplicate_number = F.count("*").over(unbounded_window) > 1
    is_first_occurrence = F.row_number().over(ordered_window) == F.rank().over(
        ordered_window
    )
    return (
        cases.withColumn("keep", is_duplicate_number & is_first_occurrence)
        .where("keep")
        .drop("keep")
    )


def case_number_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Find sequence gaps in each series and year, which suggest cases that were never ingested."""
    numbers = CASES.read(spark, source).select(
        normalize_case_number(F.col("case_no")).alias("number")
    )
    used_numbers = numbers.where(
        matches_regex(F.col("number"), CASE_NUMBER_PATTERN)
    ).selectExpr(
        "left(number, 4) AS series",
        "try_cast(substr(number, 6, 4) AS int) AS year",
        "try_cast(right(number, 6) AS int) AS used",
    )
    # Sequence numbers have six digits, so a window partition has at most a million distinct rows.
    previous_number = F.lag("used").over(
        Window.partitionBy("series", "year").orderBy("used")
    )
    return (
        used_numbers.distinct()
        .withColumn("gap_from", previous_number + 1)
        .where("gap_from < used")
        .selectExpr(
            "series", "year", "gap_from", "used - 1 gap_to", "used - gap_from n_missing"
        )
    )
