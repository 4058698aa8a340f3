"""Jobs that map runs and cases to the reporting calendar."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.functions.dates import (
    cutoff_sunday,
    date_of,
    iso_year,
    last_sunday,
    run_labels,
    week_start,
)
from casetide.operators.frames import alias_columns
from casetide.operators.schedule import Schedule, eligible_from
from casetide.sources.tables import CASES, REPORT_RUNS


def run_calendar(spark: SparkSession, source: str) -> DataFrame:
    """Return each run's range end date, ISO week numbers and report name.

    ``year_mismatch`` flags report names whose year differs from the reported week's ISO year.
    """
    run_date = date_of("run_ts")
    runs = REPORT_RUNS.read(spark, source).select(
        "run_id",
        run_date.alias("run_date"),
        F.date_format(run_date, "dd/MM/yyyy").alias("run_date_text"),
        F.weekday(run_date).alias("weekday"),
        last_sunday(run_date).alias("date_to"),
        *alias_columns(run_labels(run_date)),
    )
    return runs.withColumn("year_mismatch", F.expr("year(run_date) != iso_year_prev"))


def case_reporting_weeks(spark: SparkSession, source: str) -> DataFrame:
    """Return each case's ISO week, its cutoff Sunday and the first run after that cutoff."""
    cases = CASES.read(spark, source).select("case_id", "case_ts").distinct()
    case_ts = F.col("case_ts")
    case_date = date_of("case_ts")
    case_runs = Schedule.read(spark, source).with_first_run(
        cases, eligible_from(case_ts), "left"
    )
    return case_runs.select(
        "case_id",
        case_date.alias("case_date"),
        iso_year(case_date).alias("iso_year"),
        F.weekofyear(case_date).alias("iso_week"),
        week_start(case_date).alias("week_start"),
        cutoff_sunday(case_ts).alias("cutoff"),
        "due_run_id",
    )
