"""Convert sparse counts into dense daily or weekly time series."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casetide.functions.dates import date_literal


def build_week_spine(
    spark: SparkSession, start_date: date, end_date: date
) -> DataFrame:
    """Return one ``week_start`` row per week between two Mondays, inclusive."""
    offsets = spark.range(0, (end_date - start_date).days + 1, 7, numPartitions=1)
    return offsets.select(
        F.date_add(date_literal(start_date), F.expr("int(id)")).alias("week_start")
    )


def fill_gaps(
    counts: DataFrame,
    keys: Sequence[str],
    date_col: str,
    start_date: date,
    end_date: date,
    step_days: int,
) -> DataFrame:
    """Return a row per key every ``step_days`` days in the range, filling missing counts with 0.

    ``counts`` must have at most one row per key and date, aligned to the step and within the range,
    which bounds the window partition size. All columns except ``keys`` and ``date_col`` are counts.
    """
    window = Window.partitionBy(*keys).orderBy(date_col)
    fill_start = F.when(
        F.lag(date_col).over(window).isNull(), date_literal(start_date)
    ).otherwise(F.col(date_col))
    fill_end = F.coalesce(
        F.date_sub(F.lead(date_col).over(window), step_days), date_literal(end_date)
    )
    dates = F.sequence("_start", "_end", F.expr(f"INTERVAL {step_days:d} DAYS"))
    filled = counts.withColumns({"_start": fill_start, "_end": fill_end}).withColumn(
        "_day", F.explode(dates)
    )
    return filled.select(
        *keys,
        F.col("_day").alias(date_col),
        *(
            F.when(F.col("_day") == F.col(date_col), F.col(name))
            .otherwise(0)
            .alias(name)
            for name in counts.columns
            if name not in (*keys, date_col)
        ),
    )
