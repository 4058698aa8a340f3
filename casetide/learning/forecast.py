"""Forecast a year of weekly case counts per subject code."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casetide.defaults import HOLD_OUT_FROM
from casetide.functions.dates import (
    WEEKS_PER_YEAR,
    as_date,
    date_literal,
    date_of,
    week_start,
)
from casetide.operators.frames import union_by_name
from casetide.operators.series import build_week_spine
from casetide.sources.folders import materialize
from casetide.sources.tables import CASES

HISTORY_YEARS = 3


def weekly_volume_forecast(
    spark: SparkSession, source: str, hold_out_from: date | str = HOLD_OUT_FROM
) -> DataFrame:
    """Forecast 52 weeks of case counts from three years of history, alongside the actuals.

    The forecast starts on ``hold_out_from``, which must be a Monday. Most codes have too few cases
    to estimate their own seasonality, so the total is forecast as trend times seasonality and
    allocated to codes by historical share, with recent years weighted more heavily.
    """
    first_week = as_date(hold_out_from)
    if first_week.weekday():
        raise ValueError(f"The forecast starts on a Monday, unlike {first_week}")
    history_start = first_week - timedelta(weeks=HISTORY_YEARS * WEEKS_PER_YEAR)
    last_week = first_week + timedelta(weeks=WEEKS_PER_YEAR - 1)

    week = week_start(date_of("case_ts"))
    counts = materialize(
        CASES.read(spark, source)
        .where(
            week.between(date_literal(history_start), date_literal(last_week))
            & (F.trim("class_code") != "")
        )
        .groupBy(F.trim("class_code").alias("class_code"), week.alias("week_start"))
        .agg(F.count_distinct("case_id").alias("n"))
    )
    week_index = F.date_diff("week_start", date_literal(history_start)) / 7
    calendar = {
        "year": F.floor(week_index / WEEKS_PER_YEAR),
        "week": week_index % WEEKS_PER_YEAR,
    }
    history = (
        union_by_name(
            [
                counts,
                build_week_spine(spark, history_start, last_week).withColumn(
                    "n", F.lit(0)
                ),
            ]
        )
        .withColumns(calendar)
        .where(F.col("year") < HISTORY_YEARS)
    )

    weights = (
        history.where("n > 0")
        .groupBy("class_code")
        .agg(F.expr("sum(n * (year + 1)) weight"))
    )
    week_offsets = F.explode(F.sequence(F.lit(0), F.lit(WEEKS_PER_YEAR - 1)))
    return (
        weights.withColumn("week", week_offsets)
        .join(F.broadcast(_forecast_weekly_rates(history)), "week")
        .withColumn(
            "week_start", F.date_add(date_literal(first_week), F.col("week") * 7)
        )
        .join(counts, ["class_code", "week_start"], "left")
        .selectExpr(
            "class_code",
            "week_start",
            "coalesce(n, 0) AS actual",
            "weight * rate AS forecast",
        )
    )


def _forecast_weekly_rates(history: DataFrame) -> DataFrame:
    """Forecast the ``rate`` for each of the next 52 weeks.

    Seasonality is the median across years, so a one-off spike or feed outage is not projected
    forward. The window functions process only one row per historical week.
    """
    totals = history.groupBy("year", "week").agg(F.sum("n").alias("n"))
    trend = f"regr_intercept(n, year) OVER () + {HISTORY_YEARS} * regr_slope(n, year) OVER ()"
    seasonality = (
        totals.withColumn(
            "season", F.try_divide("n", F.avg("n").over(Window.partitionBy("year")))
        )
        .withColumn(
            "level", F.expr(f"try_divide({trend}, sum(n * (year + 1)) OVER ())")
        )
        .groupBy("week")
        .agg(F.median("season").alias("season"), F.max("level").alias("level"))
    )
    rate = "greatest(level, 0) * coalesce(try_divide(season, avg(season) OVER ()), 1)"
    # Round to single precision, since the low bits of a floating-point sum depend on row order.
    return seasonality.selectExpr("int(week) AS week", f"double(float({rate})) AS rate")
