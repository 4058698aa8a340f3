"""Historical weekly report runs and the data visible to each run.

Runs depend on each other through the watermark, but do not need to be replayed sequentially. A case
is *due* from the first run that starts after it was loaded and whose date range covers it, and stays
due. A run's watermark is the latest date among the cases due before it, so it is a running maximum
over one row per run. Cases are read once, regardless of the number of runs. The unpartitioned
windows cover only the runs, whose count grows with time rather than with the size of the register.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casetide.functions.dates import cutoff_sunday, date_literal, date_of, midnight
from casetide.sources.constants import DEFAULT_WATERMARK
from casetide.sources.tables import REPORT_RUNS

MAX_BROADCAST_ROWS = 1_000_000


@dataclass(frozen=True)
class Schedule:
    """Ordered report runs, with ``run_no`` (1-based), ``run_id``, ``run_ts`` and ``previous_ts``."""

    runs: DataFrame
    first_week: int
    is_small: bool

    @classmethod
    def read(cls, spark: SparkSession, source: str) -> Self:
        runs = REPORT_RUNS.read(spark, source)
        week = _week_no(F.col("run_ts"))
        n_runs, min_week, max_week = runs.agg(
            F.count("*"), F.min(week), F.max(week)
        ).first()
        n_weeks = max_week - min_week if n_runs else 0
        run_window = Window.orderBy("run_ts", "run_id")
        runs = runs.withColumns(
            {
                "run_no": F.row_number().over(run_window),
                "previous_ts": F.lag("run_ts").over(run_window),
            }
        )
        return cls(runs, min_week or 0, n_runs + n_weeks <= MAX_BROADCAST_ROWS)

    def lookup(self, lookup_df: DataFrame) -> DataFrame:
        """Add a broadcast hint to a per-run or per-week table if the schedule is small enough."""
        return F.broadcast(lookup_df) if self.is_small else lookup_df

    def with_first_run(
        self, rows: DataFrame, earliest_ts: Column, how: str
    ) -> DataFrame:
        """Add ``due_no`` and ``due_run_id`` for the first run at or after ``earliest_ts``.

        Each run is exploded into one row per week since the previous run, which turns the range
        join into an equi-join on the week.
        """
        start_ts = F.coalesce("previous_ts", "run_ts")
        weeks = F.sequence(_week_no(start_ts), _week_no(F.col("run_ts")))
        run_weeks = self.runs.withColumn("_week", F.explode(weeks))
        week = F.greatest(_week_no(F.col("_moment")), F.lit(self.first_week))
        is_next_run = F.expr(
            "_moment <= run_ts AND (previous_ts IS NULL OR previous_ts < _moment)"
        )
        return (
            rows.withColumn("_moment", earliest_ts)
            .join(self.lookup(run_weeks), (week == F.col("_week")) & is_next_run, how)
            .selectExpr(*rows.columns, "run_no AS due_no", "run_id AS due_run_id")
        )

    def due(self, cases: DataFrame) -> DataFrame:
        """Return ``case_id``, ``case_date``, ``due_no`` and ``due_run_id`` for the due cases."""
        visible_at = F.greatest("loaded_at", eligible_from(F.col("case_ts")))
        due_cases = self.with_first_run(
            cases.where("case_ts IS NOT NULL"), visible_at, "inner"
        )
        return due_cases.selectExpr(
            "case_id", "date(case_ts) AS case_date", "due_no", "due_run_id"
        )

    def watermarks(self, due_cases: DataFrame) -> DataFrame:
        """Return each run with its starting ``watermark`` and resulting ``next_watermark``."""
        max_dates = due_cases.groupBy(F.col("due_no").alias("run_no")).agg(
            F.max("case_date").alias("_date")
        )

        def running_watermark(frame_end: int) -> Column:
            window = Window.orderBy("run_no").rowsBetween(
                Window.unboundedPreceding, frame_end
            )
            return F.greatest(
                F.max("_date").over(window), date_literal(DEFAULT_WATERMARK)
            )

        watermark_cols = {
            "watermark": running_watermark(-1),
            "next_watermark": running_watermark(0),
        }
        runs = self.runs.join(self.lookup(max_dates), "run_no", "left")
        return runs.withColumns(watermark_cols).drop("_date")


def eligible_from(case_ts: Column) -> Column:
    """Return when a case becomes eligible for a run: 00:00 on the Monday after its cutoff."""
    return midnight(F.date_add(cutoff_sunday(case_ts), 1))


def _week_no(ts: Column) -> Column:
    return F.floor(F.unix_date(date_of(ts)) / 7)
