"""Read and filter the case register: the cases, case info and user field tables."""

from dataclasses import dataclass, replace
from datetime import date, timedelta
from operator import methodcaller
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.functions.dates import (
    as_date,
    date_literal,
    date_of,
    in_range,
    week_start,
)
from casetide.operators.frames import collect_distinct_dates
from casetide.operators.narrowing import prefilter_by_keys
from casetide.session import run_in_parallel
from casetide.sources.commits import resolve_source_path
from casetide.sources.tables import (
    LOAD_MONTHS,
    MONTH_COLUMN,
    REGISTER_TABLES,
    STORE_TABLES,
)


@dataclass(frozen=True)
class Register:
    """The three tables that describe cases, with ``case_id`` as the join key.

    Rows of ``cases`` with the same id are duplicates. A case has any number of info and field rows.
    ``load_months`` is set only when the register is read from the store.
    """

    cases: DataFrame
    info: DataFrame
    fields: DataFrame
    load_months: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, source: str, checked: bool = False) -> Self:
        """Read the register from a source folder or a store.

        If ``checked`` is set, reject files with a mismatched schema. A store skips this check
        because its data was validated on load.
        """
        source = resolve_source_path(spark, source)
        if LOAD_MONTHS.exists(spark, source):
            return cls(
                *(table.read(spark, source) for table in (*STORE_TABLES, LOAD_MONTHS))
            )
        if checked:
            read_table = methodcaller("read_checked", spark, source)
            return cls(*run_in_parallel(spark, read_table, REGISTER_TABLES))
        return cls(*(table.read(spark, source) for table in REGISTER_TABLES))

    @property
    def tables(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        return self.cases, self.info, self.fields

    def between(self, date_from: date | str, date_to: date | str) -> Self:
        """Filter to cases from 00:00 on ``date_from`` to 00:00 on ``date_to``, both inclusive."""
        start, end = as_date(date_from), as_date(date_to)
        register = replace(self, cases=self.cases.where(in_range(start, end)))
        if self.load_months is not None:
            month_start = start.replace(day=1)
            monday = start - timedelta(start.weekday())
            month_filter = F.col(MONTH_COLUMN).between(
                date_literal(month_start), date_literal(end)
            )
            week_filter = F.col("case_week").between(
                date_literal(monday), date_literal(end)
            )
            register = replace(register, cases=register.cases.where(month_filter))
            register = register._within(self.load_months.where(week_filter))
        return register.narrowed()

    def only(self, cases: DataFrame) -> Self:
        """Replace the cases with the given rows, which must be dated but need not be stored yet."""
        register = replace(self, cases=cases)
        if self.load_months is not None:
            weeks = collect_distinct_dates(cases, week_start(date_of("case_ts")))
            week_load_months = self.load_months.where(F.col("case_week").isin(weeks))
            new_case_load_months = self.load_months.join(cases, "case_id", "left_semi")
            register = register._within(
                week_load_months.unionByName(new_case_load_months)
            )
        return register.narrowed()

    def narrowed(self) -> Self:
        """Prefilter info and field rows by ``case_id`` before a shuffle, if there are few cases."""
        info, fields = prefilter_by_keys(
            self.cases, ["case_id"], self.info, self.fields
        )
        return replace(self, info=info, fields=fields)

    def dated(self) -> Self:
        """Filter to cases with a non-null ``case_ts``."""
        return replace(self, cases=self.cases.where("case_ts IS NOT NULL"))

    def _within(self, load_months: DataFrame) -> Self:
        """Prune the info and field tables to the month partitions listed in ``load_months``."""
        in_months = F.col(MONTH_COLUMN).isin(
            collect_distinct_dates(load_months, F.col(MONTH_COLUMN))
        )
        return replace(
            self, info=self.info.where(in_months), fields=self.fields.where(in_months)
        )
