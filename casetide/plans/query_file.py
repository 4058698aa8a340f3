"""Run staff-maintained SQL queries from text files."""

import re
from dataclasses import dataclass
from datetime import date
from importlib.resources import files
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from casetide.defaults import FIRST_DAY, REPORT_END
from casetide.functions.dates import as_date
from casetide.sources.commits import resolve_source_path
from casetide.sources.folders import SharedPath
from casetide.sources.tables import ALL_TABLES, REGISTER_TABLES, Table

EXAMPLE_QUERY = "cases_by_class_code.sql"


def query_file_run(
    spark: SparkSession,
    source: str,
    query_file: str | None = None,
    date_from: date | str = FIRST_DAY,
    date_to: date | str = REPORT_END,
) -> DataFrame:
    """Run the Spark SQL query in a UTF-8 file. The default query counts cases per class code.

    The query references source tables by name, and may use ``:date_from`` and ``:date_to``. The
    dates are validated and bound as parameters, never interpolated. The SQL runs as a subquery, so
    a file containing any other statement is rejected.
    """
    date_range = as_date(date_from), as_date(date_to)
    return QueryFile.read(spark, source, query_file, EXAMPLE_QUERY).run(*date_range)


@dataclass(frozen=True)
class QueryFile:
    """A query's SQL text and the source tables it references."""

    text: str
    tables: dict[str, DataFrame]

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        source: str,
        path: str | None,
        example_file: str,
        checked: bool = False,
    ) -> Self:
        """Load the query from ``path``, or from the bundled ``example_file`` if no path is given.

        If ``checked`` is true, reject register tables whose files do not match the expected schema.
        """
        if path:
            text = SharedPath(spark, path).read_text()
        else:
            text = files(__package__).joinpath(example_file).read_text(encoding="utf-8")
        source = resolve_source_path(spark, source)
        referenced_tables = [
            table
            for table in ALL_TABLES
            if re.search(rf"\b{table.name}\b", text, re.IGNORECASE)
            and table.exists(spark, source)
        ]
        if not referenced_tables:
            raise ValueError(f"The query names none of the tables in {source}")

        def read_table(table: Table) -> DataFrame:
            read = (
                table.read_checked
                if checked and table in REGISTER_TABLES
                else table.read
            )
            return read(spark, source).select(*table.columns)

        return cls(text, {table.name: read_table(table) for table in referenced_tables})

    def run(self, date_from: date, date_to: date) -> DataFrame:
        """Run the query for the given date range."""
        spark = next(iter(self.tables.values())).sparkSession
        ctes = ", ".join(
            f"{name} AS (SELECT * FROM {{{name}}})" for name in self.tables
        )
        body = self.text.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
        params = {"date_from": date_from, "date_to": date_to}
        return spark.sql(f"WITH {ctes} ({body}\n)", params, **self.tables)
