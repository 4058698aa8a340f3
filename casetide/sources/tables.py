"""The source tables and their declared schemas.

A source is a folder with one ``<table>.parquet`` per table, each a file or a folder of files. A
store path resolves to the store's latest version.
"""

from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from casetide.runs import BusinessRuleError
from casetide.sources.commits import resolve_source_path
from casetide.sources.folders import SharedPath

MONTH_COLUMN = "month"
"""The partition column of the store's tables."""

# Sentinel defaults that Spark returns when a file lacks a column. They never occur in real data.
NULL_SENTINELS = {
    "string": "'\U0010ffff absent'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9999-12-31 23:57:53.475911'",
}


class SchemaMismatchError(BusinessRuleError):
    """Raised when a declared column is missing from a source or has the wrong type."""


@dataclass(frozen=True)
class Table:
    """A table definition: its name and a mapping of column names to types."""

    name: str
    columns: dict[str, str]

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def plus(self, columns: dict[str, str]) -> Self:
        """Return a copy of this table definition with additional columns."""
        return replace(self, columns=self.columns | columns)

    def path(self, source: str) -> str:
        return f"{source}/{self.name}.parquet"

    def exists(self, spark: SparkSession, source: str) -> bool:
        return bool(
            SharedPath(spark, self.path(resolve_source_path(spark, source))).matches()
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame that Spark can optimize out of joins and unions."""
        nulls = ", ".join(
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in self.columns.items()
        )
        return spark.sql(f"SELECT {nulls} LIMIT 0")

    def read(self, spark: SparkSession, source: str) -> DataFrame:
        """Read the table with its declared schema."""
        return spark.read.schema(self.schema).parquet(
            self.path(resolve_source_path(spark, source))
        )

    def read_checked(self, spark: SparkSession, source: str) -> DataFrame:
        """Validate the schema of every file on the executors, then read the table.

        Schema merging detects type mismatches, but not a column missing from only some files, which
        Spark would read as nulls. Those files are detected by reading with a sentinel default.
        """
        path = self.path(resolve_source_path(spark, source))
        try:
            self.check(spark.read.parquet(path, mergeSchema=True))
        except Py4JJavaError as error:
            if "CANNOT_MERGE" not in str(error):
                raise
            raise SchemaMismatchError(
                f"{self.name}: the files differ in a column's type"
            ) from error

        # Parquet footers rule out the string sentinel, so only timestamps are read, in one scan.
        checks = [
            self._lacking(spark, path, dtype)
            for dtype in dict.fromkeys(self.columns.values())
        ]
        if (
            mismatch := reduce(DataFrame.union, checks)
            .selectExpr("min(fault)")
            .first()[0]
        ):
            raise SchemaMismatchError(f"{self.name}: {mismatch}")
        return self.read(spark, source)

    def read_stream(
        self, spark: SparkSession, source: str, files_per_batch: int
    ) -> DataFrame:
        """Read the table as a file stream. Its folder may be empty, but must exist."""
        if not self.exists(spark, source):
            raise FileNotFoundError(self.path(source))
        reader = spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # A glob lets the path match a single file, which the file stream source otherwise rejects.
        pattern = f"{resolve_source_path(spark, source)}/{{{self.name}.parquet}}"
        return reader.parquet(pattern, recursiveFileLookup=True)

    def check(self, df: DataFrame) -> None:
        """Raise :class:`SchemaMismatchError` unless ``df`` has every declared column and type."""
        actual_types = dict(df.dtypes)
        mismatches = [
            f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
            for name, dtype in self.columns.items()
            if actual_types.get(name) != dtype
        ]
        if mismatches:
            raise SchemaMismatchError(f"{self.name}: {'; '.join(mismatches)}")

    def _lacking(self, spark: SparkSession, path: str, dtype: str) -> DataFrame:
        """Return a ``fault`` message for each row whose file lacks a column of type ``dtype``."""
        names = [name for name in self.columns if self.columns[name] == dtype]
        schema = StructType.fromDDL(", ".join(f"{name} {dtype}" for name in names))
        for field in schema:
            field.metadata = {"EXISTS_DEFAULT": NULL_SENTINELS[dtype]}
        predicates = {name: f"{name} = {NULL_SENTINELS[dtype]}" for name in names}
        when_clauses = " ".join(
            f"WHEN {expr} THEN '{name}'" for name, expr in predicates.items()
        )
        message_expr = (
            f"CASE {when_clauses} END || ' is missing in ' || _metadata.file_name"
        )
        invalid_df = (
            spark.read.schema(schema)
            .parquet(path)
            .where(" OR ".join(predicates.values()))
        )
        return invalid_df.selectExpr(f"{message_expr} AS fault")


CASE_VALUE_COLUMNS = {
    "case_no": "string",
    "case_ts": "timestamp_ntz",
    "class_code": "string",
    "title": "string",
}

CASES = Table(
    "cases", {"case_id": "string", **CASE_VALUE_COLUMNS, "loaded_at": "timestamp_ntz"}
)
CASE_INFO = Table(
    "case_info",
    {
        "case_id": "string",
        "case_type": "string",
        "address": "string",
        "loaded_at": "timestamp_ntz",
    },
)
CASE_FIELDS = Table(
    "case_fields",
    {
        "case_id": "string",
        "field_name": "string",
        "field_value": "string",
        "loaded_at": "timestamp_ntz",
    },
)
CASE_CHANGES = Table(
    "case_changes",
    {
        "change_id": "bigint",
        "case_id": "string",
        "op": "string",
        "changed_at": "timestamp_ntz",
        **CASE_VALUE_COLUMNS,
    },
)
QUEUE_ELEMENTS = Table(
    "queue_elements",
    {
        "element_id": "bigint",
        "queue_name": "string",
        "status": "string",
        "payload": "string",
        "created_at": "timestamp_ntz",
        "started_at": "timestamp_ntz",
        "ended_at": "timestamp_ntz",
        "message": "string",
    },
)
RUN_LOGS = Table(
    "run_logs",
    {
        "log_id": "bigint",
        "process_name": "string",
        "log_ts": "timestamp_ntz",
        "log_level": "string",
        "message": "string",
    },
)
REPORT_RUNS = Table("report_runs", {"run_id": "bigint", "run_ts": "timestamp_ntz"})
JOB_CONSTANTS = Table(
    "job_constants", {"constant_name": "string", "constant_value": "string"}
)
EXCLUSION_RULES = Table(
    "exclusion_rules",
    {
        "rule_id": "bigint",
        "column_name": "string",
        "match_pattern": "string",
        "trimmed": "boolean",
        "active": "boolean",
    },
)

LOAD_MONTHS = Table(
    "load_months", {"case_week": "date", "case_id": "string", MONTH_COLUMN: "date"}
)
"""The store's index from each case week to the month partitions holding its info and field rows.
A case that has no date, or has not arrived yet, is indexed by ``case_id`` instead of by week."""

REGISTER_TABLES = (CASES, CASE_INFO, CASE_FIELDS)
STORE_TABLES = tuple(table.plus({MONTH_COLUMN: "date"}) for table in REGISTER_TABLES)
ALL_TABLES = (
    *REGISTER_TABLES,
    CASE_CHANGES,
    QUEUE_ELEMENTS,
    RUN_LOGS,
    REPORT_RUNS,
    JOB_CONSTANTS,
    EXCLUSION_RULES,
)
