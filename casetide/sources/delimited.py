"""Read and write spreadsheet-compatible UTF-8 CSV files that round-trip losslessly.

Nulls are written as empty fields and empty strings as ``""``. Quotes are escaped by doubling, so
backslashes are treated literally.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casetide.operators.skew import join_lookup
from casetide.sources.folders import materialize

ROWS_PER_FILE = 1_000_000
"""Slightly below the spreadsheet row limit."""

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "sep": ";",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_delimited(
    df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write CSV files with headers. Reading them in file name order preserves any sort order."""
    df.write.options(**CSV_OPTIONS, maxRecordsPerFile=rows_per_file).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files, validate their headers and add a 1-based row number as ``line_no``."""
    # Spark also reads "" as null by default. A null marker that appears in no file prevents this.
    options = {
        **CSV_OPTIONS,
        "multiLine": True,
        "enforceSchema": False,
        "nullValue": uuid.uuid4().hex,
    }
    df = spark.read.schema(schema).options(**options).csv(path)
    # Multiline CSV files are not splittable, so rows within a file get consecutive IDs.
    position_exprs = (
        "_metadata.file_name AS _file",
        "monotonically_increasing_id() AS _id",
    )
    lines = materialize(df.selectExpr("*", *position_exprs))

    file_stats = lines.groupBy("_file").agg(
        F.count("*").alias("n"), F.max("_id").alias("last_id")
    )
    last_line = F.sum("n").over(Window.orderBy("_file"))
    offsets = materialize(
        file_stats.select("_file", (last_line - F.col("last_id")).alias("_shift"))
    )
    return join_lookup(lines, offsets, "_file").select(
        F.expr("_id + _shift AS line_no"), *df.columns
    )
