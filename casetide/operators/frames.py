"""Helpers for building and combining DataFrames. Unlike joins, unions cannot fan out rows."""

import json
from collections.abc import Iterable, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def literal_table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Embed a few rows of numbers and strings in the query plan, so no executor runs Python."""
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps([dict(zip(row_type.names, row)) for row in rows])
    return spark.sql("SELECT 1").select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(row_type)))
    )


def count_rows_per_key(key: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows for every key found in any table, with one count column named after each table."""
    union_df = union_by_name(
        df.selectExpr(key, f"true AS {name}") for name, df in tables.items()
    )
    return union_df.groupBy(key).agg(*(F.count(name).alias(name) for name in tables))


def collect_distinct_dates(df: DataFrame, *date_cols: Column) -> list[date]:
    """Collect sorted distinct dates. The result size is bounded by the calendar, not row count."""
    dates_df = df.select(F.explode(F.array(*date_cols)).alias("day")).distinct()
    return sorted(
        day for (day,) in dates_df.where(F.year("day").between(1, 9999)).collect()
    )
