"""Pass input columns through an operator without column name collisions.

An operator packs the input columns into one struct, adds its intermediate columns alongside it, and
unpacks the struct at the end. An input column is overwritten only if an output column has the same
name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetide.operators.frames import alias_columns

ROW = "row"


def pack(rows: DataFrame, **extra_cols: Column) -> DataFrame:
    """Pack all columns into a ``row`` struct and add ``extra_cols`` alongside it."""
    return rows.select(F.struct("*").alias(ROW), *alias_columns(extra_cols))


def unpack(packed_df: DataFrame, **outputs: Column) -> DataFrame:
    """Restore the packed columns in order, then overwrite or append the ``outputs`` columns."""
    names = packed_df.schema[ROW].dataType.names
    input_cols = {name.lower(): F.col(ROW)[name].alias(name) for name in names}
    return packed_df.select(
        *(input_cols | dict(zip(outputs, alias_columns(outputs)))).values()
    )


def null_safe_key(*columns: Column | str) -> Column:
    """Build a single null-safe join key from columns of any type."""
    return F.to_json(F.struct(*columns))


def columns(*names: str) -> dict[str, Column]:
    """Map names to columns, for use as keyword arguments to :func:`pack` and :func:`unpack`."""
    return {name: F.col(name) for name in names}


def with_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, evaluating the struct only once."""
    packed_df = pack(rows, added=struct)
    names = packed_df.schema["added"].dataType.names
    return unpack(packed_df, **{name: F.col("added")[name] for name in names})
