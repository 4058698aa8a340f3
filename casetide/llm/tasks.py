"""Apply Python functions to a column on Spark executors in size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator
from io import BytesIO
from itertools import pairwise
from pathlib import Path
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from casetide.operators.skew import estimate_size_bytes
from casetide.sources.folders import SharedPath

PACKAGE = Path(__file__).resolve().parents[1]
ARCHIVE = f"{PACKAGE.name}.zip"
SLICE_BYTES = 1 << 20
ROW_GROUP_BYTES = 128 << 20
MIN_PARALLELISM_GAIN = 4
"""Minimum factor by which the task count must increase to justify shuffling the text."""


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on the executors, unless already shipped with ``--py-files``."""
    sc = spark.sparkContext
    if not PACKAGE.is_dir() or any(name.endswith(ARCHIVE) for name in sc.listFiles):
        return
    buffer = BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in PACKAGE.rglob("*.py"):
            archive.write(module, module.relative_to(PACKAGE.parent))
    path = SharedPath(spark, f"{SharedPath.scratch(spark)}/{ARCHIVE}")
    path.write_bytes(buffer.getvalue())
    sc.addPyFile(path.uri)


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a file scan if its input files would leave most cores idle.

    Each Parquet row group is read by a single task and can take minutes to process in Python.
    Tables with enough row groups, including all large tables, are not shuffled.
    """
    size_bytes = estimate_size_bytes(df)
    n_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, size_bytes // SLICE_BYTES
    )
    max_scan_tasks = n_partitions // MIN_PARALLELISM_GAIN
    if (
        size_bytes <= max_scan_tasks * ROW_GROUP_BYTES
        and 0 < len(df.inputFiles()) <= max_scan_tasks
    ):
        return df.repartition(n_partitions)
    return df


def utf8(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def map_text_slices(
    text: Column | str,
    return_type: str,
    func: Callable[[pa.BinaryArray], pa.Array | list],
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of a text column in an Arrow UDF that returns ``return_type``.

    Each slice holds about ``slice_bytes`` of UTF-8 text. Individual texts are never split, and null
    is passed as empty.
    """
    ship_package(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _slice_batches(batches, slice_bytes):
            yield pa.array(func(texts), arrow_type)

    return apply(utf8(text))


def map_texts(
    text: Column | str, return_type: str, func: Callable[[bytes], object]
) -> Column:
    """Apply ``func`` to each text individually, using :func:`map_text_slices`."""
    return map_text_slices(
        text, return_type, lambda texts: list(map(func, texts.to_pylist()))
    )


def _slice_batches(batches: Iterable[pa.Array], slice_bytes: int) -> Iterator[pa.Array]:
    for texts in batches:
        end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
        split_indices = np.flatnonzero(np.diff(end_offsets // slice_bytes)) + 1
        for start, stop in pairwise([0, *split_indices, len(texts)]):
            yield texts[start:stop]
