"""Compute row offsets in a global sort order without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from casetide.sources.folders import materialize

ROW_BITS = 33
"""Low bits of ``monotonically_increasing_id`` that hold the row index, below the partition ID."""


def with_offset(
    df: DataFrame, order_by: Sequence[str], weight: str | None = None
) -> tuple[DataFrame, int]:
    """Add ``offset``, the count or total ``weight`` of preceding rows. Also return the grand total.

    Rows are range-partitioned, sorted and materialized so that task retries cannot renumber them.
    Only one total per partition is collected. The result does not depend on partition boundaries.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumn("offset", F.monotonically_increasing_id())
    )
    indexed_df = indexed_df.withColumn(
        "range", F.shiftright("offset", ROW_BITS).cast("int")
    )

    size = F.sum(weight) if weight else F.count("*")
    partition_sizes = dict(indexed_df.groupBy("range").agg(size).collect())
    ordered_sizes = (
        partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0) + 1)
    )
    *base_offsets, total = accumulate(ordered_sizes, initial=0)

    if weight:
        window = Window.partitionBy("range").orderBy("offset")
        local_offset = F.sum(weight).over(window) - F.col(weight)
    else:
        local_offset = F.col("offset") % (1 << ROW_BITS)
    base_offset = F.get(F.from_json(F.lit(str(base_offsets)), "array<bigint>"), "range")
    return (
        indexed_df.withColumn("offset", base_offset + local_offset).drop("range"),
        total,
    )


def step_function(steps: DataFrame, key: Column) -> Column:
    """Look up the ``step`` of the last row whose struct ``key`` is at most the given key, or 0.

    ``step`` must increase with ``key``. The steps are embedded in the query plan, so the caller
    must limit their number. Each lookup is a binary search, which avoids a join or shuffle.
    """
    steps = steps.select("step", "key")
    rows = sorted(steps.select("step", F.to_json(F.struct("*"))).collect())
    steps_json = F.lit(f"[{','.join(row_json for _, row_json in rows)}]")
    lookup = F.from_json(steps_json, ArrayType(steps.schema))
    strides = [1 << power for power in range(len(rows).bit_length(), -1, -1)]

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(lookup, index + stride)["key"] <= key, index + stride
        ).otherwise(index)

    last_index = F.aggregate(F.lit(strides), F.lit(-1), advance)
    return F.coalesce(F.get(lookup, last_index)["step"], F.lit(0))
