"""Shard rows along a Hilbert curve to enable data skipping on any of several columns.

Uses only built-in Spark SQL functions, so no Python runs on the executors.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.llm.ordering import step_function, with_offset
from casetide.llm.rows import pack, unpack
from casetide.sources.folders import materialize

INDEX_BITS = 63
MAX_CELL_BITS = 16


def hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    bits: int = 8,
    tie_break: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot``, the row's zero-based position in its shard.

    Each dimension, which can be of any orderable type, is split into ``2 ** bits`` quantile bins.
    Rows are sorted by the Hilbert index of their bins, then by ``tie_break``, and split into shards
    whose row counts differ by at most one. A shard boundary may fall inside a bin, so a skewed
    value with a third of the rows spans a third of the shards.

    Null is a distinct value and sorts first. If there are fewer rows than shards, some shards are
    empty. Other columns pass through unless an output column overwrites them. Duplicate rows get
    adjacent slots. Empty input returns no rows.
    """
    if n_shards < 1 or not 1 <= bits <= MAX_CELL_BITS:
        raise ValueError(f"Give at least one shard, and 1 to {MAX_CELL_BITS} bits")
    if not 1 <= bits * len(dimensions) <= INDEX_BITS:
        raise ValueError(f"The dimensions must take 1 to {INDEX_BITS} bits together")

    bins = {
        f"axis{i}": bin_col
        for i, bin_col in enumerate(_quantile_bins(df, dimensions, bits))
    }
    packed = pack(df, tie=F.struct(*tie_break), **bins)
    ranked, n_rows = with_offset(
        with_curve_index(packed, list(bins), bits), ["curve_index", "tie"]
    )
    ranked = ranked.withColumn(
        "shard", F.expr(f"offset * {n_shards} div {max(n_rows, 1)}L")
    )
    return unpack(
        ranked,
        curve_index=F.col("curve_index"),
        shard=F.col("shard").cast("int"),
        slot=F.expr(f"offset - (shard * {n_rows}L + {n_shards - 1}) div {n_shards}"),
    )


def with_curve_index(df: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Replace the ``axes`` coordinates, each below ``2 ** bits``, with a Hilbert ``curve_index``.

    Starting from the most significant bit, a set bit inverts the lower bits of the first axis and
    an unset bit swaps them with those of the current axis. Interleaving the resulting bits gives
    the Gray code of the index (Skilling, "Programming the Hilbert curve", 2004).
    """
    first_axis = axes[0]
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = f"getbit({axis}, {level}) = 1"
            swap = f"({first_axis} ^ {axis}) & {low_mask}"
            updates = {axis: F.expr(f"{axis} ^ if({is_set}, 0, {swap})")}
            updates[first_axis] = F.expr(
                f"{first_axis} ^ if({is_set}, {low_mask}, {swap})"
            )
            df = df.withColumns(updates)

    gray_code = " | ".join(
        f"shiftleft(bigint(getbit({axis}, {level})), {level * len(axes) + bit_offset})"
        for level in range(bits)
        for bit_offset, axis in enumerate(reversed(axes))
    )
    df = df.withColumn("curve_index", F.expr(gray_code))
    for shift in (1, 2, 4, 8, 16, 32):
        df = df.withColumn(
            "curve_index", F.expr(f"curve_index ^ (curve_index >> {shift})")
        )
    return df.drop(*axes)


def write_shards(sharded_df: DataFrame, dimensions: Sequence[str], path: str) -> None:
    """Write the output of :func:`hilbert_shards` to a new directory without reshuffling the rows.

    ``rows`` is partitioned by shard. ``bounds`` is written last and holds each shard's min/max
    statistics for every dimension.
    """
    sorted_df = sharded_df.sortWithinPartitions("shard", "slot")
    # Write empty input unpartitioned, because a partitioned write would not persist its schema.
    sorted_df.write.parquet(
        f"{path}/rows", partitionBy=[] if sharded_df.isEmpty() else ["shard"]
    )
    bounds = (
        F.struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(name)
        for name in dimensions
    )
    sharded_df.groupBy("shard").agg(*bounds).write.parquet(f"{path}/bounds")


def read_shards(
    spark: SparkSession, path: str, ranges: Mapping[str, tuple]
) -> DataFrame:
    """Read rows within the inclusive dimension ``ranges``, pruning shards that cannot match."""
    bounds_filters, row_filters = [F.lit(True)], []
    for name, (low, high) in ranges.items():
        bounds_filters.append(
            (F.col(name)["high"] >= low) & (F.col(name)["low"] <= high)
        )
        row_filters.append(F.col(name).between(low, high))
    matching = spark.read.parquet(f"{path}/bounds").where(reduce(and_, bounds_filters))
    shard_filter = F.col("shard").isin(
        [shard for (shard,) in matching.select("shard").collect()]
    )
    return spark.read.parquet(f"{path}/rows").where(
        reduce(and_, row_filters, shard_filter)
    )


def _quantile_bins(df: DataFrame, dimensions: Sequence[str], bits: int) -> list[Column]:
    """Return one column per dimension that maps each value to the quantile bin of its mid-rank.

    A single scan computes exact value counts for all dimensions, so the bins do not depend on the
    input partitioning. At most one value per bin is collected to the driver.
    """
    value_cols = [f"value{i}" for i in range(len(dimensions))]
    grouping_flags = F.array(*(F.grouping(name) == 0 for name in value_cols))
    counts = (
        df.select(*dimensions)
        .toDF(*value_cols)
        .groupingSets([[name] for name in value_cols], *value_cols)
        .agg(
            (F.array_position(grouping_flags, True) - 1).alias("axis"),
            F.count("*").alias("n"),
        )
    )
    ranked, total = with_offset(counts, ["axis", *value_cols], weight="n")
    n_rows = max(total // len(value_cols), 1)
    bin_id = F.expr(
        f"(2 * (offset % {n_rows}L) + n) * {1 << bits} div {2 * n_rows}L"
    ).alias("step")
    min_values = (
        F.min(F.struct(F.col(name).alias("value"))).alias(name) for name in value_cols
    )
    bin_edges = materialize(ranked.groupBy("axis", bin_id).agg(*min_values))
    return [
        step_function(
            bin_edges.where(F.col("axis") == i).withColumnRenamed(value_cols[i], "key"),
            F.struct(F.col(name).alias("value")),
        )
        for i, name in enumerate(dimensions)
    ]
