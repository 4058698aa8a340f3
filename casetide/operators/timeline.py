"""Skew-aware window operations: row numbers, running totals and lag/lead values.

A window sorts each group in a single task, so hot groups are first range-partitioned into blocks.
The window runs within each block, and a second window over one summary row per block carries in
the values from preceding and following blocks.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetide.operators.skew import (
    SHARDS_PER_TASK,
    HotKeys,
    get_hot_key_threshold,
    find_hot_keys,
    split_by_hot_keys,
)
from casetide.session import shuffle_partitions
from casetide.sources.folders import materialize

BLOCK = "_block"


def numbered(df: DataFrame, order_cols: Sequence[str], output_col: str) -> DataFrame:
    """Add a global 0-based row number, ordered by ``order_cols``. Materializes the input once."""
    partitioned = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    # IDs are consecutive within a partition, so each block only needs an offset.
    blocks = materialize(
        partitioned.withColumns(
            {BLOCK: F.spark_partition_id(), output_col: F.monotonically_increasing_id()}
        )
    )
    block_stats = blocks.groupBy(BLOCK).agg(
        F.count("*").alias("size"), F.max(output_col).alias("last_id")
    )
    last_row_number = F.sum("size").over(Window.orderBy(BLOCK)) - 1
    # Safe to broadcast: one row per shuffle partition.
    offsets = F.broadcast(
        block_stats.select(BLOCK, (last_row_number - F.col("last_id")).alias("_offset"))
    )
    indexed = blocks.join(offsets, BLOCK).withColumn(
        output_col, F.col(output_col) + F.col("_offset")
    )
    return indexed.drop(BLOCK, "_offset")


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``key`` and sorted by ``order``. Only exact duplicates may tie."""

    rows: DataFrame
    key: str
    order: Sequence[str]

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        key: str,
        order: Sequence[str],
        hot: HotKeys | None = None,
        drop_hot_copies: bool = False,
    ) -> Self:
        """Build a timeline, range-partitioning hot groups into blocks.

        Duplicates share a sort key, so they always land in the same block. Set ``drop_hot_copies``
        to deduplicate hot groups if there may be many duplicates and they do not affect the result.
        """
        hot = find_hot_keys(rows, key) if hot is None else hot
        if hot:
            spark = rows.sparkSession
            n_tasks = min(
                sum(hot.values()) / get_hot_key_threshold(spark),
                shuffle_partitions(spark),
            )
            hot_df, non_hot_df = split_by_hot_keys(rows, key, hot)
            hot_df = hot_df.distinct() if drop_hot_copies else hot_df
            partitioned = hot_df.repartitionByRange(
                math.ceil(n_tasks * SHARDS_PER_TASK), key, *order
            )
            # Range boundaries are sampled, so materialize to give every consumer the same blocks.
            blocks = materialize(partitioned.withColumn(BLOCK, F.spark_partition_id()))
            rows = blocks.unionByName(non_hot_df, allowMissingColumns=True)
        return cls(rows, key, order)

    def where(self, condition: Column | str) -> Self:
        return replace(self, rows=self.rows.where(condition))

    def scan(
        self,
        sum_before: Mapping[str, Column] | None = None,
        last_before: Mapping[str, Column] | None = None,
        first_after: Mapping[str, Column] | None = None,
    ) -> Self:
        """Add window columns computed over each group, excluding the current row.

        ``sum_before`` is a running total of the preceding rows, starting at 0. ``last_before`` and
        ``first_after`` give the nearest preceding and following non-null value, respectively.
        """
        sum_cols = sum_before or {}
        lag_cols = last_before or {}
        lead_cols = first_after or {}
        rows = self.rows.withColumns({**sum_cols, **lag_cols, **lead_cols})

        def apply_window(
            df: DataFrame, partition_cols: list[str], order_cols: Sequence[str]
        ) -> DataFrame:
            window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
            preceding = window.rowsBetween(Window.unboundedPreceding, -1)
            return df.withColumns(
                {
                    name: F.coalesce(F.sum(name).over(preceding), F.lit(0))
                    for name in sum_cols
                }
                | {
                    name: F.last(name, ignorenulls=True).over(preceding)
                    for name in lag_cols
                }
                | {
                    name: F.expr(f"lead({name}) IGNORE NULLS").over(window)
                    for name in lead_cols
                }
            )

        if BLOCK not in rows.columns:
            return replace(self, rows=apply_window(rows, [self.key], self.order))

        def sort_key_if_not_null(name: str) -> Column:
            return F.when(F.col(name).isNotNull(), F.struct(*self.order))

        block_keys = [self.key, BLOCK]
        block_summaries = (
            rows.where(F.col(BLOCK).isNotNull())
            .groupBy(*block_keys)
            .agg(
                *(F.sum(name).alias(name) for name in sum_cols),
                *(
                    F.max_by(name, sort_key_if_not_null(name)).alias(name)
                    for name in lag_cols
                ),
                *(
                    F.min_by(name, sort_key_if_not_null(name)).alias(name)
                    for name in lead_cols
                ),
            )
        )
        # Safe to broadcast: at most one row per hot key plus one per block.
        carryover = apply_window(block_summaries, [self.key], [BLOCK]).select(
            *block_keys, F.struct(*sum_cols, *lag_cols, *lead_cols).alias("_outside")
        )
        joined = apply_window(rows, block_keys, self.order).join(
            F.broadcast(carryover), block_keys, "left"
        )
        combined = joined.withColumns(
            {
                name: F.col(name) + F.coalesce(f"_outside.{name}", F.lit(0))
                for name in sum_cols
            }
            | {
                name: F.coalesce(name, f"_outside.{name}")
                for name in (*lag_cols, *lead_cols)
            }
        )
        return replace(self, rows=combined.drop("_outside"))
