"""Skew-aware joins that stay parallel when one key holds a large share of the rows.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, and
never splits the right side of a left join. Most joins here have an aggregate on one side, so they
detect hot keys first and join those separately. Detection affects only performance: false positives
and false negatives do not change the result.
"""

from collections.abc import Iterable
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.operators.frames import literal_table, count_rows_per_key
from casetide.session import shuffle_partitions

HOT_KEY_ROWS_SETTING = "spark.casetide.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000
MAX_HOT_KEYS = 1_000
MAX_BROADCAST_BYTES = 32 << 20
SAMPLED_ROWS_PER_HOT_KEY = 200
STORED_BYTES_PER_ROW = 40
SHARDS_PER_TASK = 4

HotKeys = dict[Any, int]
"""Mapping of hot key values to their estimated row counts."""


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count at which a key is too large for one task."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes. Does not trigger a Spark job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_one_task(rows: DataFrame) -> bool:
    """Return whether the whole DataFrame is below the hot key threshold, based on file sizes."""
    return (
        estimate_size_bytes(rows)
        < get_hot_key_threshold(rows.sparkSession) * STORED_BYTES_PER_ROW
    )


def find_hot_keys(rows: DataFrame, key: str, times_held: int = 1) -> HotKeys:
    """Detect hot keys by sampling the key column in a single scan.

    At most ``MAX_HOT_KEYS`` are returned, so any key cut off holds under 0.1% of the rows.
    Each row is weighted by ``times_held``, for steps that hold it in memory more than once.
    """
    if fits_one_task(rows):
        return {}
    threshold = get_hot_key_threshold(rows.sparkSession) / times_held
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / threshold)
    sample_counts = rows.select(key).sample(fraction, seed=0).groupBy(key).count()
    hot_counts = sample_counts.where(F.col("count") >= threshold * fraction)
    return {
        value: int(count / fraction)
        for value, count in hot_counts.orderBy(F.desc("count")).take(MAX_HOT_KEYS)
    }


def split_by_hot_keys(
    rows: DataFrame, key: str, hot: HotKeys
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into hot-key rows and the remaining rows. Null can be a hot key."""
    in_hot_keys = F.col(key).isin([value for value in hot if value is not None])
    is_hot = in_hot_keys | F.col(key).isNull() if None in hot else in_hot_keys
    return rows.where(is_hot), rows.where(~is_hot.eqNullSafe(True))


def join_to_unique(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with at most one row per key (inner, left, semi or anti).

    Hot-key rows are not shuffled: the matching lookup rows, at most ``MAX_HOT_KEYS``, are broadcast
    instead. Pass ``hot`` if the keys are already known or cheaper to detect upstream.
    """
    hot = find_hot_keys(df, key) if hot is None else hot
    if not hot:
        return df.join(lookup_df, key, how)
    hot_df, non_hot_df = split_by_hot_keys(df, key, hot)
    hot_lookup_df, _ = split_by_hot_keys(lookup_df, key, hot)
    return non_hot_df.join(lookup_df, key, how).unionByName(
        hot_df.join(F.broadcast(hot_lookup_df), key, how)
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Broadcast-join a stored table if small in bytes and rows, else use :func:`join_to_unique`."""
    is_small = estimate_size_bytes(lookup_df) <= MAX_BROADCAST_BYTES
    if is_small and lookup_df.count() <= get_hot_key_threshold(df.sparkSession):
        return df.join(F.broadcast(lookup_df), key, how)
    return join_to_unique(df, lookup_df, key, how)


def left_join_salted(key: str, *tables: DataFrame) -> DataFrame:
    """Left-join Parquet tables to the first one (many-to-many), salting hot keys.

    Here a key is hot if its join fan-out is large. This requires exact counts, since duplicate rows
    compress to almost nothing. The table with the most rows for a hot key is salted across shards,
    and the other tables replicate their rows to every shard. The salt is derived from a row's
    position in its file, so it also spreads exact duplicates and is deterministic on task retries.
    """

    def join_unsalted(dfs: Iterable[DataFrame]) -> DataFrame:
        return reduce(lambda left, right: left.join(right, key, "left"), dfs)

    spark, plan = tables[0].sparkSession, _build_salting_plan(key, tables)
    if not (plan_rows := plan.collect()):
        return join_unsalted(tables)
    shards_by_key = {value: n_shards for value, _, n_shards in plan_rows}
    plan = F.broadcast(literal_table(spark, plan_rows, plan.schema.toDDL()))
    n_partitions = min(
        sum(shards_by_key.values()), shuffle_partitions(spark) * SHARDS_PER_TASK
    )

    def salt_table(index: int) -> DataFrame:
        single_shard = "array(pmod(_position, _shards))"
        all_shards = "sequence(0L, _shards - 1)"
        shard_expr = (
            f"explode(if(_dealer = {index}, {single_shard}, {all_shards})) AS _shard"
        )
        table = tables[index]
        rows = table.selectExpr(
            "*", "xxhash64(_metadata.file_name, _metadata.row_index) _position"
        )
        salted = split_by_hot_keys(rows, key, shards_by_key)[0].join(plan, key)
        salted = salted.selectExpr(
            *table.columns, f"_dealer AS _dealer{index}", shard_expr
        )
        # Set an explicit partition count, or Spark coalesces partitions by input size.
        return salted.repartition(n_partitions, key, "_shard").hint("merge")

    joined = salt_table(0)
    for index in range(1, len(tables)):
        joined = joined.join(salt_table(index), [key, "_shard"], "left")
        # The salted table has rows for this key, so an empty shard must not emit an unmatched row.
        joined = joined.where(f"_dealer0 != {index} OR _dealer{index} IS NOT NULL")
    joined = joined.drop("_shard", *(f"_dealer{index}" for index in range(len(tables))))
    return join_unsalted(
        split_by_hot_keys(table, key, shards_by_key)[1] for table in tables
    ).unionByName(joined)


def _build_salting_plan(key: str, tables: tuple[DataFrame, ...]) -> DataFrame:
    """Choose the table to salt (``_dealer``) and the shard count for up to ``MAX_HOT_KEYS`` keys."""
    spark = tables[0].sparkSession
    threshold = get_hot_key_threshold(spark)
    max_shards = shuffle_partitions(spark) * SHARDS_PER_TASK
    join_sides = {f"n{index}": table for index, table in enumerate(tables)}
    count_cols = ", ".join(join_sides)
    fanout_expr = " * ".join(f"greatest(double({name}), 1)" for name in join_sides)
    return (
        count_rows_per_key(key, join_sides)
        .selectExpr(
            "*",
            f"{fanout_expr} / {threshold} AS tasks",
            f"greatest({count_cols}) AS dealt",
        )
        .where("tasks >= 1")
        .orderBy(F.desc("tasks"), key)
        .limit(MAX_HOT_KEYS)
        .selectExpr(
            key,
            f"array_position(array({count_cols}), dealt) - 1 AS _dealer",
            f"bigint(least(tasks * {SHARDS_PER_TASK}, dealt, {max_shards})) AS _shards",
        )
    )
