"""Prefilter large tables by join key so an incremental job's cost scales with its increment.

One week of cases needs only the matching rows of the large tables, but a plain join would shuffle
every row. Spark's runtime filters do not apply, because the optimizer estimates the week to be as
large as the unfiltered source table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetide.operators.skew import fits_one_task

MAX_WANTED_ROWS = 2_000_000
"""Each key is broadcast as a 64-bit hash, so this caps the lookup table at about 120 MB."""

MAX_WANTED_SHARE = 0.3
"""Above this ratio of lookup rows to table rows, prefiltering costs more than it saves."""


def prefilter_by_keys(
    lookup_df: DataFrame, keys: Sequence[str], *tables: DataFrame
) -> list[DataFrame]:
    """Drop rows whose ``keys`` are not in ``lookup_df`` at scan time, using a broadcast semi join.

    Applies only if ``lookup_df`` has few rows, both in absolute terms and relative to the first
    table. Hashes can also collide, so the downstream join still determines the result. Key
    comparison is null-safe.
    """
    if all(map(fits_one_task, tables)) or not _should_prefilter(lookup_df, tables[0]):
        return list(tables)
    key_hash = F.xxhash64(*keys)
    hashes_df = F.broadcast(lookup_df.select(key_hash.alias("_wanted")))
    return [
        rows.join(hashes_df, key_hash == F.col("_wanted"), "left_semi")
        for rows in tables
    ]


def _should_prefilter(lookup_df: DataFrame, rows: DataFrame) -> bool:
    n_lookup_rows = lookup_df.count()
    return (
        n_lookup_rows <= MAX_WANTED_ROWS
        and n_lookup_rows <= MAX_WANTED_SHARE * rows.count()
    )
