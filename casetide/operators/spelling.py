"""Find string pairs at edit distance 1 without an all-pairs comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetide.operators.skew import join_lookup
from casetide.sources.folders import materialize

MAX_COMPARED_TEXTS = 1_000
"""Group size at which pairwise comparison costs about as much as pattern matching."""

# Prefix and suffix of a string, split once for a shorter match and once for an equal or longer one.
HALVES = (
    "'start', left(text, int((length(text) - 1) / 2))",
    "'end', right(text, int(length(text) / 2))",
    "'start', left(text, int(length(text) / 2))",
    "'end', right(text, int((length(text) + 1) / 2))",
)


def find_one_edit_pairs(rows: DataFrame, text: str, group_col: str) -> DataFrame:
    """Find row pairs with equal ``group_col`` whose ``text`` values have Levenshtein distance 1.

    An edit inserts, deletes or replaces one code point. ``text`` must be unique within each group.
    Each pair is returned once, in no particular order, as the structs ``a`` and ``b``.

    Small groups are shuffled once and compared with a self-join. That cost is quadratic in the
    group size, so large groups are matched by wildcard patterns, distributed over many tasks.
    """
    df = materialize(rows).withColumn("_context", F.xxhash64(group_col))
    group_sizes = df.groupBy("_context").count()
    large_groups = materialize(group_sizes.where(F.col("count") > MAX_COMPARED_TEXTS))
    small_df = join_lookup(df, large_groups, "_context", "left_anti").drop("_context")
    large_df = join_lookup(df, large_groups, "_context", "left_semi").drop("_context")
    return _find_pairs_by_self_join(small_df, text, group_col).union(
        _find_pairs_by_pattern(large_df, text, group_col)
    )


def _find_pairs_by_self_join(rows: DataFrame, text: str, group_col: str) -> DataFrame:
    """Find pairs in small groups with a self-join that reuses one shuffle for both sides."""
    midpoint = f"length({text}) div 2"
    texts = rows.repartition(group_col).selectExpr(
        "*",
        f"left({text}, {midpoint}) AS _start",
        f"substr({text}, {midpoint} + 1) AS _end",
    )
    # A single edit leaves one half unchanged, which is cheaper to check than the edit distance.
    is_match = f"""
        a.{group_col} = b.{group_col} AND a.{text} < b.{text}
        AND (startswith(b.{text}, a._start) OR endswith(b.{text}, a._end))
        AND levenshtein(a.{text}, b.{text}, 1) = 1"""
    pair_structs = (
        F.struct(*(f"{side}.{name}" for name in rows.columns)).alias(side)
        for side in "ab"
    )
    return (
        texts.alias("a")
        .join(texts.alias("b").hint("merge"), F.expr(is_match))
        .select(*pair_structs)
    )


def _find_pairs_by_pattern(rows: DataFrame, text: str, group_col: str) -> DataFrame:
    """Find pairs in groups of any size by joining on wildcard patterns.

    Each string is indexed by every pattern made by replacing a character with a wildcard or
    inserting one. Two strings share a pattern if and only if they are one edit apart, so the join
    yields only matches at any group size, and the strings per pattern are bounded by the alphabet
    size. Only hashes and row IDs are shuffled per pattern, which keeps long strings cheap.
    """
    indexed = materialize(rows.withColumn("_id", F.monotonically_increasing_id()))
    texts = indexed.selectExpr(
        "_id", f"{text} AS text", f"xxhash64({group_col}) AS context"
    )
    pattern_hash = (
        "xxhash64(context, left(text, int(at / 2)), substr(text, int((at + 3) / 2)))"
    )
    patterns = (
        texts.join(_find_unmatchable_texts(texts), "_id", "left_anti")
        .selectExpr("*", "explode(sequence(0, 2 * length(text))) AS at")
        .selectExpr(f"{pattern_hash} AS pattern", "_id")
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode and could trigger a broadcast.
    candidates = patterns.toDF("pattern", "id_a").join(
        patterns.toDF("pattern", "id_b").hint("merge"), "pattern"
    )
    pairs = candidates.where("id_a < id_b").select("id_a", "id_b").distinct()
    for side in "ab":
        records = indexed.select("_id", F.struct(*rows.columns)).toDF(
            f"id_{side}", side
        )
        pairs = pairs.join(records, f"id_{side}")
    # Filter out false positives caused by hash collisions.
    is_match = (
        f"a.{group_col} = b.{group_col} AND levenshtein(a.{text}, b.{text}, 1) = 1"
    )
    return pairs.where(is_match).select("a", "b")


def _find_unmatchable_texts(texts: DataFrame) -> DataFrame:
    """Return the ``_id`` of each string that shares neither half with another (the common case).

    A single edit leaves one half unchanged, so these cannot match and need no patterns.
    """
    hashes = ", ".join(f"xxhash64(context, {half})" for half in HALVES)
    return (
        texts.selectExpr("_id", f"explode(array({hashes})) AS half")
        .groupBy("half")
        .agg(
            F.min("_id").alias("_id"),
            F.max("_id").alias("other"),
            F.count("*").alias("n"),
        )
        .where("_id = other")
        .groupBy("_id")
        .agg(F.sum("n").alias("n_unshared"))
        .where(F.col("n_unshared") == len(HALVES))
    )
