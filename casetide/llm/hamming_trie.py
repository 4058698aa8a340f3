"""Hamming-distance self-join of 64-bit keys using binary tries.

The join traverses pairs of trie nodes. A pair's distance grows by one wherever the two paths take
different branches, and the pair is pruned once it exceeds the distance budget. Pairs that reach
the leaves are matches.

Near the root every branch exists and little can be pruned, so the join uses two tries: one over the
keys and one over the keys with their halves swapped. Matching keys have at most half of their
differing bits in one of the halves, so each trie can apply half the budget to its upper 32 levels
without the join missing a match.

Spark traverses the upper levels by joining node pairs, descending further wherever a node still has
too many keys. A task then traverses the remaining subtrees of each pair of small nodes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetide.llm.components import UnionFind
from casetide.llm.tasks import ship_package
from casetide.operators.frames import union_by_name
from casetide.operators.skew import get_hot_key_threshold, join_lookup
from casetide.session import shuffle_partitions
from casetide.sources.folders import materialize

BITS = 64
HALF = BITS // 2
STRIDE = 4
"""Number of trie levels traversed per Spark join."""

FRONTIER_PAIRS = 1 << 16
"""Maximum number of node pairs a task expands at once, which bounds its memory use."""


def build_hamming_edges(keys: DataFrame, max_distance: int) -> DataFrame:
    """Build edges ``a``-``b`` connecting exactly the ids whose keys match, directly or transitively.

    ``keys`` is a materialized table of ``id`` and distinct ``key`` values. Each task emits a
    spanning forest of its matches, so even a dense cluster produces only a few edges per key.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"The distance must be from 0 to {BITS - 1} bits")
    spark = keys.sparkSession
    ship_package(spark)
    # A node one stride above the leaves is always within this limit, so traversal ends by then.
    max_keys = max(get_hot_key_threshold(spark), 1 << STRIDE)
    swapped_key = f"shiftleft(key, {HALF}) | shiftrightunsigned(key, {HALF})"
    leaves = keys.selectExpr(
        "id", f"posexplode(array(key, {swapped_key})) AS (trie, key)"
    )

    subtrees, pending_pairs = [], None
    for depth in range(STRIDE, BITS, STRIDE):
        node_leaves = leaves.withColumn("node", _node_id(depth))
        nodes = materialize(
            node_leaves.groupBy("node").agg((F.count("*") <= max_keys).alias("small"))
        )
        pairs = materialize(
            _find_child_pairs(
                pending_pairs, nodes, _distance_budget(depth, max_distance)
            )
        )
        small_node_leaves = join_lookup(node_leaves, nodes.where("small"), "node")
        subtrees.append(_with_leaves(pairs.where("ready"), small_node_leaves))

        pending_pairs = pairs.where("NOT ready")
        if pending_pairs.isEmpty():
            break
        pending_nodes = pending_pairs.selectExpr(
            "explode(array(a, b)) AS node"
        ).distinct()
        leaves = materialize(
            join_lookup(node_leaves, materialize(pending_nodes), "node").drop("node")
        )

    def traverse_subtrees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["left"], batch["right"]):
                yield _build_subtree_edges(left.values, right.values, max_distance)

    return union_by_name(subtrees).mapInArrow(traverse_subtrees, "a bigint, b bigint")


def find_close_pairs(
    keys: np.ndarray, left: range, right: range, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of matching keys under two nodes of a trie, which may be the same node.

    The sorted, distinct ``keys`` form an implicit trie: a node is an index range, and its children
    split where the next bit changes to one. Every pair within ``max_distance`` is yielded if its
    upper 32 bits use at most half of the budget. Pairs beyond ``max_distance`` are never yielded.
    """
    zeros_before = np.zeros((BITS, len(keys) + 1), np.int32)
    for depth, counts in enumerate(zeros_before):
        np.cumsum(~keys >> np.uint64(BITS - 1 - depth) & np.uint64(1), out=counts[1:])

    stack = [
        (0, np.array([[left.start], [left.stop], [right.start], [right.stop], [0]]))
    ]
    while stack:
        depth, pairs = stack.pop()
        # Two single-key nodes have no further branches, so compare their keys directly.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        a = pairs[0, is_leaf_pair]
        b = pairs[2, is_leaf_pair]
        is_match = (a != b) & (np.bitwise_count(keys[a] ^ keys[b]) <= max_distance)
        if is_match.any():
            yield a[is_match], b[is_match]
        if not is_leaf_pair.all():
            budget = _distance_budget(depth + 1, max_distance)
            children = _expand_pairs(
                pairs[:, ~is_leaf_pair], zeros_before[depth], budget
            )
            for start in range(0, children.shape[1], FRONTIER_PAIRS):
                stack.append((depth + 1, children[:, start : start + FRONTIER_PAIRS]))


def _distance_budget(depth: int, max_distance: int) -> int:
    return max_distance // 2 if depth <= HALF else max_distance


def _expand_pairs(
    pairs: np.ndarray, zeros_before: np.ndarray, budget: int
) -> np.ndarray:
    """Return each unordered pair of non-empty children within the distance budget once."""
    a_low, a_high, b_low, b_high, distance = pairs
    a_split = a_low + zeros_before[a_high] - zeros_before[a_low]
    b_split = b_low + zeros_before[b_high] - zeros_before[b_low]
    children = np.hstack(
        [
            [a_low, a_split, b_low, b_split, distance],
            [a_split, a_high, b_split, b_high, distance],
            [a_low, a_split, b_split, b_high, distance + 1],
            [a_split, a_high, b_low, b_split, distance + 1],
        ]
    )
    a_low, a_high, b_low, b_high, distance = children
    return children[
        :, (a_low < a_high) & (b_low < b_high) & (a_low <= b_low) & (distance <= budget)
    ]


def _node_id(depth: int) -> Column:
    """Build a node id from the trie index followed by the key's first ``depth`` bits."""
    return F.expr(
        f"shiftleft(bigint(trie), {depth}) | shiftrightunsigned(key, {BITS - depth})"
    )


def _find_child_pairs(
    pairs: DataFrame | None, nodes: DataFrame, budget: int
) -> DataFrame:
    """Expand ``pairs`` into pairs of child ``nodes`` within the distance budget.

    If ``pairs`` is None, start from each root paired with itself.
    """
    left, right = (
        nodes.selectExpr(f"node >> {STRIDE} AS {side}", f"struct(*) AS below_{side}")
        for side in "ab"
    )
    left = left.withColumn("b", F.col("a")) if pairs is None else pairs.join(left, "a")
    return (
        left.join(right, "b")
        .selectExpr(
            "below_a.node a",
            "below_b.node b",
            "below_a.small AND below_b.small AS ready",
        )
        .where(f"a <= b AND bit_count(a ^ b) <= {budget}")
    )


def _with_leaves(pairs: DataFrame, leaves: DataFrame) -> DataFrame:
    """Join each pair to the leaves under both of its nodes. ``right`` is null for self-pairs."""
    leaves_by_node = leaves.groupBy("node").agg(
        F.collect_list(F.struct("key", "id")).alias("leaves")
    )
    return (
        pairs.join(leaves_by_node.toDF("a", "left").hint("merge"), "a")
        # Dense subtrees are small but CPU-heavy, so Spark must not coalesce these partitions.
        .repartition(shuffle_partitions(pairs.sparkSession), "b")
        .join(leaves_by_node.toDF("b", "right").hint("merge"), "b")
        .selectExpr("left", "if(a = b, NULL, right) AS right")
    )


def _build_subtree_edges(
    left: pa.Array, right: pa.Array | None, max_distance: int
) -> pa.RecordBatch:
    leaves = left if right is None else pa.concat_arrays([left, right])
    keys, ids = (field.to_numpy() for field in leaves.flatten())
    order = np.argsort(keys.view(np.uint64))
    left_range = range(len(left))
    right_range = left_range if right is None else range(len(left), len(leaves))
    union_find = UnionFind(len(leaves))
    for a, b in find_close_pairs(
        keys.view(np.uint64)[order], left_range, right_range, max_distance
    ):
        union_find.link(a, b)
    return pa.record_batch(list(union_find.edges(ids[order])), names=["a", "b"])
